"""Approximate aggregates against exact brute-force answers, within their error bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

import duckdb
import pytest

from chequered.plans import laps, seasons, summaries
from chequered.plans.tables import Feeds


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distinct_drivers_within_five_percent(spark, request, tables):
    feed_dir = request.getfixturevalue(tables)
    got = {r.race_year: r.drivers
           for r in seasons.approx_distinct_drivers_per_season(Feeds(spark, feed_dir)).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT ra.year, count(DISTINCT r.driverId)
        FROM read_parquet('{feed_dir}/results.parquet') r
        JOIN read_parquet('{feed_dir}/races.parquet') ra ON r.raceId = ra.raceId
        WHERE r.driverId IS NOT NULL GROUP BY ra.year""").fetchall())
    assert got.keys() == exact.keys()
    for year, count in exact.items():
        allowed = max(0.05 * count, 1 if count < 20 else 0)
        assert abs(got[year] - count) <= allowed, (year, got[year], count)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_lap_time_quantiles_within_one_percent_of_rank(spark, request, tables):
    feed_dir = request.getfixturevalue(tables)
    values = defaultdict(list)
    for race, ms in duckdb.sql(f"""
            SELECT raceId, milliseconds FROM read_parquet('{feed_dir}/lap_times.parquet')
            WHERE milliseconds IS NOT NULL""").fetchall():
        values[race].append(ms)
    rows = laps.approx_lap_time_quantiles(Feeds(spark, feed_dir)).collect()
    assert {r.race_id for r in rows} == set(values)
    for row in rows:
        ordered = sorted(values[row.race_id])
        n = len(ordered)
        assert row.laps == n
        slack = max(0.01 * n, 1)
        for value, fraction in ((row.median_ms, 0.5), (row.p90_ms, 0.9)):
            first = bisect.bisect_left(ordered, value)
            last = bisect.bisect_right(ordered, value)
            assert first < last, "quantile is not one of the race's values"
            target = fraction * n
            assert first - slack <= target <= last + slack, (row.race_id, value, fraction)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_qualifying_teammate_gap_against_exact_gaps(spark, request, tables):
    from chequered.plans.teammates import qualifying_teammate_gap
    feed_dir = request.getfixturevalue(tables)
    parse = """CASE WHEN regexp_full_match({c}, '[0-9]+:[0-5][0-9]\\.[0-9]{{3}}')
                    THEN TRY_CAST(split_part({c}, ':', 1) AS BIGINT) * 60000
                         + TRY_CAST(replace(split_part({c}, ':', 2), '.', '') AS BIGINT) END"""
    rows = duckdb.sql(f"""
        WITH q AS (SELECT * FROM read_parquet('{feed_dir}/qualifying.parquet')
                   QUALIFY row_number() OVER (PARTITION BY qualifyId) = 1),
        cars AS (
          SELECT ra.year, q.raceId, q.constructorId, q.driverId,
                 min(least({parse.format(c='q1')}, {parse.format(c='q2')},
                           {parse.format(c='q3')})) AS ms
          FROM q JOIN read_parquet('{feed_dir}/races.parquet') ra ON q.raceId = ra.raceId
          WHERE q.constructorId IS NOT NULL
          GROUP BY ALL HAVING ms IS NOT NULL)
        SELECT a.year, a.constructorId, a.driverId, b.driverId, a.ms - b.ms
        FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
             AND a.driverId < b.driverId""").fetchall()
    gaps = defaultdict(list)
    for year, team, a, b, gap in rows:
        gaps[(year, team, a, b)].append(gap)
    got = {(r.race_year, r.constructor_id, r.driver_a, r.driver_b): r
           for r in qualifying_teammate_gap(Feeds(spark, feed_dir)).collect()}
    assert got.keys() == gaps.keys()
    for key, values in gaps.items():
        row, ordered, n = got[key], sorted(values), len(values)
        assert row.races == n
        assert abs(row.mean_gap_ms - sum(values) / n) < 1e-6
        first = bisect.bisect_left(ordered, row.median_gap_ms)
        last = bisect.bisect_right(ordered, row.median_gap_ms)
        assert first < last and first - max(0.01 * n, 1) <= 0.5 * n <= last + max(0.01 * n, 1)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_driver_consistency_quartiles(spark, request, tables):
    from chequered.plans.laps import driver_consistency
    feed_dir = request.getfixturevalue(tables)
    rows = duckdb.sql(f"""
        WITH laps AS (
          SELECT * FROM read_parquet('{feed_dir}/lap_times.parquet')
          WHERE milliseconds IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1),
        medians AS (SELECT raceId, median(milliseconds) AS m FROM laps GROUP BY raceId)
        SELECT ra.year, l.driverId, l.milliseconds / md.m
        FROM laps l JOIN medians md ON l.raceId = md.raceId
        JOIN read_parquet('{feed_dir}/races.parquet') ra ON l.raceId = ra.raceId""").fetchall()
    paces = defaultdict(list)
    for year, driver, pace in rows:
        paces[(year, driver)].append(pace)
    got = {(r.race_year, r.driver_id): r
           for r in driver_consistency(Feeds(spark, feed_dir)).collect()}
    assert got.keys() == paces.keys()
    for key, values in paces.items():
        row, ordered, n = got[key], sorted(values), len(values)
        assert row.laps == n
        for value, fraction in ((row.pace_q1, 0.25), (row.pace_q3, 0.75)):
            first = bisect.bisect_left(ordered, value - 1e-12)
            last = bisect.bisect_right(ordered, value + 1e-12)
            slack = max(0.01 * n, 1)
            assert first < last and first - slack <= fraction * n <= last + slack, key
        assert abs(row.spread - (row.pace_q3 - row.pace_q1)) < 1e-12


def test_ranges_of_seasons_come_from_summaries_within_their_error(spark, odd_dir):
    laps = duckdb.sql(f"""SELECT year, driverId, milliseconds FROM '{odd_dir}/lap_times.parquet'
                          JOIN '{odd_dir}/races.parquet' USING (raceId) WHERE milliseconds IS NOT NULL""").fetchall()
    got = summaries.season_ranges_job(spark, odd_dir).collect()
    years = {year for year, _, _ in laps}
    assert {(r.first_season, r.last_season) for r in got} == {(a, b) for a in years for b in years if a <= b}
    for row in got[::7]:
        inside = [lap for lap in laps if row.first_season <= lap[0] <= row.last_season]
        times, drivers = sorted(ms for _, _, ms in inside), len({driver for _, driver, _ in inside})
        assert row.laps == len(times) and abs(row.drivers - drivers) <= max(1, 0.05 * drivers)
        for value, rank in ((row.median_ms, 0.5), (row.p90_ms, 0.9)):
            error = max(1, 0.01 * len(times))
            assert bisect.bisect_left(times, value) - error <= rank * len(times) <= bisect.bisect_right(times, value) + error

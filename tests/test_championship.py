"""Championship deciders against a plain-Python replay of each season."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from chequered.plans.championship import championship_decider
from chequered.plans.tables import Feeds


def _replay(feed_dir: str) -> dict:
    rows = duckdb.sql(f"""
        SELECT r.raceId, r.driverId, coalesce(r.points, 0), r.position, ra.year, ra.date
        FROM (SELECT * FROM read_parquet('{feed_dir}/results.parquet')
              QUALIFY row_number() OVER (PARTITION BY resultId) = 1) r
        JOIN read_parquet('{feed_dir}/races.parquet') ra ON r.raceId = ra.raceId""").fetchall()
    cars = defaultdict(lambda: [0.0, 0])
    race_info = {}
    for race, driver, points, position, year, date in rows:
        cars[(race, driver)][0] += points
        cars[(race, driver)][1] += position == 1
        race_info[race] = (year, date)
    out = {}
    for year in {y for y, _ in race_info.values()}:
        calendar = sorted((r for r, (y, _) in race_info.items() if y == year),
                          key=lambda r: (race_info[r][1] is None, race_info[r][1] or 0, r))
        totals = defaultdict(lambda: [0.0, 0])
        for (race, driver), (points, wins) in cars.items():
            if race_info[race][0] == year:
                totals[driver][0] += points
                totals[driver][1] += wins
        champion = max(totals, key=lambda d: (totals[d][0], totals[d][1], -d))
        most = {r: max(p for (race, _), (p, _) in cars.items() if race == r) for r in calendar}
        running = {}
        decided = None
        for index, race in enumerate(calendar):
            for (r, driver), (points, _) in cars.items():
                if r == race:
                    running[driver] = running.get(driver, 0.0) + points
            rivals = [p for d, p in running.items() if d != champion]
            lead = running.get(champion, 0.0) - (max(rivals) if rivals else 0.0)
            remaining = sum(most[r] for r in calendar[index + 1:])
            if lead > remaining:
                decided = (race, len(calendar) - index - 1, lead)
                break
        out[year] = (champion, decided)
    return out


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_deciders_match_replay(spark, request, tables):
    feed_dir = request.getfixturevalue(tables)
    got = {r.race_year: r for r in championship_decider(Feeds(spark, feed_dir)).collect()}
    want = _replay(feed_dir)
    assert got.keys() == want.keys()
    for year, (champion, decided) in want.items():
        row = got[year]
        assert row.champion_id == champion, year
        if decided is None:
            assert row.decider_race_id is None, year
        else:
            assert (row.decider_race_id, row.races_left) == decided[:2], year
            assert math.isclose(row.lead_points, decided[2], abs_tol=1e-9)

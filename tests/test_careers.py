"""Driver and car effects against a dense solution, and the profile of a feed."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from chequered.plans import careers, profile
from chequered.plans.tables import Feeds


@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_effects_solve_the_penalised_least_squares(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = duckdb.sql(f"""
        WITH r AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, positionOrder
                   FROM '{folder}/results.parquet')
        SELECT year, constructorId, driverId,
               positionOrder / count(*) OVER (PARTITION BY raceId) AS q
        FROM r JOIN '{folder}/races.parquet' USING (raceId)""").fetchall()
    cars = {car: k for k, car in enumerate(sorted({r[:2] for r in rows}))}
    drivers = {driver: len(cars) + k for k, driver in enumerate(sorted({r[2] for r in rows}))}
    design = np.zeros((len(rows), len(cars) + len(drivers)))
    for k, (year, team, driver, _) in enumerate(rows):
        design[k, [cars[year, team], drivers[driver]]] = 1
    q = np.array([r[3] for r in rows])
    exact = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ (q - q.mean()))

    got = careers.driver_and_car_effects_job(spark, folder).collect()
    assert len(got) == len({r[:3] for r in rows}) and sum(r.results for r in got) == len(rows)
    for r in got:
        assert abs(r.car_effect - exact[cars[r.race_year, r.constructor_id]]) < 1e-4
        assert abs(r.driver_effect - exact[drivers[r.driver_id]]) < 1e-4


def test_profile_counts_nulls_blanks_and_distinct_values(spark):
    # Made-up rows with every kind of missing text.
    rows = [(1, "a", ("x", None)), (2, "A", None), (2, "", ("y", "\\N")), (None, "  ", ("y", " ")),
            (3, "\\N", ("z", "b")), (3, None, ("z", "b"))]
    feed = spark.createDataFrame(rows, "id BIGINT, code STRING, name STRUCT<first: STRING, last: STRING>")
    got = {r.column_name: tuple(r)[2:] for r in profile.profile(feed, "feed").collect()}
    assert got == {"id": (6, 1, 0, 3), "code": (6, 1, 3, 5), "name.first": (6, 1, 0, 3),
                   "name.last": (6, 2, 2, 3)}
    empty = profile.profile(feed.limit(0), "feed").collect()
    assert len(empty) == 4 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in empty)


def test_distinct_values_of_the_feeds_are_close(spark, small_dir):
    for r in profile.feed_profile(Feeds(spark, small_dir)).collect():
        rows, nulls, exact = duckdb.sql(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) "
            f"FROM '{small_dir}/{r.dataset}.parquet'").fetchall()[0]
        assert (r.rows, r.nulls) == (rows, nulls)
        assert abs(r.distinct_values - exact) <= max(1, 0.05 * exact), r

"""Models: held-out quality on the test tables, and ratings against a plain-Python replay."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chequered.plans import models
from chequered.plans.tables import Feeds


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = np.asarray(scores)[order]
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    labels = np.asarray(labels, dtype=bool)
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_classifier_ranks_at_least_as_well_as_grid(spark, request, tables):
    feeds = Feeds(spark, request.getfixturevalue(tables))
    scored = models.points_finish_classifier(feeds).toPandas()
    facts = (models.points_finish_features(feeds).where(F.col("race_year") > 2015)
             .select("result_id", "grid", F.col("label").alias("truth")).toPandas())
    merged = scored.merge(facts, on="result_id")
    assert len(merged) == len(scored) == len(facts) == scored.result_id.nunique()
    assert (merged.label == merged.truth).all()
    assert scored.score.between(0, 1).all()
    assert _auc(merged.score, merged.label) >= _auc(-merged.grid, merged.label) - 0.01


def test_forecast_beats_previous_lap(spark, small_dir):
    scored = models.lap_time_forecast(Feeds(spark, small_dir)).toPandas()
    assert (scored.race_year > models.TRAIN_LAST_SEASON).all()
    model_error = np.abs(scored.actual_ms - scored.forecast_ms).mean()
    naive_error = np.abs(scored.actual_ms - scored.previous_ms).mean()
    assert model_error < naive_error


def _replay(cars, races, k=models.K_FACTOR):
    """Season rating periods replayed one race and one pair at a time."""
    ratings = defaultdict(lambda: models.BASE_RATING)
    out = {}
    for year in sorted({y for y, _ in races.values()}):
        season = sorted((rid for rid, (y, _) in races.items() if y == year),
                        key=lambda rid: (races[rid][1] is None, races[rid][1] or dt.date.min, rid))
        start = dict(ratings)
        running = defaultdict(float)
        count = defaultdict(int)
        for race in season:
            field = {d: p for (r, d), p in cars.items() if r == race}
            for driver, place in field.items():
                own = start.get(driver, models.BASE_RATING)
                rivals = [(d, p) for d, p in field.items() if d != driver]
                total = 0.0
                for rival, rival_place in rivals:
                    score = 1.0 if place < rival_place else 0.5 if place == rival_place else 0.0
                    other = start.get(rival, models.BASE_RATING)
                    total += score - 1.0 / (1.0 + 10 ** ((other - own) / 400.0))
                delta = k * total / len(rivals) if rivals else 0.0
                count[driver] += 1
                before = own + running[driver]
                running[driver] += delta
                out[(race, driver)] = (year, count[driver], before, own + running[driver])
        for driver, change in running.items():
            ratings[driver] = start.get(driver, models.BASE_RATING) + change
    return out


def test_ratings_match_a_sequential_replay(spark, tmp_path):
    # Invented races: a dead heat, a car alone in its race, a driver entered twice
    # in one race, an undated race and a result of an unknown race.
    races = {1: (2000, dt.date(2000, 3, 1)), 2: (2000, dt.date(2000, 4, 1)),
             3: (2000, None), 4: (2001, dt.date(2001, 3, 1)), 5: (2001, dt.date(2001, 5, 1))}
    rows = [(1, 1, 10, 1), (2, 1, 11, 2), (3, 1, 12, 2), (4, 1, 10, 3),
            (5, 2, 10, 2), (6, 2, 11, 1), (7, 3, 12, 1),
            (8, 4, 10, 3), (9, 4, 11, 1), (10, 4, 12, 2), (11, 4, 12, 4), (12, 4, 13, 5),
            (13, 5, 13, 1), (14, 5, 10, 2), (15, 9, 10, 1), (15, 9, 10, 1)]
    n = "\\N"
    results = spark.createDataFrame(
        [(rid, race, drv, 1, 1, 1, None, "R", place, 0.0, 1, n, None, None, None, n, None, "1")
         for rid, race, drv, place in rows],
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, "
        "laps INT, time STRING, milliseconds INT, fastestLap INT, rank INT, "
        "fastestLapTime STRING, fastestLapSpeed FLOAT, statusId STRING")
    race_frame = spark.createDataFrame(
        [(rid, y, 1, 1, "R", d, n, "u") for rid, (y, d) in races.items()],
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING")

    class Frames(Feeds):
        def __init__(self):
            self._frames = {"results": results, "races": race_frame}

    got = {(r.race_id, r.driver_id): (r.race_year, r.season_races, r.rating_before,
                                      r.rating_after)
           for r in models.driver_skill_ratings(Frames(), str(tmp_path / "ratings")).collect()}
    cars = {}
    for _, race, driver, place in rows:
        if race in races:
            cars[(race, driver)] = min(place, cars.get((race, driver), place))
    want = _replay(cars, races)
    assert got.keys() == want.keys()
    for key, (year, number, before, after) in want.items():
        g = got[key]
        assert g[:2] == (year, number)
        assert math.isclose(g[2], before, abs_tol=1e-9) and math.isclose(g[3], after, abs_tol=1e-9)

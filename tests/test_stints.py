"""Pace changes within stints against an exhaustive search and planted changes."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np

from chequered.plans import stints


def _cheapest(times):
    """Every way to cut the laps, compared in full."""
    laps, found = len(times), []
    for runs in range(1, laps // 3 + 1):
        for cuts in itertools.combinations(range(1, laps), runs - 1):
            edges = [0, *cuts, laps]
            lengths = [b - a for a, b in itertools.pairwise(edges)]
            if min(lengths) >= 3:
                parts = [times[a:b] for a, b in itertools.pairwise(edges)]
                cost = sum(3000 + sum(abs(t - statistics.median(part)) for t in part) for part in parts)
                found.append((cost, runs, [-length for length in lengths]))
    return [-length for length in min(found)[2]] if found else []


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(4)
    for laps in [0, 1, 2, 3, 5, 6] + [rng.randrange(6, 14) for _ in range(60)]:
        times = [90_000 + rng.choice([0, 500, 1000, 3000]) for _ in range(laps)]
        assert stints.pace_runs(np.array(times, np.int64)) == _cheapest(times)


def test_planted_changes_are_found():
    rng = np.random.default_rng(5)
    times = np.concatenate([rng.integers(0, 300, n) + pace for n, pace in ((12, 90_000), (9, 92_500), (15, 91_000))])
    assert stints.pace_runs(times) == [12, 9, 15]


def test_runs_cover_every_clean_lap_once(spark, odd_dir):
    runs = stints.stint_pace_changes_job(spark, odd_dir).collect()
    full = {(r.race_id, r.driver_id, r.stint): r.clean_laps for r in stints.race_stints_job(spark, odd_dir).collect()}
    laps = {}
    for run in runs:
        key = (run.race_id, run.driver_id, run.stint)
        laps[key] = laps.get(key, 0) + run.laps
        assert run.laps >= 3 and (run.change_ms is None) == (run.run == 1)
    assert laps == {key: clean for key, clean in full.items() if clean >= 3}

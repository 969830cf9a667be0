"""Jobs over laps deal them to tasks by their number, and shuffle them once."""

from __future__ import annotations

import re

import pytest

from chequered.operators import relational
from chequered.plans import laps, models, pits, stints, weekend
from chequered.plans.tables import Feeds

JOBS = {
    "overtakes_per_race": laps.overtakes_per_race,
    "stint_pace_changes": stints.stint_pace_changes,
    "race_stints": stints.race_stints,
    "gap_to_leader": laps.gap_to_leader,
    "circuit_overtaking_difficulty": laps.circuit_overtaking_difficulty,
    "pit_stop_position_change": pits.pit_stop_position_change,
    "lap_position_changes": laps.lap_position_changes,
    "pit_undercut_attempts": pits.pit_undercut_attempts,
    "lap_time_forecast": models.lap_forecast_features,
    "fastest_lap_per_race": laps.fastest_lap_per_race,
    "laps_led": laps.laps_led,
    "driver_race_lap_stats": laps.driver_race_lap_stats,
    "race_weekend_facts": weekend.race_weekend_facts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_laps_are_dealt_by_their_number(spark, small_dir, monkeypatch, capsys, name):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1000)
    feeds = Feeds(spark, small_dir)
    capsys.readouterr()
    JOBS[name](feeds).explain()
    dealt = {int(n) for n in re.findall(r"hashpartitioning\(raceId#\d+L?, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)}
    least = feeds.lap_times.count() / 1000
    assert dealt and all(least <= n <= 1.1 * least + 1 for n in dealt)

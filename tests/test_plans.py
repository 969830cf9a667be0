"""Shape of the physical plans: no Python per row, pruned scans, one shuffle of the laps."""

from __future__ import annotations

import re

import pytest

from chequered.plans import (championship, laps, pits, qualifying, records, reports, seasons,
                             teammates)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = [
    reports.championship_leaders_job, reports.team_all_time_points_job,
    records.race_winners_job, records.driver_career_totals_job, records.circuit_history_job,
    seasons.season_points_progression_job, seasons.standings_reconciliation_job,
    laps.fastest_lap_per_race_job, laps.driver_race_lap_stats_job, laps.lap_position_changes_job,
    laps.laps_led_job, laps.approx_lap_time_quantiles_job, pits.team_pit_stop_performance_job,
    qualifying.qualifying_best_times_job, teammates.teammate_race_duel_job,
    laps.gap_to_leader_job, laps.neutralised_laps_job, pits.pit_undercut_attempts_job,
    seasons.team_form_job, championship.championship_decider_job,
    teammates.qualifying_teammate_gap_job, laps.driver_consistency_job,
    qualifying.grid_penalty_history_job, laps.circuit_overtaking_difficulty_job,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("job", [laps.fastest_lap_per_race_job, laps.driver_race_lap_stats_job,
                                 laps.lap_position_changes_job, laps.gap_to_leader_job,
                                 laps.approx_lap_time_quantiles_job],
                         ids=lambda j: j.__name__)
def test_lap_jobs_shuffle_laps_once(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert len(re.findall(r"Exchange (hash|range)partitioning", plan)) == 1


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.championship_leaders_job(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(set(schemas)) == 5
    for schema in schemas:
        assert "url" not in schema and "statusId" not in schema and "milliseconds" not in schema
    classification = _plan(reports.race_classification_job(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", classification)
    assert any("EqualTo(year,2020)" in p and "EqualTo(name,Estrava Grand Prix)" in p
               for p in pushed)

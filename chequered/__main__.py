"""Command line: run the batch jobs against storage paths.

    python -m chequered ingest  --raw RAW --processed PROCESSED [--label LABEL]
    python -m chequered publish --processed PROCESSED --presentation PRESENTATION
    python -m chequered report  NAME --feeds FEEDS --out OUT
    python -m chequered results-batch --raw BATCH.json --table DB.TABLE [--location PATH]

``ingest`` fully refreshes the eight processed datasets from the raw feed
files; ``publish`` rebuilds the three presentation tables from them;
``results-batch`` loads a results feed file (JSON lines) into a race-partitioned
catalog table, replacing only the races it contains; ``report`` runs one analytics job over raw feeds landed as Parquet
(``FEEDS/<name>.parquet``) and writes its result as Parquet to ``OUT``, which
must not exist yet.
Cluster settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse

from chequered.plans import (championship, laps, models, pits, qualifying, quality, records,
                             reports, seasons, teammates)
from chequered.plans.datasets import RESULTS
from chequered.plans.incremental import load_results_batch
from chequered.plans.ingest import load_all
from chequered.plans.tables import RacingTables
from chequered.session import build_session
from chequered.sources import readers

REPORTS = {
    "race_results": reports.race_results_job,
    "driver_standings": reports.driver_standings_job,
    "constructor_standings": reports.constructor_standings_job,
    "team_all_time_points": reports.team_all_time_points_job,
    "championship_leaders": reports.championship_leaders_job,
    "championship_decider": championship.championship_decider_job,
    "race_winners": records.race_winners_job,
    "driver_career_totals": records.driver_career_totals_job,
    "circuit_history": records.circuit_history_job,
    "driver_standings_by_id": seasons.driver_standings_by_id_job,
    "constructor_standings_by_id": seasons.constructor_standings_by_id_job,
    "season_points_progression": seasons.season_points_progression_job,
    "season_calendar": seasons.season_calendar_job,
    "team_form": seasons.team_form_job,
    "team_reliability_by_season": seasons.team_reliability_by_season_job,
    "fastest_lap_per_race": laps.fastest_lap_per_race_job,
    "driver_race_lap_stats": laps.driver_race_lap_stats_job,
    "lap_position_changes": laps.lap_position_changes_job,
    "laps_led": laps.laps_led_job,
    "circuit_overtaking_difficulty": laps.circuit_overtaking_difficulty_job,
    "gap_to_leader": laps.gap_to_leader_job,
    "neutralised_laps": laps.neutralised_laps_job,
    "driver_consistency": laps.driver_consistency_job,
    "pit_stop_summary": pits.pit_stop_summary_job,
    "team_pit_stop_performance": pits.team_pit_stop_performance_job,
    "pit_stop_position_change": pits.pit_stop_position_change_job,
    "pit_undercut_attempts": pits.pit_undercut_attempts_job,
    "qualifying_best_times": qualifying.qualifying_best_times_job,
    "pole_to_win_conversion": qualifying.pole_to_win_conversion_job,
    "grid_penalty_history": qualifying.grid_penalty_history_job,
    "teammate_race_duel": teammates.teammate_race_duel_job,
    "teammate_components": teammates.teammate_components_job,
    "qualifying_teammate_gap": teammates.qualifying_teammate_gap_job,
    "orphan_results_report": quality.orphan_results_report_job,
    "driver_skill_ratings": models.driver_skill_ratings_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chequered")
    commands = parser.add_subparsers(dest="command", required=True)
    ingest = commands.add_parser("ingest", help="full refresh of the processed datasets")
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--processed", required=True)
    ingest.add_argument("--label", default="")
    publish = commands.add_parser("publish", help="rebuild the presentation tables")
    publish.add_argument("--processed", required=True)
    publish.add_argument("--presentation", required=True)
    publish.add_argument("--by-season", action="store_true",
                         help="store the wide results table in one folder per season")
    publish.add_argument("--versions", action="store_true",
                         help="keep the old tables readable until the new ones are complete")
    report = commands.add_parser("report", help="run one analytics job")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--feeds", required=True)
    report.add_argument("--out", required=True)
    batch = commands.add_parser("results-batch",
                                help="load a results batch, replacing only its races")
    batch.add_argument("--raw", required=True, help="results feed file or folder (JSON lines)")
    batch.add_argument("--table", required=True)
    batch.add_argument("--location", default=None)
    batch.add_argument("--label", default="")
    args = parser.parse_args(argv)

    spark = build_session("chequered")
    if args.command == "ingest":
        load_all(spark, args.raw, args.processed, args.label).show(truncate=False)
    elif args.command == "publish":
        tables = RacingTables.from_processed(spark, args.processed)
        reports.publish_reports(spark, tables, args.presentation,
                                race_results_by_season=args.by_season,
                                versioned=args.versions).show(truncate=False)
    elif args.command == "results-batch":
        raw = readers.read_json(spark, args.raw, RESULTS.schema)
        load_results_batch(spark, raw, args.table, args.location, args.label)
    else:
        REPORTS[args.name](spark, args.feeds).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

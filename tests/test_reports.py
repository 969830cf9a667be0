"""Reports on a small hand-built season set, and the wide table on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chequered.plans import reports
from chequered.plans.datasets import SPECS, conform
from chequered.plans.tables import RacingTables
from chequered.sources import schemas
from tests.oracle import assert_same_rows, duckdb_rows, sql_text

RUN_TIME = dt.datetime(2024, 1, 2, 3, 4, 5)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def golden(spark):
    """Invented rows covering ties, a wins tie-break, a team switch, NULL points and orphans."""
    n = r"\N"
    circuits = [(1, "c1", "C1", "Portside", "X", 0.0, 0.0, None, "u"),
                (2, "c2", "C2", "Highfield, North", "X", 0.0, 0.0, None, "u")]
    races = [(10, 2020, 1, 2, "Summit Grand Prix", dt.date(2020, 7, 5), "13:10:00", "u"),
             (11, 2020, 2, 1, "Harbour Grand Prix", dt.date(2020, 12, 13), "17:10:00", "u"),
             (12, 2019, 1, 2, "Summit Grand Prix", dt.date(2019, 7, 7), n, "u"),
             (13, 2019, 2, 99, "Orphan Grand Prix", dt.date(2019, 8, 4), "12:00:00", "u")]
    constructors = [(1, "a", "Arrow", "N", "u"), (2, "b", "Bolt", "N", "u"),
                    (3, "c", "Comet", "N", "u"), (4, "d", "Dart", "N", "u")]
    drivers = [(1, "ash", None, None, ("Ana", "Ash"), None, "North", "u"),
               (2, "birch", None, None, ("Bo", "Birch"), None, "South", "u"),
               (3, "cedar", None, None, ("Cy", "Cedar"), None, "East", "u"),
               (4, "dal", None, None, ("Dee", "Dál"), None, "West", "u"),
               (5, "eli", None, None, ("Eli", None), None, "North", "u")]

    def result(rid, race, driver, team, position, points):
        return (rid, race, driver, team, 1, 1, position, "1", 1, points, 1, n, None, None,
                None, n, None, "1")

    results = [result(1, 10, 1, 1, 1, 10.0), result(2, 10, 2, 2, 2, 6.0),
               result(3, 10, 3, 2, 3, 4.0), result(4, 10, 4, 3, 4, 0.5),
               result(5, 11, 1, 1, None, 0.0), result(6, 11, 2, 2, 3, 4.0),
               result(7, 11, 3, 1, 1, 10.0), result(8, 11, 5, 3, None, None),
               result(9, 12, 1, 1, 1, 10.0), result(10, 12, 99, 2, 2, 6.0),
               result(11, 13, 2, 2, 1, 10.0), result(12, 12, 4, 99, 3, 4.0)]
    raw = {"circuits": circuits, "races": races, "constructors": constructors,
           "drivers": drivers, "results": results}
    frames = {name: conform(SPECS[name], _frame(spark, name, rows), "", RUN_TIME)
              for name, rows in raw.items()}
    return RacingTables.from_frames(frames)


def test_wide_table_drops_orphans(golden):
    wide = reports.race_results(golden, RUN_TIME)
    assert wide.count() == 9
    assert wide.select("created_date").distinct().collect()[0][0] == RUN_TIME
    undated = wide.where(F.col("race_date").isNull()).collect()
    assert [r.race_name for r in undated] == ["Summit Grand Prix"]


def test_driver_standings_ties_and_team_switch(golden):
    rows = reports.driver_standings(reports.race_results(golden)).collect()
    def order(t):
        return tuple((x is None, x) for x in t)

    got = sorted(((r.race_year, r.driver_name, r.team, r.total_points, r.wins, r.rank)
                  for r in rows), key=order)
    assert got == sorted([
        (2019, "Ana Ash", "Arrow", 10.0, 1, 1),
        (2020, "Ana Ash", "Arrow", 10.0, 1, 1),
        (2020, "Cy Cedar", "Arrow", 10.0, 1, 1),
        (2020, "Bo Birch", "Bolt", 10.0, 0, 3),
        (2020, "Cy Cedar", "Bolt", 4.0, 0, 4),
        (2020, "Dee Dál", "Comet", 0.5, 0, 5),
        (2020, None, "Comet", None, 0, 6),
    ], key=order)


def test_constructor_standings(golden):
    rows = reports.constructor_standings(reports.race_results(golden)).collect()
    got = sorted((r.race_year, r.team, r.total_points, r.wins, r.rank) for r in rows)
    assert got == [(2019, "Arrow", 10.0, 1, 1), (2020, "Arrow", 20.0, 2, 1),
                   (2020, "Bolt", 14.0, 0, 2), (2020, "Comet", 0.5, 0, 3)]


def test_team_totals_count_results_of_unknown_races(golden):
    rows = {r.team: r.points for r in reports.team_all_time_points(golden).collect()}
    assert rows == {"Arrow": 30.0, "Bolt": 30.0, "Comet": 0.5}
    assert reports.team_results(golden).count() == 11
    assert reports.team_all_time_points(golden, "Bolt").collect()[0].points == 30.0
    assert reports.team_all_time_points(golden, "bolt").count() == 0


def test_classification_order(golden):
    rows = reports.race_classification(reports.race_results(golden), 2020,
                                       "Harbour Grand Prix").collect()
    assert [(r.driver_name, r.points) for r in rows] == [
        ("Cy Cedar", 10.0), ("Bo Birch", 4.0), ("Ana Ash", 0.0), (None, None)]


def test_classification_matches_sql_in_order(spark, small_dir, odd_dir):
    for feed_dir in (small_dir, odd_dir):
        ordered = reports.race_classification_job(spark, feed_dir).drop("created_date")
        assert_same_rows(ordered, feed_dir, sql_text("race_classification_rows"))
        _, expected = duckdb_rows(feed_dir, sql_text("race_classification_rows"))
        keys = [(r.points, r.position) for r in ordered.collect()]
        assert keys == [(e[11], e[12]) for e in expected]


def test_publish_reports_stores_three_tables(spark, golden, tmp_path):
    counts = reports.publish_reports(spark, golden, str(tmp_path), RUN_TIME).collect()
    assert {r.dataset: r.rows for r in counts} == {
        "race_results": 9, "driver_standings": 7, "constructor_standings": 4}
    again = reports.publish_reports(spark, golden, str(tmp_path), RUN_TIME).collect()
    assert sorted(again) == sorted(counts)
    for _ in range(2):
        kept = reports.publish_reports(spark, golden, str(tmp_path / "versions"), RUN_TIME, versioned=True)
        assert sorted(kept.collect()) == sorted(counts)


def test_command_line_report(spark, small_dir, tmp_path):
    from chequered.__main__ import main
    out = str(tmp_path / "calendar")
    main(["report", "season_calendar", "--feeds", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == 77


def test_wide_table_stored_by_season_prunes_on_season(spark, golden, tmp_path):
    root = str(tmp_path / "presentation")
    counts = reports.publish_reports(spark, golden, root, RUN_TIME, race_results_by_season=True)
    assert {r.dataset: r.rows for r in counts.collect()}["race_results"] == 9
    stored = spark.read.schema(reports.RACE_RESULTS_SCHEMA).parquet(f"{root}/race_results")
    season = stored.where(F.col("race_year") == 2019)
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(race_year" in plan
    assert season.count() == 1


def test_reports_from_the_processed_zone(spark, golden, tmp_path):
    from chequered.plans.datasets import read_processed
    from chequered.sources.writers import write_dataset
    root = str(tmp_path / "processed")
    for name in ("circuits", "races", "constructors", "drivers", "results"):
        write_dataset(golden[name], f"{root}/{name}", SPECS[name].partition_by)
    assert read_processed(spark, SPECS["races"], root).columns == SPECS["races"].output_columns
    stored = RacingTables.from_processed(spark, root)
    want = sorted(map(tuple, reports.driver_standings(reports.race_results(golden)).collect()),
                  key=str)
    got = sorted(map(tuple, reports.driver_standings(reports.race_results(stored)).collect()),
                 key=str)
    assert got == want
    one_race = reports.race_classification(reports.race_results(stored), 2020,
                                           "Harbour Grand Prix")
    assert [r.points for r in one_race.collect()] == [10.0, 4.0, 0.0, None]
    plan = one_race._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_command_line_results_batch(spark, tmp_path):
    from chequered.__main__ import main
    feed = tmp_path / "results.json"
    # Invented batch of two results in two races.
    feed.write_text('{"resultId": 1, "raceId": 7, "driverId": 1, "constructorId": 1, '
                    '"points": 10.0, "statusId": "1"}\n'
                    '{"resultId": 2, "raceId": 8, "driverId": 2, "constructorId": 1, '
                    '"points": 6.0, "statusId": "1"}\n')
    table = "cli_results_batch"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    main(["results-batch", "--raw", str(feed), "--table", table,
          "--location", str(tmp_path / "table")])
    rows = sorted((r.race_id, r.result_id, r.points) for r in spark.table(table).collect())
    assert rows == [(7, 1, 10.0), (8, 2, 6.0)]
    spark.sql(f"DROP TABLE {table}")


def test_report_jobs_replace_their_stored_table(spark, tiny_dir, tmp_path):
    from chequered.plans import reports
    root = str(tmp_path)
    for _ in range(2):
        shown = reports.driver_standings_job(spark, tiny_dir, root)
        stored = spark.read.parquet(f"{root}/driver_standings")
        want = reports.driver_standings(reports.race_results(reports.landed(spark, tiny_dir)))
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert shown.columns == want.columns and shown.count() == stored.count()

"""Readers and sinks on small files written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chequered.functions.columns import date_and_clock_to_timestamp, lap_time_ms
from chequered.sources import readers, writers


def test_csv_binds_by_position_and_keeps_backslash_n_text(spark, tmp_path):
    path = tmp_path / "races.csv"
    path.write_text("a,b,c\n1,\\N,\\N\n2,,x\n3,1.5,y,extra\n4\n")
    df = readers.read_csv(spark, str(path), "id INT, n INT, s STRING", header=True)
    rows = {r.id: (r.n, r.s) for r in df.collect()}
    assert rows == {1: (None, "\\N"), 2: (None, "x"), 3: (None, "y"), 4: (None, None)}


def test_csv_folder_reads_visible_files_only(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1\n")
    (tmp_path / "b.txt").write_text("2\n")
    (tmp_path / "_c.csv").write_text("3\n")
    (tmp_path / ".d.csv").write_text("4\n")
    df = readers.read_csv(spark, str(tmp_path), "v INT", header=False)
    assert sorted(r.v for r in df.collect()) == [1, 2]


def test_json_lines_mistyped_fields_become_null(spark, tmp_path):
    path = tmp_path / "results.json"
    path.write_text('{"id": 1, "p": "7", "t": 26.890}\n{"id": 2, "p": 3, "t": "x"}\nnot json\n')
    df = readers.read_json(spark, str(path), "id INT, p INT, t STRING")
    rows = sorted(df.collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in rows] == [(1, None, "26.890"), (2, 3, "x"), (None, None, None)]


def test_multiline_document_gives_every_record(spark, tmp_path):
    path = tmp_path / "pit_stops.json"
    path.write_text(json.dumps([{"raceId": 1, "stop": "1"}, {"raceId": 1, "stop": "2"},
                                {"raceId": "x", "stop": "3"}], indent=2))
    df = readers.read_json(spark, str(path), "raceId BIGINT, stop STRING", multiline=True)
    assert sorted((r.raceId, r.stop) for r in df.collect()
                  if r.raceId is not None) == [(1, "1"), (1, "2")]
    assert df.count() == 3


def test_static_partitioned_overwrite_drops_absent_partitions(spark, tmp_path):
    path = str(tmp_path / "races")
    writers.write_dataset(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"),
                          path, "k")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writers.write_dataset(spark.createDataFrame([(2, "c"), (3, "d")], "k INT, v STRING"),
                              path, "k")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    back = readers.read_parquet(spark, path, "v STRING, k INT")
    assert sorted((r.k, r.v) for r in back.collect()) == [(2, "c"), (3, "d")]
    folders = sorted(p.name for p in (tmp_path / "races").iterdir() if p.is_dir())
    assert folders == ["k=2", "k=3"]
    for folder in folders:
        files = [p for p in (tmp_path / "races" / folder).iterdir() if p.suffix == ".parquet"]
        assert len(files) == 1


def test_partition_upsert_keeps_other_partitions_and_matches_by_name(spark, tmp_path):
    table = "chequered_test_db.upsert_target"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    location = str(tmp_path / "table")
    first = spark.createDataFrame([(1, 10, 100), (2, 20, 200)], "k INT, a INT, b INT")
    writers.overwrite_partitions(spark, first, table, "k", location)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    # Same columns in another order: values must follow names, not positions.
    second = spark.createDataFrame([(21, 2, 201), (30, 3, 300)], "a INT, k INT, b INT")
    writers.overwrite_partitions(spark, second, table, "k", location)
    writers.overwrite_partitions(spark, second, table, "k", location)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    rows = sorted((r.k, r.a, r.b) for r in spark.table(table).collect())
    assert rows == [(1, 10, 100), (2, 21, 201), (3, 30, 300)]
    assert spark.table(table).columns == ["a", "b", "k"]
    with pytest.raises(ValueError):
        writers.overwrite_partitions(
            spark, spark.createDataFrame([(1, 1)], "k INT, a INT"), table, "k", location)
    spark.sql(f"DROP TABLE {table}")


def test_move_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a INT, b INT, c INT")
    assert writers.move_column_last(df, "a").columns == ["b", "c", "a"]


@pytest.mark.parametrize("clock, expected", [
    ("13:10:00", dt.datetime(2020, 7, 5, 13, 10)),
    ("\\N", None), (None, None), ("", None), ("9:00:00", None), ("10:00", None),
    ("10:00:00Z", None), ("25:00:00", None),
])
def test_race_timestamp(spark, clock, expected):
    df = spark.createDataFrame([(dt.date(2020, 7, 5), clock)], "d DATE, t STRING")
    value = df.select(date_and_clock_to_timestamp("d", "t").alias("ts")).first().ts
    assert value == expected


@pytest.mark.parametrize("text, expected", [
    ("1:20.853", 80853), ("0:59.999", 59999), ("12:00.000", 720000),
    ("1:60.000", None), ("1:2.345", None), ("1:20.85", None), ("\\N", None), ("", None),
    (None, None), ("99999999999999999999:00.000", None),
])
def test_lap_time_ms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(lap_time_ms("t").alias("ms")).first().ms == expected


def test_lineage_columns_share_one_run_time(spark):
    from chequered.plans.datasets import CIRCUITS, conform
    from chequered.sources.schemas import CIRCUITS as RAW
    raw = spark.createDataFrame([(i, "r", "n", "l", "c", 0.0, 0.0, None, "u") for i in range(50)],
                                RAW)
    out = conform(CIRCUITS, raw, "feed-label")
    assert out.select("data_source", "ingestion_date").distinct().count() == 1
    assert out.where(F.col("data_source") != "feed-label").count() == 0


def test_strict_drop_and_distinct_values(spark):
    from chequered.operators.relational import distinct_values, drop_columns, stamp
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id INT, v STRING")
    assert drop_columns(df, "v").columns == ["id"]
    with pytest.raises(ValueError):
        drop_columns(df, "missing")
    assert {r.value for r in distinct_values(df, "v").collect()} == {"a", None}
    assert stamp(df, "v", F.lit("x")).where(F.col("v") == "x").count() == 3


def test_json_key_case_and_unknown_keys(spark, tmp_path):
    path = tmp_path / "teams.json"
    path.write_text('{"ID": 1, "name": "A", "extra": true}\n{"id": 2, "name": "B"}\n')
    rows = set(map(tuple, readers.read_json(spark, str(path), "id INT, name STRING").collect()))
    assert rows == {(None, "A"), (2, "B")}


def test_multiline_reader_on_broken_and_line_files(spark, tmp_path):
    truncated = tmp_path / "truncated.json"
    truncated.write_text('[{"a": 1}, {"a": 2}')
    assert [tuple(r) for r in readers.read_json(spark, str(truncated), "a INT",
                                                multiline=True).collect()] == [(None,)]
    lines = tmp_path / "lines.json"
    lines.write_text('{"a": 1}\n{"a": 2}\n')
    assert [r.a for r in readers.read_json(spark, str(lines), "a INT",
                                           multiline=True).collect()] == [1]


def test_null_partition_key_and_empty_partitioned_dataset(spark, tmp_path):
    path = str(tmp_path / "by_key")
    writers.write_dataset(spark.createDataFrame([(None, "a"), (1, "b")], "k INT, v STRING"),
                          path, "k")
    back = readers.read_parquet(spark, path, "v STRING, k INT")
    assert set(map(tuple, back.collect())) == {("a", None), ("b", 1)}
    empty = str(tmp_path / "empty")
    writers.write_dataset(spark.createDataFrame([], "k INT, v STRING"), empty, "k")
    assert readers.read_parquet(spark, empty, "v STRING, k INT").count() == 0


def test_empty_batch_leaves_partition_table_unchanged(spark, tmp_path):
    table = "chequered_test_db.empty_batch_target"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    location = str(tmp_path / "table")
    writers.overwrite_partitions(
        spark, spark.createDataFrame([(1, 10), (2, 20)], "k INT, a INT"), table, "k", location)
    writers.overwrite_partitions(spark, spark.createDataFrame([], "k INT, a INT"), table, "k",
                                 location)
    assert sorted(map(tuple, spark.table(table).collect())) == [(10, 1), (20, 2)]
    spark.sql(f"DROP TABLE {table}")


def test_times_followed_by_a_line_break_are_no_times(spark):
    from chequered.functions.columns import date_and_clock_to_timestamp, lap_time_ms
    # Invented texts, each with a stray line break at its end.
    df = spark.createDataFrame([("13:00:00\n", "1:23.456\n")], "clock STRING, lap STRING")
    row = df.select(date_and_clock_to_timestamp(F.to_date(F.lit("2020-01-01")), "clock").alias("at"),
                    lap_time_ms("lap").alias("ms")).first()
    assert row.at is None and row.ms is None


def test_a_dominant_partition_is_written_by_several_tasks(spark, tmp_path):
    from chequered.sources.writers import write_dataset
    path = str(tmp_path / "out")
    df = spark.range(8000, numPartitions=8).withColumn("season", F.when(F.col("id") % 100 == 0, 2019).otherwise(2020))
    write_dataset(df, path, "season", inputs_per_file=2)
    files = spark.read.parquet(path).where("season = 2020").select(F.input_file_name()).distinct().count()
    assert files > 1 and spark.read.parquet(path).count() == 8000
    write_dataset(df.where("season = 2020"), path, "season")
    assert [r.season for r in spark.read.parquet(path).select("season").distinct().collect()] == [2020]


def test_small_partitions_have_no_checksum_files(spark, tmp_path):
    from chequered.sources.writers import write_dataset
    write_dataset(spark.range(20).withColumn("k", F.col("id") % 5), str(tmp_path / "out"), "k")
    for folder in (tmp_path / "out").glob("k=*"):
        assert [p.suffix for p in folder.iterdir()] == [".parquet"]
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_table_loads_are_written_by_several_tasks(spark, tmp_path):
    table = "chequered_test_db.several_writers"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    batch = spark.range(200).withColumn("k", F.col("id") % 40)
    for _ in range(2):
        writers.overwrite_partitions(spark, batch, table, "k", str(tmp_path / "table"))
        files = [p for p in (tmp_path / "table").glob("k=*/*")]
        assert len(files) == 40 and {p.suffix for p in files} == {".parquet"}
        # A file is named after the task that wrote it.
        assert len({p.name.split("-")[1] for p in files}) > 1
    assert spark.table(table).count() == 200
    spark.sql(f"DROP TABLE {table}")


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    path = str(tmp_path / "out")
    writers.write_dataset(spark.range(60).withColumn("k", F.col("id")), path, "k")
    sc, group = spark.sparkContext, "list-folders"
    sc.setJobGroup(group, group)
    try:
        readers.read_parquet(spark, path, "id BIGINT, k BIGINT")
        tracker = sc.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 2 * sc.defaultParallelism

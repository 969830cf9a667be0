"""Versioned datasets: complete versions, failed loads, replaced and emptied partitions."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chequered.sources.versions import KeyedDataset, VersionedDataset

SCHEMA = "season INT, driver STRING, points DOUBLE"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_a_failed_load_leaves_the_published_version_readable(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    first = [(2019, "a", 1.0), (2020, None, None)]
    assert dataset.publish(spark.createDataFrame(first, SCHEMA)) == 1
    # Made to fail in its last task, after the others have written their rows.
    broken = spark.range(0, 4000, numPartitions=8).select(
        F.lit(2021).alias("season"), F.lit("b").alias("driver"),
        F.when(F.col("id") == 3999, F.raise_error(F.lit("broken feed"))).otherwise(F.col("id")).cast("double").alias("points"))
    with pytest.raises(PySparkException):
        dataset.publish(broken)
    assert _rows(dataset.read()) == _rows(spark.createDataFrame(first, SCHEMA))
    assert dataset.publish(spark.createDataFrame([(2022, "c", 3.0)], SCHEMA)) == 2
    assert _rows(dataset.read()) == [(2022, "c", 3.0)]


def test_versions_stay_readable_and_come_back(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path))
    with pytest.raises(ValueError):
        dataset.read()
    dataset.publish(spark.createDataFrame([(2019, "a", 1.0)], SCHEMA))
    reader = dataset.read()
    dataset.publish(spark.createDataFrame([(2020, "b", 2.0)], SCHEMA))
    assert _rows(reader) == [(2019, "a", 1.0)] == _rows(dataset.read(1))
    assert dataset.restore(1) == 3
    assert _rows(dataset.read()) == [(2019, "a", 1.0)] and _rows(dataset.read(2)) == [(2020, "b", 2.0)]
    assert [row.version for row in dataset.versions().orderBy("version").collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        dataset.restore(9)


def test_partitions_are_replaced_added_and_emptied(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), "season")
    dataset.replace(spark.createDataFrame([(2018, "a", 1.0), (2019, "b", 2.0), (2020, "c", 3.0), (None, "d", 4.0)], SCHEMA))
    dataset.replace(spark.createDataFrame([(2019, "new", 5.0), (2021, "e", 6.0)], SCHEMA), [2018, 2019, 1950])
    expected = [(2019, "new", 5.0), (2020, "c", 3.0), (2021, "e", 6.0), (None, "d", 4.0)]
    assert _rows(dataset.read()) == sorted(expected, key=str)
    dataset.replace(spark.createDataFrame([], SCHEMA), [2019, 2020, 2021, None])
    assert _rows(dataset.read()) == [] and dataset.read().schema["season"].dataType.simpleString() == "int"
    assert _rows(dataset.read(2)) == sorted(expected, key=str)


def test_keys_are_replaced_and_removed_without_a_folder_each(spark, tmp_path):
    dataset = KeyedDataset(spark, str(tmp_path), "season", SCHEMA)
    dataset.replace(spark.createDataFrame([(year, "a", 1.0) for year in [*range(500), None]], SCHEMA).coalesce(2))
    assert len(list(tmp_path.glob("data/**/*.parquet"))) <= 2
    reader = dataset.read()
    dataset.replace(spark.createDataFrame([(7, "b", 2.0), (7, "b", 2.0), (None, "c", 3.0), (900, "d", 4.0)], SCHEMA))
    for _ in range(2):
        dataset.remove(spark.createDataFrame([(year,) for year in range(8, 500)], "season INT"))
        assert _rows(dataset.read()) == sorted([*((year, "a", 1.0) for year in range(7)), (7, "b", 2.0), (7, "b", 2.0),
                                                (None, "c", 3.0), (900, "d", 4.0)], key=str)
    assert reader.count() == 501


def test_loads_in_one_session_do_not_affect_each_other(spark, tmp_path):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    one, other = (VersionedDataset(spark, str(tmp_path / name), "season") for name in ("one", "other"))
    one.replace(spark.createDataFrame([(2018, "a", 1.0), (2019, "b", 2.0)], SCHEMA))
    other.publish(spark.createDataFrame([(2018, "x", 1.0), (2019, "y", 2.0)], SCHEMA))
    one.replace(spark.createDataFrame([(2019, "z", 3.0)], SCHEMA))
    other.publish(spark.createDataFrame([(2020, "w", 4.0)], SCHEMA))
    assert _rows(one.read()) == [(2018, "a", 1.0), (2019, "z", 3.0)] and _rows(other.read()) == [(2020, "w", 4.0)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_a_filter_on_the_partition_column_prunes_folders(spark, tmp_path):
    dataset = VersionedDataset(spark, str(tmp_path), "season")
    dataset.replace(spark.createDataFrame([(year, "a", 1.0) for year in range(2000, 2020)], SCHEMA))
    dataset.replace(spark.createDataFrame([(2005, "b", 2.0)], SCHEMA))
    assert len(dataset.read().where("season = 2005").select("driver").distinct().collect()) == 1
    plan = dataset.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan

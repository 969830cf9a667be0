"""Streaming jobs on small invented files arriving in a watched folder."""

from __future__ import annotations

import os

import pytest

from chequered.sources.schemas import LAP_TIMES, PIT_STOPS, RESULTS
from chequered.streaming import lap_times as lap_streams
from chequered.streaming import pit_stops as pit_streams
from chequered.streaming import results as result_streams


def _arrive(spark, rows, schema, folder, name):
    """Write one Parquet file of ``rows`` into ``folder`` (through a hidden temp name)."""
    staging = os.path.join(folder, f".{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    part = next(p for p in os.listdir(staging) if p.endswith(".parquet"))
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_live_positions_ignore_late_and_repeated_rows(spark, tmp_path):
    watch, table, checkpoint = (str(tmp_path / d) for d in ("watch", "table", "ckpt"))
    os.makedirs(watch)
    # Invented laps: car 1 reaches lap 3, then a late row for lap 1 and a repeat of lap 3.
    _arrive(spark, [(1, 1, 1, 2, "1:30.000", 90000), (1, 1, 2, 1, "1:29.000", 89000),
                    (1, 2, 1, 1, "1:31.000", 91000)], LAP_TIMES, watch, "a")
    lap_streams.start_live_positions(spark, watch, table, checkpoint).awaitTermination()
    _arrive(spark, [(1, 1, 3, None, "1:28.000", 88000), (1, 1, 1, 2, "1:30.000", 90000)],
            LAP_TIMES, watch, "b")
    _arrive(spark, [(1, 1, 3, None, "1:28.000", 88000), (1, 2, 2, 2, "\\N", None)],
            LAP_TIMES, watch, "c")
    lap_streams.start_live_positions(spark, watch, table, checkpoint).awaitTermination()
    rows = {(r.race_id, r.driver_id): (r.last_lap, r.position, r.milliseconds)
            for r in lap_streams.read_live_positions(spark, table).collect()}
    assert rows == {(1, 1): (3, None, 88000), (1, 2): (2, 2, None)}
    batch = lap_streams.latest_lap_per_car(spark.read.schema(LAP_TIMES).parquet(watch))
    assert {(r.race_id, r.driver_id): (r.last_lap, r.position, r.milliseconds)
            for r in batch.collect()} == rows


def test_live_positions_take_waiting_files_in_batches(spark, tmp_path):
    watch, table, checkpoint = (str(tmp_path / d) for d in ("watch", "table", "ckpt"))
    most = lap_streams.FILES_PER_CORE * spark.sparkContext.defaultParallelism
    # One lap in each file.
    spark.range(0, most + 1, 1, most + 1).selectExpr(
        "1L AS raceId", "id AS driverId", "1 AS lap", "1 AS position", "'1:30.000' AS time",
        "90000 AS milliseconds").write.parquet(watch)
    stream = lap_streams.start_live_positions(spark, watch, table, checkpoint)
    stream.awaitTermination()
    assert max(batch.numInputRows for batch in stream.recentProgress) <= most
    assert lap_streams.read_live_positions(spark, table).count() == most + 1


def _result(result_id, race, driver, points):
    return (result_id, race, driver, 1, 1, 1, 1, "1", 1, points, 50, "\\N", None, None, None,
            "\\N", None, "1")


def test_results_upsert_keeps_latest_delivery(spark, tmp_path):
    watch, table, checkpoint = (str(tmp_path / d) for d in ("watch", "table", "ckpt"))
    os.makedirs(watch)
    _arrive(spark, [_result(1, 10, 1, 8.0), _result(2, 10, 2, 6.0), _result(1, 10, 1, 8.0)],
            RESULTS, watch, "a")
    result_streams.start_results_upsert(spark, watch, table, checkpoint).awaitTermination()
    # Invented correction: result 2 is redelivered with other points.
    _arrive(spark, [_result(2, 10, 2, 5.0), _result(3, 11, 1, 10.0)], RESULTS, watch, "b")
    result_streams.start_results_upsert(spark, watch, table, checkpoint).awaitTermination()
    rows = {r.result_id: r.points for r in result_streams.read_upserted_results(spark, table)
            .collect()}
    assert rows == {1: 8.0, 2: 5.0, 3: 10.0}


def test_results_upsert_takes_a_correction_from_the_same_batch(spark, tmp_path):
    watch, table, checkpoint = (str(tmp_path / d) for d in ("watch", "table", "ckpt"))
    os.makedirs(watch)
    # Invented results: the second file, and the last row of it, correct result 1.
    _arrive(spark, [_result(1, 10, 1, 8.0), _result(2, 10, 2, 6.0)], RESULTS, watch, "a")
    _arrive(spark, [_result(1, 10, 1, 7.0), _result(1, 10, 1, 4.0)], RESULTS, watch, "b")
    result_streams.start_results_upsert(spark, watch, table, checkpoint).awaitTermination()
    rows = {r.result_id: r.points for r in result_streams.read_upserted_results(spark, table)
            .collect()}
    assert rows == {1: 4.0, 2: 6.0}


def test_lap_time_ingest_takes_each_file_once(spark, tmp_path):
    watch, out, checkpoint = (str(tmp_path / d) for d in ("watch", "out", "ckpt"))
    os.makedirs(watch)
    with open(os.path.join(watch, "a.csv"), "w") as handle:
        handle.write("1,1,1,1,1:30.000,90000\n1,1,1,1,1:30.000,90000\n")
    lap_streams.start_lap_times_ingest(spark, watch, out, checkpoint, "live").awaitTermination()
    lap_streams.start_lap_times_ingest(spark, watch, out, checkpoint, "live").awaitTermination()
    with open(os.path.join(watch, "b.csv"), "w") as handle:
        handle.write("1,1,2,1,\\N,\n")
    lap_streams.start_lap_times_ingest(spark, watch, out, checkpoint, "live").awaitTermination()
    rows = sorted((r.lap, r.time, r.milliseconds, r.data_source)
                  for r in lap_streams.read_ingested_lap_times(spark, out).collect())
    assert rows == [(1, "1:30.000", 90000, "live"), (1, "1:30.000", 90000, "live"),
                    (2, "\\N", None, "live")]


def _provisional(spark, numbers, points):
    rows = [(n, 1, n, 1, None, "R", float(points), 1, None) for n in numbers]
    return spark.createDataFrame(rows, result_streams.UPSERT_SCHEMA)


def test_a_log_of_many_batches_stays_short_and_keeps_its_rows(spark, tmp_path):
    log = result_streams.results_log(spark, str(tmp_path))
    write, expected = log.writer(), {}
    assert log.read().count() == 0
    for batch in range(21):
        # Made-up results: each batch corrects one of the batch before and adds one.
        write(_provisional(spark, [batch, batch + 1], batch), batch)
        expected |= {batch: float(batch), batch + 1: float(batch)}
        if batch in (2, 15, 20):
            assert {r.result_id: r.points for r in log.read().collect()} == expected
            assert len(log.folders()) == {2: 3, 15: 1, 20: 3}[batch]
    write(_provisional(spark, [20, 21], 20), 20)
    assert {r.result_id: r.points for r in log.read().collect()} == expected


def test_joining_that_is_cut_short_loses_nothing(spark, tmp_path, monkeypatch):
    log = result_streams.results_log(spark, str(tmp_path))
    for batch in range(3):
        log.append(_provisional(spark, [batch, 9], batch), batch)
    store, reader = log._list, log.read()

    def stopped(lines, number):
        if number:
            raise InterruptedError
        store(lines, number)

    with monkeypatch.context() as patched:
        # A stop after the joined rows are written and before they count.
        patched.setattr(log, "_list", stopped)
        with pytest.raises(InterruptedError):
            log.append(_provisional(spark, [3, 9], 3), 3)
    expected = {0: 0.0, 1: 1.0, 2: 2.0, 3: 3.0, 9: 3.0}
    assert len(log.folders()) == 4 and {r.result_id: r.points for r in log.read().collect()} == expected
    log.append(_provisional(spark, [4, 9], 4), 4)
    assert len(log.folders()) == 2
    assert {r.result_id: r.points for r in log.read().collect()} == expected | {4: 4.0, 9: 4.0}
    assert {r.result_id: r.points for r in reader.collect()} == {0: 0.0, 1: 1.0, 2: 2.0, 9: 2.0}


def test_pit_stops_meet_their_laps_whichever_comes_first(spark, tmp_path):
    stops, laps, table, checkpoint = (str(tmp_path / d) for d in ("stops", "laps", "table", "ckpt"))
    os.makedirs(stops), os.makedirs(laps)
    # Invented rows: car 1 stops before its lap is known, car 2's lap is there first, car 3's never comes.
    _arrive(spark, [(1, 1, "1", 5, "14:00:00", "22.0", 22000), (1, 3, "1", 6, "14:01:00", "21.0", 21000)],
            PIT_STOPS, stops, "a")
    _arrive(spark, [(1, 2, 7, 3, "1:52.000", 112000)], LAP_TIMES, laps, "a")
    pit_streams.start_live_pit_stops(spark, stops, laps, table, checkpoint).awaitTermination()
    assert pit_streams.read_live_pit_stops(spark, table).count() == 0
    _arrive(spark, [(1, 2, "1", 7, "14:02:00", "\\N", None)] * 2, PIT_STOPS, stops, "b")
    _arrive(spark, [(1, 1, 5, 2, "1:50.000", 110000)] * 2, LAP_TIMES, laps, "b")
    for _ in range(2):
        pit_streams.start_live_pit_stops(spark, stops, laps, table, checkpoint).awaitTermination()
        assert sorted(map(tuple, pit_streams.read_live_pit_stops(spark, table).collect())) == [
            (1, 1, "1", 5, 2, 110000, 22000, 88000), (1, 2, "1", 7, 3, 112000, None, None)]


def test_laps_that_wait_for_pit_stops_share_a_state_row_per_car(spark, tmp_path):
    stops, laps, table, checkpoint = (str(tmp_path / d) for d in ("stops", "laps", "table", "ckpt"))
    os.makedirs(stops), os.makedirs(laps)
    # Invented laps of two cars.
    _arrive(spark, [(1, car, lap, car, "1:30.000", 90000) for car in (1, 2) for lap in range(1, 51)], LAP_TIMES, laps, "a")
    query = pit_streams.start_live_pit_stops(spark, stops, laps, table, checkpoint)
    query.awaitTermination()
    # Two at most for each car, should the day change meanwhile.
    assert 2 <= max(sum(state["numRowsTotal"] for state in step["stateOperators"]) for step in query.recentProgress) <= 4

"""Streaming jobs end where the batch jobs over all delivered rows end.

The stream reads the stored telemetry and its later delivery as separate
micro-batches, so state carried across batches (dedup keys, window
aggregates, per-job export state, touched series and months) is exercised.
"""

from datetime import datetime

import pytest
from conftest import assert_same_frames

from jobloom import runs
from jobloom.functions.columns import valid_value
from jobloom.operators.delta import upsert_job_records
from jobloom.operators.series import high_cpu_runs
from jobloom.plans.restructure import restructure_all_months
from jobloom.sources.tables import (
    read_host_data,
    read_host_data_delta,
    read_job_data,
    read_job_data_delta,
)
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA
from jobloom.sources import lake
from jobloom.streaming import jobs, silence
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _all_telemetry(spark, d):
    return read_host_data(spark, d).unionByName(read_host_data_delta(spark, d))


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_stream_dedup_equals_distinct(spark, data_dir):
    assert_same_frames(runs.stream_dedup_telemetry(spark, data_dir),
                       _all_telemetry(spark, data_dir).distinct())


def test_stream_windows_equal_batch_windows(spark, data_dir):
    rows = _all_telemetry(spark, data_dir).where(F.col("time").isNotNull()
                                                 & F.col("host").isNotNull())
    v = valid_value("value")
    want = (rows.groupBy(F.window("time", "5 minutes").start.cast("timestamp_ntz")
                         .alias("window_start"), "host", "event")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean_value"),
                 F.max(v).alias("max_value")))
    assert_same_frames(runs.stream_metric_windows(spark, data_dir), want)


def test_stream_job_upsert_equals_batch_upsert(spark, data_dir):
    want = upsert_job_records(read_job_data(spark, data_dir),
                              read_job_data_delta(spark, data_dir)).distinct()
    assert_same_frames(runs.stream_job_state_upsert(spark, data_dir), want)


def test_job_records_of_later_exports_win_in_any_order(spark, tmp_path):
    # Job records made up for the test; the later export's file arrives first.
    def export(name, seq, records):
        rows = [(jid, limit, seq) for jid, limit in records]
        spark.createDataFrame(rows, "jid string, timelimit double, seq long").coalesce(1) \
            .write.parquet(f"{tmp_path}/in/{name}")

    schema = T.StructType([*JOB_DATA_SCHEMA.fields, T.StructField("seq", T.LongType())])
    nan = float("nan")
    for name, seq, records in (("a", 1, [("x", nan), ("x", nan), ("x", 2.0), (None, 5.0)]),
                               ("b", 0, [("x", 9.0), ("y", 1.0), (None, 5.0), (None, 6.0)])):
        export(name, seq, records)
        stream = jobs.read_stream(spark, f"{tmp_path}/in/*", schema, max_files_per_trigger=1)
        jobs.run_to_end(jobs.start_job_state(stream, f"{tmp_path}/log", f"{tmp_path}/checkpoint"))
    table = jobs.current_job_table(spark, f"{tmp_path}/log")
    assert sorted(str((r["jid"], r["timelimit"])) for r in table.collect()) == sorted(
        map(str, [("x", nan), ("x", 2.0), ("y", 1.0), (None, 5.0), (None, 6.0)]))


def test_stream_alerts_equal_batch_runs(spark, data_dir):
    assert_same_frames(runs.stream_high_cpu_alerts(spark, data_dir),
                       high_cpu_runs(_all_telemetry(spark, data_dir)))


def test_alerts_across_midnight_with_late_readings(spark, tmp_path):
    # Made-up readings, one file a batch: job 1 is busy over three days with a gap that a late
    # calm reading fills, job 2 only at the edges of days that don't follow each other.
    def at(day, hour):
        return datetime(2022, 9, day, hour)

    def rows(jid, *levels):
        return [(t, "n1", jid, "cpuuser", "%", v) for t, v in levels]

    batches = [rows("1", (at(1, 22), 99.0), (at(1, 23), 99.0), (at(3, 1), 97.0), (at(3, 2), 20.0))
               + rows("2", (at(1, 23), 99.0), (at(1, 22), 96.0), (at(2, 5), 5.0), (at(3, 0), 99.0)),
               rows("1", (at(2, 1), 98.0), (at(2, 2), 98.0), (at(1, 22), 10.0)),
               [(None, "n1", "1", "cpuuser", "%", 99.0)],
               rows("1", (at(2, 3), float("nan")), (at(1, 21), 95.0)) + rows("2", (at(3, 1), 95.0), (at(3, 2), 95.0))]
    folder, seen = str(tmp_path / "in"), []
    for batch in batches:
        spark.createDataFrame(batch, HOST_DATA_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        seen += batch
        stream = jobs.read_stream(spark, folder, HOST_DATA_SCHEMA)
        jobs.run_to_end(jobs.start_high_cpu_alerts(stream, f"{tmp_path}/store", f"{tmp_path}/checkpoint"))
        for least in (1, 3):
            assert_same_frames(jobs.current_alerts(spark, f"{tmp_path}/store", least),
                               high_cpu_runs(spark.createDataFrame(seen, HOST_DATA_SCHEMA), min_len=least))


def test_stream_restructure_equals_batch(spark, data_dir):
    want = restructure_all_months(_all_telemetry(spark, data_dir), read_job_data(spark, data_dir))
    assert_same_frames(runs.stream_restructure(spark, data_dir), want)


def test_silent_hosts_with_late_readings_and_a_restart(spark, tmp_path, monkeypatch):
    # Made-up readings: host a is silent for three hours until a late reading halves the gap,
    # b never reports, and c goes silent at the end.
    def at(hour, minute=0):
        return datetime(2022, 9, 1, hour, minute)

    files = [[("a", at(1)), ("a", at(4)), ("c", at(1)), ("c", at(1, 30)), (None, at(9)), ("a", None)],
             [("a", at(4, 30)), ("a", at(4))], [("a", at(2, 10)), ("a", at(5, 30))]]
    nodes = [("1", at(1), at(4), ["a", None, "a"]), ("2", at(2), None, ["b", "c"]), ("2", at(3), None, None),
             ("3", None, at(4), ["a"]), ("4", at(2), at(2), ["a"]), (None, at(1), at(4), ["b"])]
    jobs_seen = spark.createDataFrame(nodes, "jid string, start_time timestamp_ntz, end_time timestamp_ntz, "
                                             "host_list array<string>")
    folder, store, checkpoint = (str(tmp_path / name) for name in ("in", "store", "checkpoint"))

    def deliver(rows):
        spark.createDataFrame(rows, "host string, time timestamp_ntz").coalesce(1).write.mode("append").parquet(folder)

    def run():
        stream = jobs.read_stream(spark, folder, spark.read.parquet(folder).schema)
        jobs.run_to_end(silence.start_silent_host_alerts(stream, jobs_seen, store, checkpoint))
        return sorted(tuple(r) for r in silence.current_silences(spark, store).collect())

    assert silence.current_silences(spark, store).isEmpty()
    deliver(files[0])
    assert run() == [("1", "a", at(1), at(4)), ("2", "b", at(2), at(4)), ("2", "c", at(2), at(4))]
    deliver(files[1])
    assert run() == [("1", "a", at(1), at(4)), ("2", "b", at(2), at(4, 30)), ("2", "c", at(2), at(4, 30))]
    deliver(files[2])
    publish = lake.publish_version
    # Stopped between the spans and the alerts of the batch.
    monkeypatch.setattr(lake, "publish_version", lambda *args, **kwargs: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        run()
    monkeypatch.setattr(lake, "publish_version", publish)
    want = [("1", "a", at(1), at(2, 10)), ("1", "a", at(2, 10), at(4)), ("2", "b", at(2), at(5, 30)),
            ("2", "c", at(2), at(5, 30))]
    assert run() == want == run()
    changes = {(r["jid"], r["silent_until"], r["change"]) for r in silence.alert_changes(spark, store, 3).collect()}
    assert changes == {("1", at(2, 10), "raised"), ("1", at(4), "raised"), ("1", at(4), "withdrawn"),
                       ("2", at(5, 30), "raised"), ("2", at(4, 30), "withdrawn")}

"""Jobs over the whole telemetry shuffle it once, and give the right rows for copies and NULLs."""

import datetime as dt
import re

import pytest

from jobloom.models.hosts import telemetry_anomaly_model
from jobloom.models.jobs import job_telemetry_profile
from jobloom.operators import delta
from jobloom.operators.quality import conflicting_samples, orphan_samples
from jobloom.operators.repair import repair_telemetry
from jobloom.operators.series import (near_miss_alignments, rolling_mean_per_series, sampling_interval_per_series,
                                      value_anomalies_zscore)
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA
from jobloom.streaming import jobs

NOON = dt.datetime(2022, 9, 1, 12)


def _at(minutes, value, event="cpuuser", jid="1", unit="%", host="n1"):
    return NOON + dt.timedelta(minutes=minutes), host, jid, event, unit, value


def _rows(spark, rows):
    return spark.createDataFrame(rows, HOST_DATA_SCHEMA)


@pytest.mark.parametrize("job", [rolling_mean_per_series, value_anomalies_zscore, sampling_interval_per_series,
                                 telemetry_anomaly_model, conflicting_samples])
def test_readings_are_never_shuffled_row_by_row(spark, tmp_path, job):
    _rows(spark, [_at(0, 1.0)]).write.parquet(f"{tmp_path}/host")
    plan = job(spark.read.parquet(f"{tmp_path}/host"))._jdf.queryExecution().executedPlan().toString()
    # An exchange by time would hold single readings; those of a day travel together.
    assert not re.search(r"hashpartitioning\([^)]*\btime#", plan)


def _exchanges(job, column):
    plan = job._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"hashpartitioning\([^)]*\b{column}#", plan))


def test_near_misses_shuffle_samples_not_readings(spark, tmp_path):
    _rows(spark, [_at(0, 1.0)]).write.parquet(f"{tmp_path}/host")
    assert _exchanges(near_miss_alignments(spark.read.parquet(f"{tmp_path}/host")), "event") == 0


def test_repaired_readings_are_shuffled_once(spark, tmp_path):
    _rows(spark, [_at(0, 1.0)]).write.parquet(f"{tmp_path}/host")
    catalog = spark.createDataFrame([("cpuuser", "%")], "event string, unit string")
    assert _exchanges(repair_telemetry(spark.read.parquet(f"{tmp_path}/host"), catalog), "value") == 1


def test_only_readings_of_orphans_are_deduplicated(spark, tmp_path):
    # Made-up readings: job 2 has no accounting record, and one of its readings is there twice.
    _rows(spark, [_at(0, 1.0), _at(0, 1.0, jid="2"), _at(0, 1.0, jid="2"), _at(5, 1.0, jid="2"),
                  _at(0, 1.0, jid=None)]).write.parquet(f"{tmp_path}/host")
    blank = dict.fromkeys(JOB_DATA_SCHEMA.names)
    jobs = spark.createDataFrame([tuple({**blank, "jid": jid}.values()) for jid in ("1", None)], JOB_DATA_SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were very many jobs
    try:
        found = orphan_samples(spark.read.parquet(f"{tmp_path}/host"), jobs)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("2", 2, 1, NOON, NOON + dt.timedelta(minutes=5))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.index("Aggregate") < plan.index("Join Left")  # the join comes first


def test_anomalies_of_a_series_over_many_days(spark):
    # Made-up readings: a calm series with one peak, and copies that must not count.
    rows = [_at(600 * i, float(i % 2)) for i in range(60)] + [_at(36_000, 100.0)] * 50
    found = value_anomalies_zscore(_rows(spark, rows)).collect()
    assert [(r["time"], r["value"]) for r in found] == [(NOON + dt.timedelta(minutes=36_000), 100.0)]
    values = [float(i % 2) for i in range(60)] + [100.0]
    mean = sum(values) / 61
    assert found[0]["z"] == pytest.approx((100 - mean) / (sum((v - mean) ** 2 for v in values) / 61) ** 0.5)


def test_profile_is_stored_and_ignores_copies(spark):
    # Made-up readings of one job on two hosts.
    profile = job_telemetry_profile(_rows(spark, [_at(0, 1.0), _at(0, 1.0), _at(2000, 4.0), _at(0, 7.0, host="n2"),
                                                  _at(0, float("nan")), _at(0, None, "nfs"),
                                                  (None, None, "1", "block", None, 3.0)]))
    assert profile.inputFiles()
    row = profile.first()
    assert (row["n_readings"], row["n_hosts_seen"], row["mean_cpuuser"], row["max_cpuuser"]) == (6, 2, 4.0, 7.0)
    assert (row["mean_nfs"], row["mean_block"], row["mean_memused"]) == (None, 3.0, None)


@pytest.mark.parametrize("most", [0, 100_000])
def test_delivery_report_reads_the_stored_table_once(spark, tmp_path, monkeypatch, most):
    # Made-up readings: one resent, one corrected, one new, and one without a host.
    monkeypatch.setattr(delta, "BROADCAST_ROWS", most)
    _rows(spark, [_at(0, 1.0), _at(1, 1.0), _at(2, 1.0, host=None)]).write.parquet(f"{tmp_path}/host")
    later = _rows(spark, [_at(0, 1.0), _at(1, 2.0), _at(3, 1.0), _at(2, 5.0, host=None), _at(3, 1.0)])
    report = delta.late_telemetry_report(spark.read.parquet(f"{tmp_path}/host"), later)
    assert [tuple(r) for r in report.collect()] == [(2022, 9, "cpuuser", 4, 1, 1, 2)]
    assert report._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_streams_keep_no_state_in_memory_and_count_late_rows(spark, tmp_path):
    # Made-up readings, one file a batch; the second repeats a row of the first.
    folder = f"{tmp_path}/in"
    for rows in ([_at(0, 1.0), _at(0, 1.0), _at(9, None)], [_at(0, 1.0), _at(1, 4.0), _at(9, float("nan"))]):
        _rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        for name, start in (("rows", jobs.start_dedup), ("windows", jobs.start_metric_windows)):
            query = start(jobs.read_stream(spark, folder, HOST_DATA_SCHEMA), f"{tmp_path}/{name}", f"{tmp_path}/at-{name}")
            jobs.run_to_end(query)
            assert not query.lastProgress["stateOperators"]
    assert spark.read.parquet(f"{tmp_path}/rows").count() == 4
    windows = {r["window_start"].minute: (r["n_rows"], r["mean_value"], r["max_value"])
               for r in jobs.current_windows(spark, f"{tmp_path}/windows").collect()}
    assert windows == {0: (4, 7 / 4, 4.0), 5: (2, None, None)}

"""Jobs move no more rows between tasks than they need, and keep what counts."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from jobloom.models import jobs as models
from jobloom.operators import joins
from jobloom.operators.delta import merge_telemetry_delta
from jobloom.plans import compare, exports, restructure
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA, RESHAPED_EVENTS
from jobloom.session import stored
from jobloom.streaming import jobs as streams

NOON = dt.datetime(2022, 9, 1, 12)
NAN = float("nan")


def _readings(jid, time=NOON, value=1.0):
    return [(time, "n1", jid, e, "u", value) for e in RESHAPED_EVENTS]


def _jobs(spark, *jids, **values):
    blank = dict.fromkeys(JOB_DATA_SCHEMA.names) | {"submit_time": NOON, "host_list": ["n1"]} | values
    return spark.createDataFrame([tuple({**blank, "jid": jid}.values()) for jid in jids], JOB_DATA_SCHEMA)


@pytest.mark.parametrize("most", [0, 100])
def test_only_readings_that_meet_a_job_are_grouped(spark, monkeypatch, most):
    # Made-up readings: of a known job, in another month than its own, of an unknown job, and of none.
    monkeypatch.setattr(joins, "BROADCAST_HASHES", most)
    host = spark.createDataFrame(_readings("1") + _readings("1", NOON + dt.timedelta(40)) + _readings("2")
                                 + _readings(None), HOST_DATA_SCHEMA)
    wide = restructure.restructure_all_months(host, _jobs(spark, "1", None))
    assert [(r["jid_block"], r["month"]) for r in wide.collect()] == [("1", 9)]
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert ("LeftSemi" in plan) == (most > 0)


def test_long_readings_keep_nulls_and_lose_copies(spark):
    # Made-up readings: one metric has two values, and another only a null.
    rows = _readings("1") + [(NOON, "n1", "1", "nfs", "u", 2.0)]
    rows = [(*r[:5], None) if r[3] in ("memused", "gpu_usage") else r for r in rows]
    wide = restructure.restructure_all_months(spark.createDataFrame(rows, HOST_DATA_SCHEMA), _jobs(spark, "1"))
    long = restructure.wide_back_to_long(wide.unionByName(wide))
    assert sorted((r["event"], str(r["value"])) for r in long.collect()) == [
        ("block", "1.0"), ("cpuuser", "1.0"), ("memused", "None"), ("memused_minus_diskcache", "1.0"), ("nfs", "1.0"),
        ("nfs", "2.0")]


def test_merge_joins_only_rows_that_may_be_equal(spark):
    # Made-up readings: two are resent, with a NaN, a null and a negative zero among them.
    stored = [(NOON, "n1", None, "nfs", "u", NAN), (NOON, "n1", "1", "nfs", "u", 0.0), (NOON, "n2", "1", "nfs", "u", 5.0)]
    later = [stored[0], (NOON, "n1", "1", "nfs", "u", -0.0), (NOON, "n1", "1", "nfs", "u", 2.0)]
    stored, later = (spark.createDataFrame(rows, HOST_DATA_SCHEMA) for rows in (stored, later))
    merged = merge_telemetry_delta(stored, later)
    assert sorted(str(r["value"]) for r in merged.collect()) == ["0.0", "2.0", "5.0", "nan"]
    columns = [F.col(c) for c in HOST_DATA_SCHEMA.names]
    assert joins.possible_matches(stored, columns, later, columns).count() == 2


def test_exports_are_compared_by_digests_that_tell_nulls_apart(spark):
    host = spark.createDataFrame(_readings("1"), HOST_DATA_SCHEMA)
    forms = [{"account": "a"}, {"queue": "a"}, {"username": "a"}, {"host_list": [None]}, {"timelimit": NAN}]
    exports = [restructure.restructure_all_months(host, _jobs(spark, "1", **f)) for f in forms]
    for i, before in enumerate(exports):
        changed = compare.export_diff(before, exports[i - 1]).first()
        assert (changed["n_added"], changed["n_removed"]) == (1, 1)
    same = compare.export_diff(exports[-1], exports[-1])
    assert [tuple(r) for r in same.collect()] == [(2022, 9, 1, 1, 0, 0)]
    assert "host_list" not in same._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(year")[1].split("\n")[0]


def test_months_are_staged_without_sorting_them(spark, monkeypatch, tmp_path):
    paths = []

    def spy(*args):
        rows = stored(*args)
        paths.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(exports, "stored", spy)
    host = spark.createDataFrame(_readings("1") + _readings("1", NOON + dt.timedelta(40)), HOST_DATA_SCHEMA)
    jobs = _jobs(spark, "1").unionByName(_jobs(spark, "1", submit_time=NOON + dt.timedelta(40)))
    exports.export_all_months_resumable(spark, host, jobs, f"{tmp_path}/out", form="parquet")
    assert paths and not any("month=" in p for p in paths)  # folders by month would need sorted rows
    schema = restructure.restructure_all_months(host, jobs).schema
    assert sorted(r["month"] for r in exports.read_months(spark, f"{tmp_path}/out", "parquet", schema).collect()) == [9, 10]


def test_stream_writes_months_without_sorting_them(spark, monkeypatch, tmp_path):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    write = DataFrameWriter.parquet

    def spy(writer, path, *args, **more):
        seen.append(writer._df.sparkSession.conf.get(setting))
        write(writer, path, *args, **more)

    before = spark.conf.get(setting)
    spark.createDataFrame(_readings("1"), HOST_DATA_SCHEMA).write.parquet(f"{tmp_path}/in")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    streams.run_to_end(streams.start_restructure(
        streams.read_stream(spark, f"{tmp_path}/in", HOST_DATA_SCHEMA), _jobs(spark, "1"), f"{tmp_path}/store", f"{tmp_path}/at"))
    assert seen == [str(streams.OPEN_MONTHS)] * 2
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(f"{tmp_path}/store/wide").count() == 1


def test_trees_are_trained_by_tasks_with_many_jobs(spark, monkeypatch):
    monkeypatch.setattr(models, "JOBS_PER_TASK", 40)
    rows = models._for_training(spark.range(100).repartition(20))
    assert rows.rdd.getNumPartitions() == 3
    assert rows.count() == 100

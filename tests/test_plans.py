"""Physical plans: one telemetry shuffle, pushed month filters, no Python or cartesian steps,
one month read from month folders, and shuffled joins when accounting is too large to broadcast."""

import contextlib
import io

import pytest
from conftest import assert_same_frames, assert_same_rows, duck
from pyspark.sql import functions as F

from jobloom import runs
from jobloom.operators.align import enrich_with_jobs
from jobloom.plans.restructure import (
    RESTRUCTURE_ALL_MONTHS_SQL,
    restructure_all_months,
    restructure_month,
)
from jobloom.plans.reports import ENRICH_WITH_JOBS_SQL, wide_row_multiplicity
from jobloom.operators.prepare import filter_telemetry_month
from jobloom.operators.quality import samples_outside_job_window
from jobloom.schema import JOB_DATA_SCHEMA, REQUIRED_EVENTS
from jobloom.sources.layout import layout_telemetry_by_month, read_month_partitioned
from jobloom.sources.tables import read_host_data, read_job_data


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_all_months_plan_shape(spark, sf_small):
    wide = restructure_all_months(read_host_data(spark, sf_small), read_job_data(spark, sf_small))
    plan = _plan(wide)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    shuffles = [line for line in plan.splitlines() if "Arguments: hashpartitioning" in line]
    assert len(shuffles) == 2  # telemetry by sample key, accounting by (jid, month)
    assert any("time" in s and "jid" in s and "host" in s for s in shuffles)


def test_month_filter_reaches_the_scan(spark, sf_small):
    wide = restructure_month(read_host_data(spark, sf_small), read_job_data(spark, sf_small),
                             2022, 9)
    plan = _plan(wide)
    assert "GreaterThanOrEqual(time,2022-09-01T00:00)" in plan
    assert "GreaterThanOrEqual(submit_time,2022-09-01T00:00)" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    q = read_host_data(spark, sf_small).where(F.col("event") == "nfs").groupBy("host").count()
    assert "ReadSchema: struct<host:string,event:string>" in _plan(q)


def test_shuffled_join_when_accounting_is_large(spark, sf_mid):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        h, j = read_host_data(spark, sf_mid), read_job_data(spark, sf_mid)
        wide = restructure_all_months(h, j)
        plan = _plan(wide)
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
        assert_same_rows(wide, duck(sf_mid), RESTRUCTURE_ALL_MONTHS_SQL)
        assert_same_rows(enrich_with_jobs(h, j), duck(sf_mid), ENRICH_WITH_JOBS_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffled_joins_keep_anti_semi_and_left_joins_exact(spark, odd_dir):
    from jobloom.operators.quality import ORPHAN_SAMPLES_SQL, UNIT_CONSISTENCY_SQL
    from jobloom.plans.reports import DISCOVER_METRICS_SQL, INCOMPLETE_SAMPLE_KEYS_SQL

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        con = duck(odd_dir)
        assert_same_rows(runs.orphan_samples(spark, odd_dir), con, ORPHAN_SAMPLES_SQL)
        assert_same_rows(runs.discover_metrics(spark, odd_dir), con, DISCOVER_METRICS_SQL)
        assert_same_rows(runs.incomplete_sample_keys(spark, odd_dir), con,
                         INCOMPLETE_SAMPLE_KEYS_SQL)
        assert_same_rows(runs.unit_consistency(spark, odd_dir), con, UNIT_CONSISTENCY_SQL)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [restructure_all_months, wide_row_multiplicity,
                                 samples_outside_job_window])
def test_a_hot_job_is_split(spark, sf_mid, job):
    # Made-up telemetry, most of it from one job in one month.
    events = F.array(*[F.lit(e) for e in REQUIRED_EVENTS])
    host = spark.range(0, 40000, numPartitions=8).select(
        F.timestamp_add("SECOND", F.col("id"), F.lit("2022-09-02").cast("timestamp_ntz")).alias("time"),
        F.lit("cn1").alias("host"), F.when(F.col("id") % 20 > 0, "1").otherwise(
            F.col("id").cast("string")).alias("jid"), F.explode(events).alias("event"),
        F.lit("u").alias("unit"), F.rand(1).alias("value"))
    start = F.lit("2022-09-01").cast("timestamp_ntz")
    jobs = spark.range(0, 40000, 1).select(F.col("id").cast("string").alias("jid"), *[
        (start if f.name.endswith("_time") else F.array(F.lit("cn1")) if f.name == "host_list"
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in JOB_DATA_SCHEMA.fields[1:]])
    if job is samples_outside_job_window:  # a job of all months is hot here as it is
        host, jobs = read_host_data(spark, sf_mid), read_job_data(spark, sf_mid)
    # Low limits, so that the test's few rows count as skewed; no side may be broadcast.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = job(host, jobs)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_one_month_reads_one_month_folder(spark, sf_small, tmp_path):
    host, jobs = read_host_data(spark, sf_small), read_job_data(spark, sf_small)
    layout_telemetry_by_month(host, f"{tmp_path}/months")
    stored = read_month_partitioned(spark, f"{tmp_path}/months")
    one = filter_telemetry_month(stored, 2022, 9)
    assert "PartitionFilters: [isnotnull(year" in _plan(one)
    assert_same_frames(restructure_month(stored, jobs, 2022, 9),
                       restructure_month(host, jobs, 2022, 9))

"""Incremental restructure after a late delivery.

A delivery of telemetry and accounting changes only some calendar months:
those of the delivered readings, of the delivered job records' submit
times, and of the submit times of the stored records it replaces. Only
those months are recomputed, from the merged inputs, and only their
exported outputs are replaced. The telemetry and the outputs of other months are
neither read nor written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.delta import affected_months, new_delivery_rows, upsert_job_records
from jobloom.plans.exports import finished_months, write_months
from jobloom.plans.restructure import month_filter, restructure_all_months
from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA, TELEMETRY_COLUMNS
from jobloom.sources import lake
from jobloom.sources.layout import with_month_columns

MONTH = ["year", "month"]


def merged_inputs(host: DataFrame, jobs: DataFrame, host_delta: DataFrame,
                  jobs_delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Telemetry with the delivery appended, and accounting with the delivery upserted."""
    return (host.select(*TELEMETRY_COLUMNS).unionByName(host_delta.select(*TELEMETRY_COLUMNS)),
            upsert_job_records(jobs, jobs_delta))


def incremental_rows(host: DataFrame, jobs: DataFrame, host_delta: DataFrame,
                     jobs_delta: DataFrame) -> DataFrame:
    """Wide rows (with year and month) of the affected months over the merged inputs."""
    months = affected_months(jobs, host_delta, jobs_delta)
    new_host, new_jobs = merged_inputs(host, jobs, host_delta, jobs_delta)
    h = new_host.where(month_filter("time", months))
    j = new_jobs.where(month_filter("submit_time", months))
    return restructure_all_months(h, j)


def store_inputs(spark: SparkSession, store_dir: str, host: DataFrame, jobs: DataFrame) -> None:
    """Store telemetry, by month, and accounting as the first or next version of their tables."""
    lake.publish_version(spark, f"{store_dir}/host_data", with_month_columns(host), MONTH)
    lake.publish_version(spark, f"{store_dir}/job_data", jobs)


def merge_telemetry_delivery(spark: SparkSession, store_dir: str, delivery_id: str,
                             host_delta: DataFrame) -> lake.Version:
    """Add the delivered readings that the stored telemetry lacks, each once.

    ``store_dir`` holds what :func:`store_inputs` wrote. Only the files of the delivered months
    are read, and none is written again. A delivery that was merged before changes nothing.
    """
    root = f"{store_dir}/host_data"
    delivery = with_month_columns(host_delta)

    def missing(newest: lake.Version) -> DataFrame:
        months = delivery.select(*MONTH).distinct().collect()
        same = [F.col("year").eqNullSafe(m["year"]) & F.col("month").eqNullSafe(m["month"]) for m in months]
        stored = lake.read_version(spark, root, newest, HOST_DATA_SCHEMA).where(reduce(or_, same, F.lit(False)))
        return with_month_columns(new_delivery_rows(stored, host_delta))

    return lake.append_new_rows(spark, root, delivery_id, missing, MONTH)


def apply_delivery_and_restructure(spark: SparkSession, store_dir: str, out_dir: str,
                                   delivery_id: str, host_delta: DataFrame,
                                   jobs_delta: DataFrame) -> list[tuple[int, int]]:
    """Add a delivery to the stored tables and redo the exported months it affects.

    ``store_dir`` holds what :func:`store_inputs` wrote. Delivered readings are added
    as files of their own months, and only the affected months' files are read again.
    Accounting, which is far smaller, is replaced as a whole. Returns the
    months redone: none if the delivery was applied before. An affected month that has no more
    rows gets an empty output.

    Every step is recorded together with what it publishes. A run that was stopped at any
    point and is started again goes on with the first step that is missing.
    """
    host_root, jobs_root = f"{store_dir}/host_data", f"{store_dir}/job_data"
    lake.append_delivery(spark, host_root, delivery_id, with_month_columns(host_delta), MONTH)
    lake.apply_delivery(spark, jobs_root, delivery_id, upsert_job_records, jobs_delta, JOB_DATA_SCHEMA)
    applied = lake.made_by(spark, jobs_root, delivery_id)
    before = next(v for v in lake.versions(spark, jobs_root) if v.number == applied.number - 1)
    affected = affected_months(lake.read_version(spark, jobs_root, before, JOB_DATA_SCHEMA), host_delta,
                               jobs_delta)
    months = sorted(set(affected) - finished_months(spark, out_dir, delivery_id))
    if months:
        host = lake.read_current(spark, host_root, HOST_DATA_SCHEMA)
        jobs = lake.read_current(spark, jobs_root, JOB_DATA_SCHEMA)
        of_months = reduce(or_, [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
        wide = restructure_all_months(host.where(of_months).drop(*MONTH),
                                      jobs.where(month_filter("submit_time", months)))
        write_months(spark, wide, out_dir, months, run=delivery_id)
    return months


def restructure_incremental_months_sql(all_months_sql: str) -> str:
    """Reference SQL (DuckDB): the all-months SQL over merged inputs, affected months only."""
    merged = all_months_sql.replace(
        "FROM host_data WHERE",
        "FROM (SELECT * FROM host_data UNION ALL SELECT * FROM host_data_delta) WHERE").replace(
        "FROM job_data WHERE",
        "FROM (SELECT * FROM job_data WHERE jid IS NULL OR jid NOT IN "
        "(SELECT jid FROM job_data_delta WHERE jid IS NOT NULL) "
        "UNION ALL SELECT * FROM job_data_delta) WHERE")
    return f"""
WITH am AS (
  SELECT year(time) AS y, month(time) AS m FROM host_data_delta WHERE time IS NOT NULL
  UNION SELECT year(submit_time), month(submit_time) FROM job_data_delta
        WHERE submit_time IS NOT NULL
  UNION SELECT year(submit_time), month(submit_time) FROM job_data
        WHERE submit_time IS NOT NULL AND jid IN (SELECT jid FROM job_data_delta))
SELECT w.* FROM ({merged}) w JOIN am ON w.year = am.y AND w.month = am.m
"""

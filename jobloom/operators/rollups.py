"""Aggregate rollups of telemetry per job, host, hour, day and month.

All of them are single ``groupBy`` plans whose aggregates (count, sum,
min, max, mean) combine partially on the map side, so a hot job or host
only sends one partial row per task through the shuffle. Distinct counts
are rewritten by Spark into a two-level aggregate with the same property.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import month_of, valid_value, year_of
from jobloom.operators.prepare import dedup_telemetry
from jobloom.schema import RESHAPED_EVENTS


def _reshaped(host: DataFrame) -> DataFrame:
    return host.where(F.col("event").isin(RESHAPED_EVENTS))


def job_metric_summary(host: DataFrame) -> DataFrame:
    """Per job and reshaped metric: readings, missing values, range, mean, time span."""
    v = valid_value("value")
    return (dedup_telemetry(_reshaped(host).where(F.col("jid").isNotNull()))
            .groupBy("jid", "event")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(v.isNull()).alias("n_null"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.avg(v).alias("mean_value"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


def gpu_idle_jobs(host: DataFrame, jobs: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Jobs that asked for GPUs, with their GPU readings and whether they idled."""
    gpu_jobs = (jobs.where(F.col("jid").isNotNull()).groupBy("jid")
                .agg(F.max("ngpus").alias("ngpus")).where(F.col("ngpus") > 0))
    readings = (dedup_telemetry(host.where((F.col("event") == "gpu_usage")
                                           & F.col("jid").isNotNull()))
                .groupBy("jid").agg(F.count(F.lit(1)).alias("n_gpu_samples"),
                                    F.max(valid_value("value")).alias("max_gpu")))
    out = gpu_jobs.join(readings, ["jid"], "left")
    return out.select("jid", "ngpus",
                      F.coalesce("n_gpu_samples", F.lit(0)).cast("long").alias("n_gpu_samples"),
                      "max_gpu",
                      (F.col("max_gpu").isNull() | (F.col("max_gpu") <= threshold)).alias("idle"))


def job_peak_memory(host: DataFrame) -> DataFrame:
    """Per job: peak memory in use, and the first time and smallest host reaching it.

    One aggregate: the minimum of the struct (-value, time, host) is the
    peak value, then the earliest time, then the smallest host, and it
    combines partially on the map side like any ``min``.
    """
    mem = dedup_telemetry(host.where((F.col("event") == "memused") & F.col("jid").isNotNull()
                                     & F.col("time").isNotNull() & F.col("host").isNotNull()
                                     & valid_value("value").isNotNull()))
    best = F.min(F.struct((-F.col("value")).alias("neg"), "time", "host"))
    return (mem.groupBy("jid").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_rows"))
            .select("jid", (-F.col("_b.neg")).alias("peak_memused"),
                    F.col("_b.time").alias("peak_time"), F.col("_b.host").alias("peak_host"),
                    "n_rows"))


def host_daily_rollup(host: DataFrame) -> DataFrame:
    """Per host, day and reshaped metric: readings, jobs, mean and maximum value."""
    v = valid_value("value")
    return (dedup_telemetry(_reshaped(host).where(F.col("time").isNotNull()
                                                  & F.col("host").isNotNull()))
            .groupBy("host", F.to_date("time").alias("day"), "event")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("jid").alias("n_jobs"),
                 F.avg(v).alias("mean_value"), F.max(v).alias("max_value")))


def _floor_minutes(time: str, minutes: int) -> Column:
    """The time cut to a multiple of ``minutes`` within its hour, free of time zones."""
    return F.col(time) - F.make_dt_interval(mins=F.minute(time) % minutes,
                                            secs=F.extract(F.lit("SECOND"), F.col(time)))


def metric_hourly_rollup(host: DataFrame) -> DataFrame:
    """Cluster-wide hourly profile of each reshaped metric."""
    v = valid_value("value")
    return (dedup_telemetry(_reshaped(host).where(F.col("time").isNotNull()))
            .groupBy(_floor_minutes("time", 60).alias("hour"), "event")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("host").alias("n_hosts"),
                 F.avg(v).alias("mean_value"), F.max(v).alias("max_value")))


def top_hosts_by_nfs_monthly(host: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hosts with the most NFS traffic per month (ties by host name)."""
    nfs = dedup_telemetry(host.where((F.col("event") == "nfs") & F.col("time").isNotNull()
                                     & F.col("host").isNotNull()
                                     & valid_value("value").isNotNull()))
    sums = nfs.groupBy(year_of("time").alias("year"), month_of("time").alias("month"),
                       "host").agg(F.sum("value").alias("nfs_sum"))
    rank = Window.partitionBy("year", "month").orderBy(F.desc("nfs_sum"), F.asc("host"))
    return (sums.withColumn("rank", F.row_number().over(rank).cast("int"))
            .where(F.col("rank") <= k).select("year", "month", "rank", "host", "nfs_sum"))


def downsample_series_5min(host: DataFrame) -> DataFrame:
    """Five-minute buckets of every (jid, host, event) series."""
    v = valid_value("value")
    return (dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                                       & F.col("host").isNotNull() & F.col("event").isNotNull()))
            .groupBy("jid", "host", "event", _floor_minutes("time", 5).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
                 F.avg(v).alias("mean_value"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value")))


# Reference SQL (DuckDB) for the telemetry rollups.
_SIX = "('block', 'cpuuser', 'gpu_usage', 'memused', 'memused_minus_diskcache', 'nfs')"
_VALID = "CASE WHEN NOT isnan(value) THEN value END"

JOB_METRIC_SUMMARY_SQL = f"""
SELECT jid, event, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS n_null,
       min({_VALID}) AS min_value, max({_VALID}) AS max_value, avg({_VALID}) AS mean_value,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT * FROM host_data) WHERE jid IS NOT NULL AND event IN {_SIX}
GROUP BY jid, event
"""

GPU_IDLE_JOBS_SQL = f"""
WITH g AS (SELECT jid, max(ngpus) AS ngpus FROM job_data WHERE jid IS NOT NULL GROUP BY jid
           HAVING max(ngpus) > 0),
r AS (SELECT jid, count(*) AS n, max({_VALID}) AS mx
      FROM (SELECT DISTINCT * FROM host_data) WHERE event = 'gpu_usage' AND jid IS NOT NULL
      GROUP BY jid)
SELECT g.jid, g.ngpus, coalesce(r.n, 0) AS n_gpu_samples, r.mx AS max_gpu,
       (r.mx IS NULL OR r.mx <= 5.0) AS idle
FROM g LEFT JOIN r USING (jid)
"""

JOB_PEAK_MEMORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM host_data WHERE event = 'memused' AND jid IS NOT NULL
           AND time IS NOT NULL AND host IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT jid, max(value) AS peak, count(*) AS n FROM m GROUP BY jid)
SELECT p.jid, p.peak AS peak_memused, min(m.time) AS peak_time,
       arg_min(m.host, (m.time, m.host)) AS peak_host, p.n AS n_rows
FROM p JOIN m ON m.jid = p.jid AND m.value = p.peak GROUP BY p.jid, p.peak, p.n
"""

HOST_DAILY_ROLLUP_SQL = f"""
SELECT host, CAST(time AS DATE) AS day, event, count(*) AS n_rows,
       count(DISTINCT jid) AS n_jobs, avg({_VALID}) AS mean_value, max({_VALID}) AS max_value
FROM (SELECT DISTINCT * FROM host_data)
WHERE time IS NOT NULL AND host IS NOT NULL AND event IN {_SIX} GROUP BY ALL
"""

METRIC_HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', time) AS hour, event, count(*) AS n_rows,
       count(DISTINCT host) AS n_hosts, avg({_VALID}) AS mean_value, max({_VALID}) AS max_value
FROM (SELECT DISTINCT * FROM host_data) WHERE time IS NOT NULL AND event IN {_SIX}
GROUP BY ALL
"""

TOP_HOSTS_BY_NFS_MONTHLY_SQL = """
SELECT year, month, CAST(rank AS INTEGER) AS rank, host, nfs_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY nfs_sum DESC, host) AS rank
  FROM (SELECT CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
               host, sum(value) AS nfs_sum
        FROM (SELECT DISTINCT * FROM host_data)
        WHERE event = 'nfs' AND time IS NOT NULL AND host IS NOT NULL AND value IS NOT NULL
          AND NOT isnan(value) GROUP BY ALL))
WHERE rank <= 5
"""

DOWNSAMPLE_SERIES_5MIN_SQL = f"""
SELECT jid, host, event, time_bucket(INTERVAL 5 MINUTE, time) AS bucket, count(*) AS n_rows,
       count({_VALID}) AS n_values, avg({_VALID}) AS mean_value, min({_VALID}) AS min_value,
       max({_VALID}) AS max_value
FROM (SELECT DISTINCT * FROM host_data)
WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL AND event IS NOT NULL
GROUP BY ALL
"""

"""Reports about what the restructure keeps, drops and multiplies.

They are computed from grouped sample keys and per-month job counts, never
by materialising the (possibly multiplied) wide rows: the wide row count of
a key is the product of its per-metric reading counts, each times the number
of job records of its job and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import month_of, valid_value, year_of
from jobloom.operators.align import MONTH_KEY, _jobs_by_month, enrich_with_jobs, sample_readings
from jobloom.operators.joins import group_apart
from jobloom.operators.prepare import dedup_jobs
from jobloom.schema import REQUIRED_EVENTS, SAMPLE_KEY


def job_record_counts(jobs: DataFrame) -> DataFrame:
    """Number of distinct single-host records per (jid, submit year, submit month)."""
    return group_apart(dedup_jobs(_jobs_by_month(jobs)), MONTH_KEY, F.count(F.lit(1)).alias("n_jobs"))


def wide_row_multiplicity(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per sample key with wide rows: readings per metric and the wide row count."""
    keys = sample_readings(host).join(job_record_counts(jobs), MONTH_KEY, "inner")
    n = {e: (F.size(e) * F.col("n_jobs")).cast("long") for e in
         ["block", "cpuuser", "gpu_usage", "memused", "memused_minus_diskcache", "nfs"]}
    wide = (n["block"] * n["cpuuser"] * F.greatest(n["gpu_usage"], F.lit(1)) * n["memused"]
            * n["memused_minus_diskcache"] * n["nfs"])
    return keys.select(*SAMPLE_KEY, n["block"].alias("n_block"), n["cpuuser"].alias("n_cpuuser"),
                       n["gpu_usage"].alias("n_gpu"), n["memused"].alias("n_memused"),
                       n["memused_minus_diskcache"].alias("n_nodisk"), n["nfs"].alias("n_nfs"),
                       wide.cast("long").alias("n_wide"))


def incomplete_sample_keys(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Sample keys lost because a required metric is missing, by missing metric."""
    keys = (host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                       & F.col("host").isNotNull())
            .groupBy(*SAMPLE_KEY).agg(F.collect_set("event").alias("events"))
            .withColumn("year", year_of("time")).withColumn("month", month_of("time")))
    enriched = keys.join(job_record_counts(jobs).select(*MONTH_KEY), MONTH_KEY, "left_semi")
    required = F.array(*[F.lit(e) for e in REQUIRED_EVENTS])
    missing = enriched.select("year", "month", F.explode(
        F.array_except(required, F.coalesce("events", F.array().cast("array<string>"))))
        .alias("missing_event"))
    return missing.groupBy("year", "month", "missing_event").agg(
        F.count(F.lit(1)).alias("n_keys"))


def discover_metrics(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct (year, month, event) that remain after matching single-host jobs."""
    present = (host.where(F.col("time").isNotNull() & F.col("jid").isNotNull())
               .select("jid", year_of("time").alias("year"), month_of("time").alias("month"),
                       "event").distinct())
    kept = present.join(job_record_counts(jobs).select(*MONTH_KEY), MONTH_KEY, "left_semi")
    return kept.select("year", "month", "event").distinct()


def gpu_utilization_by_account(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per account and month: GPU readings, jobs and mean GPU use of annotated rows."""
    gpu = host.where((F.col("event") == "gpu_usage") & valid_value("value").isNotNull())
    rows = enrich_with_jobs(gpu, jobs)
    return (rows.groupBy("account", year_of("time").alias("year"), month_of("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_samples"), F.countDistinct("jid").alias("n_jobs"),
                 F.avg("value").alias("mean_gpu")))


_ENRICHED_SQL = """
WITH h AS (SELECT DISTINCT * FROM host_data WHERE time IS NOT NULL AND jid IS NOT NULL),
s AS (SELECT * FROM (SELECT DISTINCT * FROM job_data WHERE submit_time IS NOT NULL)
      WHERE len(host_list) = 1)
SELECT h.time, h.host, h.jid, h.event, h.unit, h.value, s.exitcode, s.timelimit, s.ngpus,
       s.account, s.username, s.start_time, s.nhosts, s.end_time, s.host_list, s.queue,
       s.submit_time, s.ncores, s.jobname
FROM h JOIN s ON h.jid = s.jid AND year(h.time) = year(s.submit_time)
             AND month(h.time) = month(s.submit_time)
"""

# Reference SQL (DuckDB) for readings annotated with their single-host job records.
ENRICH_WITH_JOBS_SQL = _ENRICHED_SQL

DISCOVER_METRICS_SQL = f"""
SELECT DISTINCT CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, event
FROM ({_ENRICHED_SQL})
"""

WIDE_ROW_MULTIPLICITY_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
k AS (SELECT time, jid, host,
        count(*) FILTER (WHERE event = 'block') AS n_block,
        count(*) FILTER (WHERE event = 'cpuuser') AS n_cpuuser,
        count(*) FILTER (WHERE event = 'gpu_usage') AS n_gpu,
        count(*) FILTER (WHERE event = 'memused') AS n_memused,
        count(*) FILTER (WHERE event = 'memused_minus_diskcache') AS n_nodisk,
        count(*) FILTER (WHERE event = 'nfs') AS n_nfs
      FROM e WHERE host IS NOT NULL GROUP BY time, jid, host)
SELECT *, n_block * n_cpuuser * greatest(n_gpu, 1) * n_memused * n_nodisk * n_nfs AS n_wide
FROM k WHERE n_block > 0 AND n_cpuuser > 0 AND n_memused > 0 AND n_nodisk > 0 AND n_nfs > 0
"""

INCOMPLETE_SAMPLE_KEYS_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
k AS (SELECT DISTINCT time, jid, host FROM e WHERE host IS NOT NULL),
r AS (SELECT unnest(['block', 'cpuuser', 'memused', 'memused_minus_diskcache', 'nfs']) AS ev),
p AS (SELECT DISTINCT time, jid, host, event FROM e WHERE host IS NOT NULL)
SELECT CAST(year(k.time) AS INTEGER) AS year, CAST(month(k.time) AS INTEGER) AS month,
       r.ev AS missing_event, count(*) AS n_keys
FROM k CROSS JOIN r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.time = k.time AND p.jid = k.jid AND p.host = k.host
                  AND p.event = r.ev)
GROUP BY ALL
"""

GPU_UTILIZATION_BY_ACCOUNT_SQL = f"""
SELECT account, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(*) AS n_samples, count(DISTINCT jid) AS n_jobs, avg(value) AS mean_gpu
FROM ({_ENRICHED_SQL}) WHERE event = 'gpu_usage' AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

ALIGN_BLOCK_CPU_SQL = f"""
WITH e AS ({_ENRICHED_SQL} WHERE h.host IS NOT NULL)
SELECT b.time AS time_block, b.value AS value_block, b.ngpus AS ngpus_block,
  b.submit_time AS submit_time_block, b.start_time AS start_time_block,
  b.end_time AS end_time_block, b.timelimit AS timelimit_block, b.nhosts AS nhosts_block,
  b.ncores AS ncores_block, b.account AS account_block, b.queue AS queue_block,
  b.host AS host_block, b.jid AS jid_block, b.event AS event_block, b.unit AS unit_block,
  b.jobname AS jobname_block, b.exitcode AS exitcode_block, b.host_list AS host_list_block,
  b.username AS username_block,
  c.time AS time_cpuuser, c.value AS value_cpuuser, c.ngpus AS ngpus_cpuuser,
  c.submit_time AS submit_time_cpuuser, c.start_time AS start_time_cpuuser,
  c.end_time AS end_time_cpuuser, c.timelimit AS timelimit_cpuuser, c.nhosts AS nhosts_cpuuser,
  c.ncores AS ncores_cpuuser, c.account AS account_cpuuser, c.queue AS queue_cpuuser,
  c.host AS host_cpuuser, c.jid AS jid_cpuuser, c.event AS event_cpuuser,
  c.unit AS unit_cpuuser, c.jobname AS jobname_cpuuser, c.exitcode AS exitcode_cpuuser,
  c.host_list AS host_list_cpuuser, c.username AS username_cpuuser
FROM e b JOIN e c ON b.time = c.time AND b.jid = c.jid AND b.host = c.host
WHERE b.event = 'block' AND c.event = 'cpuuser'
"""

SPLIT_BY_METRIC_SQL = f"SELECT *, event AS metric FROM ({_ENRICHED_SQL})"


def host_metric_coverage(host: DataFrame) -> DataFrame:
    """Per host and month: sample keys seen and the share carrying all required metrics.

    A sample key (time, jid, host) is complete when it has a reading of each
    of block, cpuuser, memused, memused_minus_diskcache and nfs (exact names,
    a NULL value counts). Low coverage on a host points at a collector that
    drops metrics, which the restructure then silently loses.
    """
    keys = (host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                       & F.col("host").isNotNull())
            .groupBy(*SAMPLE_KEY).agg(F.collect_set("event").alias("events")))
    required = F.array(*[F.lit(e) for e in REQUIRED_EVENTS])
    complete = F.size(F.array_except(required, F.coalesce(
        "events", F.array().cast("array<string>")))) == 0
    return (keys.groupBy("host", year_of("time").alias("year"), month_of("time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_keys"), F.count_if(complete).alias("n_complete"))
            .withColumn("coverage", F.col("n_complete") / F.col("n_keys")))


HOST_METRIC_COVERAGE_SQL = """
WITH k AS (SELECT time, jid, host,
             count(DISTINCT event) FILTER (WHERE event IN ('block', 'cpuuser', 'memused',
               'memused_minus_diskcache', 'nfs')) AS n_required
           FROM host_data WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL
           GROUP BY time, jid, host)
SELECT host, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month,
       count(*) AS n_keys, count(*) FILTER (WHERE n_required = 5) AS n_complete,
       (count(*) FILTER (WHERE n_required = 5)) / count(*) AS coverage
FROM k GROUP BY ALL
"""

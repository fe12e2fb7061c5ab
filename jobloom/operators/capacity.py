"""Reports for planning and repair: failing hosts, queue backlog, idle cores and hosts.

Repeated input rows change none of them: readings are made distinct, and a
job's records are reduced to one row per job before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import EPOCH, micros_of, ntz_literal
from jobloom.operators.prepare import dedup_jobs, dedup_telemetry, single_host_jobs

HOUR_US = 3_600_000_000


def _job_hosts(jobs: DataFrame) -> DataFrame:
    """Distinct (jid, host) of all records with a job id."""
    return (jobs.where(F.col("jid").isNotNull())
            .select("jid", F.explode(F.array_distinct("host_list")).alias("host"))
            .where(F.col("host").isNotNull()).distinct())


def _cpu_readings(host: DataFrame) -> DataFrame:
    """Distinct ``cpuuser`` readings of jobs with a finite value of at least 0."""
    value = F.col("value")
    return dedup_telemetry(host.where(
        (F.col("event") == "cpuuser") & F.col("jid").isNotNull() & ~F.isnan(value)
        & (value >= 0) & (value < float("inf"))))


def host_failure_rates(jobs: DataFrame) -> DataFrame:
    """Per host: jobs, failed jobs, and the failures expected at the cluster's overall rate.

    Counts started jobs with a final state. A job that failed in any of its
    records counts as failed on all its hosts.
    """
    ended = jobs.where(F.col("jid").isNotNull() & F.col("start_time").isNotNull()
                       & F.col("exitcode").isNotNull())
    by_node = F.col("exitcode") == "NODE_FAIL"
    outcome = ended.groupBy("jid").agg(
        F.max((by_node | (F.col("exitcode") == "FAILED")).cast("long")).alias("failed"),
        F.max(by_node.cast("long")).alias("node_fail"))
    hosts = _job_hosts(ended).join(outcome, "jid").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_jobs"), F.sum("failed").alias("n_failed"),
        F.sum("node_fail").alias("n_node_fail"))
    rate = hosts.agg(F.sum("n_failed") / F.sum("n_jobs")).scalar()
    return hosts.withColumn("expected_failed", F.col("n_jobs") * rate)


def _next_full_hour(time: str) -> Column:
    """The first full hour at or after a time, in hours since the epoch."""
    return F.ceil(micros_of(time) / F.lit(HOUR_US))


def queue_backlog_hourly(jobs: DataFrame) -> DataFrame:
    """Jobs and cores that wait and run in each queue at every full hour.

    Covers the hours between the first and the last submission. A job changes
    the counts of its queue at the hours where it starts and stops waiting or
    running. The changes are added up per queue and hour first, so the running
    totals see one row for each, however many jobs there are.
    """
    per_job = jobs.where(F.col("jid").isNotNull()).groupBy("jid").agg(
        F.min("submit_time").alias("submit"), F.min("start_time").alias("start"),
        F.max("end_time").alias("end"), F.coalesce(F.max("ncores"), F.lit(0)).alias("cores"),
        F.min("queue").alias("queue"))
    first = per_job.agg(F.min(_next_full_hour("submit"))).scalar()
    after = per_job.agg(F.floor(F.max(micros_of("submit")) / F.lit(HOUR_US)) + 1).scalar()
    # NULL ends lie after every hour; greatest and least would ignore them.
    ended = F.coalesce(_next_full_hour("end"), F.col("after"))
    started = _next_full_hour("start")
    hours = per_job.withColumn("first", first).withColumn("after", after).select(
        "queue", "cores", "first", "after", F.inline(F.array(
            F.struct(_next_full_hour("submit").alias("from"),
                     F.coalesce(started, ended).alias("to"), F.lit(1).alias("waits")),
            F.struct(started.alias("from"), ended.alias("to"), F.lit(0).alias("waits")))))
    inside = (hours.where(F.col("from").isNotNull())
              .withColumn("from", F.greatest("from", "first"))
              .withColumn("to", F.least("to", "after")).where(F.col("from") < F.col("to")))
    changes = inside.select("queue", "cores", "waits", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("to").alias("at"), F.lit(-1).alias("sign")))))
    waits, runs = F.col("sign") * F.col("waits"), F.col("sign") * (1 - F.col("waits"))
    totals = {"n_waiting": waits, "waiting_cores": waits * F.col("cores"),
              "n_running": runs, "running_cores": runs * F.col("cores")}
    per_hour = changes.groupBy("queue", "at").agg(*[F.sum(v).alias(n) for n, v in totals.items()])
    order = Window.partitionBy("queue").orderBy("at")
    levels = per_hour.select("queue", "at", F.lead("at").over(order).alias("next"), *[
        F.sum(n).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in totals])
    hour = F.timestamp_add("HOUR", F.col("hour"), ntz_literal(EPOCH))
    return (levels.where((F.col("n_waiting") > 0) | (F.col("n_running") > 0))
            .withColumn("hour", F.explode(F.sequence("at", F.col("next") - 1)))
            .select("queue", hour.alias("hour"), *totals))


def job_cpu_efficiency(host: DataFrame, jobs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per single-host job: cores kept busy on average, and their share of those requested.

    A reading is the busy percentage of its whole host, so the host's cores
    from the inventory turn it into cores. Jobs without readings have NULLs.
    """
    asked = (single_host_jobs(dedup_jobs(jobs)).where(F.col("jid").isNotNull()).groupBy("jid")
             .agg(F.max("ncores").alias("ncores")))
    sizes = inventory.where(F.col("cores").isNotNull()).select("host", "cores")
    used = (_cpu_readings(host).join(sizes, "host").groupBy("jid").agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("value").alias("mean_cpuuser"),
        F.avg(F.col("value") / 100 * F.col("cores")).alias("mean_used_cores")))
    return asked.join(used, "jid", "left").select(
        "jid", "ncores", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "mean_cpuuser",
        "mean_used_cores",
        F.when(F.col("ncores") > 0, F.col("mean_used_cores") / F.col("ncores")).alias("efficiency"))


def multi_host_job_balance(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job on several hosts: how many report CPU load, and how the loads spread.

    A host's load is its mean reading for the job, so hosts weigh the same.
    """
    loads = _cpu_readings(host).groupBy("jid", "host").agg(F.avg("value").alias("load"))
    return (_job_hosts(jobs).join(loads, ["jid", "host"], "left").groupBy("jid").agg(
        F.count(F.lit(1)).alias("n_hosts"), F.count("load").alias("n_reporting"),
        F.min("load").alias("min_host_cpu"), F.avg("load").alias("mean_host_cpu"),
        F.max("load").alias("max_host_cpu")).where(F.col("n_hosts") >= 2))


# Reference SQL (DuckDB) for the reports above.
HOST_FAILURE_RATES_SQL = """
WITH r AS (SELECT * FROM job_data WHERE jid IS NOT NULL AND start_time IS NOT NULL
           AND exitcode IS NOT NULL),
p AS (SELECT DISTINCT jid, u.host AS host FROM r, unnest(r.host_list) AS u(host)
      WHERE u.host IS NOT NULL),
h AS (SELECT host, count(*) AS n_jobs,
        count(*) FILTER (WHERE jid IN (SELECT jid FROM r WHERE exitcode IN ('FAILED', 'NODE_FAIL')))
          AS n_failed,
        count(*) FILTER (WHERE jid IN (SELECT jid FROM r WHERE exitcode = 'NODE_FAIL'))
          AS n_node_fail
      FROM p GROUP BY host)
SELECT *, n_jobs * (sum(n_failed) OVER () / sum(n_jobs) OVER ()) AS expected_failed FROM h
"""

QUEUE_BACKLOG_HOURLY_SQL = """
WITH j AS (SELECT jid, min(submit_time) AS s, min(start_time) AS b,
                  coalesce(max(end_time), TIMESTAMP '9999-01-01') AS e,
                  coalesce(max(ncores), 0) AS cores, min(queue) AS queue
           FROM job_data WHERE jid IS NOT NULL GROUP BY jid),
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(s)), max(s), INTERVAL 1 HOUR)) AS hour
          FROM j),
state AS (SELECT queue, hour, cores, s <= hour AND hour < coalesce(b, e) AS waits,
                 b <= hour AND hour < e AS runs
          FROM hours JOIN j ON least(s, b) <= hour AND hour < greatest(b, e)
          WHERE hour >= (SELECT min(s) FROM j))
SELECT queue, hour, count(*) FILTER (WHERE waits) AS n_waiting,
       coalesce(sum(cores) FILTER (WHERE waits), 0) AS waiting_cores,
       count(*) FILTER (WHERE runs) AS n_running,
       coalesce(sum(cores) FILTER (WHERE runs), 0) AS running_cores
FROM state WHERE waits OR runs GROUP BY queue, hour
"""

_CPU_READINGS_SQL = """
SELECT DISTINCT * FROM host_data WHERE event = 'cpuuser' AND value >= 0 AND isfinite(value)
"""

JOB_CPU_EFFICIENCY_SQL = f"""
WITH j AS (SELECT jid, max(ncores) AS ncores FROM job_data
           WHERE len(host_list) = 1 AND jid IS NOT NULL GROUP BY jid),
r AS (SELECT c.jid, c.value, c.value / 100 * i.cores AS used FROM ({_CPU_READINGS_SQL}) c
      JOIN host_inventory i ON c.host = i.host WHERE i.cores IS NOT NULL)
SELECT j.jid, any_value(ncores) AS ncores, count(value) AS n_samples, avg(value) AS mean_cpuuser,
       avg(used) AS mean_used_cores,
       CASE WHEN any_value(ncores) > 0 THEN avg(used) / any_value(ncores) END AS efficiency
FROM j LEFT JOIN r ON j.jid = r.jid GROUP BY j.jid
"""

MULTI_HOST_JOB_BALANCE_SQL = f"""
WITH p AS (SELECT DISTINCT jid, u.host AS host FROM job_data, unnest(host_list) AS u(host)
           WHERE jid IS NOT NULL AND u.host IS NOT NULL),
l AS (SELECT p.jid, p.host, avg(c.value) AS load FROM p
      LEFT JOIN ({_CPU_READINGS_SQL}) c ON c.jid = p.jid AND c.host = p.host
      GROUP BY p.jid, p.host)
SELECT jid, count(*) AS n_hosts, count(load) AS n_reporting, min(load) AS min_host_cpu,
       avg(load) AS mean_host_cpu, max(load) AS max_host_cpu
FROM l GROUP BY jid HAVING count(*) >= 2
"""

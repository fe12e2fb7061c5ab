"""Core-hours as bills and budgets need them: corrections, and where a month's hours went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import micros_between, month_of, year_of
from jobloom.operators.accounting import USAGE_HOURS_SQL, chosen_job_records, usage_hours
from jobloom.operators.failures import FAILED_STATES
from jobloom.operators.prepare import dedup_telemetry

HOUR_US = 3_600_000_000


def _charges(jobs: DataFrame) -> DataFrame:
    """What every job is charged: account, month, core- and GPU-hours."""
    return usage_hours(chosen_job_records(jobs)).select(
        "jid", F.struct("account", year_of("start_time").alias("year"), month_of("start_time").alias("month"))
        .alias("bill"), (F.col("ncores") * F.col("hours")).alias("core_hours"),
        (F.col("ngpus") * F.col("hours")).alias("gpu_hours"))


def account_usage_corrections(jobs: DataFrame, jobs_delta: DataFrame) -> DataFrame:
    """Usage to credit and to charge anew once a later accounting export has changed jobs.

    Only jobs in the export can change, so only their stored records are read. Earlier
    usage minus credits plus new charges is the usage of the updated table.
    """
    delivered = jobs_delta.where(F.col("jid").isNotNull())
    old = _charges(jobs.join(delivered.select("jid").distinct(), "jid", "left_semi"))
    new = _charges(delivered)
    kinds = ("core_hours", "gpu_hours")
    both = old.select("jid", F.struct("bill", *kinds).alias("old")).join(
        new.select("jid", F.struct("bill", *kinds).alias("new")), "jid", "full").where(
        ~F.col("old").eqNullSafe(F.col("new")))
    sides = F.array(*[F.struct(F.col(side)["bill"].alias("bill"), *[
        (F.col(side)[k] if side == own else F.lit(0.0)).alias(f"{k}_{name}")
        for k in kinds for own, name in (("old", "credited"), ("new", "charged"))]) for side in ("old", "new")])
    entries = both.select("jid", F.inline(F.filter(sides, lambda s: s["bill"].isNotNull())))
    columns = [f"{k}_{name}" for k in kinds for name in ("credited", "charged")]
    per_job = entries.groupBy("jid", "bill").agg(*[F.sum(c).alias(c) for c in columns])
    return per_job.groupBy("bill").agg(F.count("*").alias("n_jobs"), *[F.sum(c).alias(c) for c in columns]).select(
        "bill.*", "n_jobs", *columns)


def cluster_core_hours_monthly(host: DataFrame, jobs: DataFrame, inventory: DataFrame) -> DataFrame:
    """Core-hours per month: installed, given to jobs, lost to failed jobs, and kept busy."""
    latest = F.lit(host.agg(F.max("time").cast("string")).first()[0]).cast("timestamp_ntz")
    per_job = jobs.where(F.col("jid").isNotNull()).groupBy("jid").agg(
        F.min("start_time").alias("start"), F.coalesce(F.max("end_time"), latest).alias("end"),
        F.coalesce(F.max("ncores"), F.lit(0)).alias("cores"),
        F.coalesce(F.max(F.col("exitcode").isin(*FAILED_STATES)), F.lit(False)).alias("failed")).where("end > start")

    def month(time: str):
        return F.date_trunc("MONTH", time).cast("timestamp_ntz")

    months = F.sequence(month("start"), month("end"), F.expr("INTERVAL '1' MONTH"))
    hours = micros_between(F.least("end", F.expr("month + INTERVAL '1' MONTH")), F.greatest("start", "month")) / HOUR_US
    ran = per_job.select("*", F.explode(months).alias("month")).withColumn("hours", hours).where("hours > 0")
    used = ran.groupBy("month").agg(
        F.sum(F.col("cores") * F.col("hours")).alias("allocated"),
        F.sum(F.when(F.col("failed"), F.col("cores") * F.col("hours")).otherwise(0.0)).alias("failed"))

    value = F.col("value")
    cpu = dedup_telemetry(host.where((F.col("event") == "cpuuser") & F.col("time").isNotNull() & (value >= 0)
                                     & (value < float("inf"))))
    cores = inventory.where("host IS NOT NULL AND cores IS NOT NULL")
    busy = (cpu.groupBy("host", F.date_trunc("HOUR", "time").cast("timestamp_ntz").alias("hour"))
            .agg(F.avg("value").alias("load")).join(cores, "host").groupBy(month("hour").alias("month"))
            .agg(F.sum(F.col("load") / 100 * F.col("cores")).alias("busy")))
    installed = cores.agg(F.sum("cores")).first()[0] or 0
    length = micros_between(F.expr("month + INTERVAL '1' MONTH"), "month") / HOUR_US
    return used.join(busy, "month", "full").select(
        year_of("month").alias("year"), month_of("month").alias("month"), (length * installed).alias("installed"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("allocated", "failed", "busy")])


_CHARGES_SQL = f"""
SELECT jid, account, year(start_time) AS y, month(start_time) AS m, ncores * hours AS core,
       ngpus * hours AS gpu FROM ({USAGE_HOURS_SQL})
"""
_UPDATED_SQL = """(SELECT * FROM job_data WHERE jid NOT IN (SELECT jid FROM job_data_delta WHERE jid IS NOT NULL)
                   UNION ALL SELECT * FROM job_data_delta)"""

# Reference SQL (DuckDB): all charges before and after.
ACCOUNT_USAGE_CORRECTIONS_SQL = f"""
WITH o AS ({_CHARGES_SQL}), n AS ({_CHARGES_SQL.replace("FROM job_data", f"FROM {_UPDATED_SQL}")}),
same AS (SELECT o.jid FROM o JOIN n ON o.jid = n.jid AND o.account IS NOT DISTINCT FROM n.account
         AND o.y = n.y AND o.m = n.m AND o.core = n.core AND o.gpu = n.gpu),
e AS (SELECT *, 1 AS old FROM o UNION ALL SELECT *, 0 FROM n)
SELECT account, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, count(DISTINCT jid) AS n_jobs,
       sum(core * old) AS core_hours_credited, sum(core * (1 - old)) AS core_hours_charged,
       sum(gpu * old) AS gpu_hours_credited, sum(gpu * (1 - old)) AS gpu_hours_charged
FROM e WHERE jid NOT IN (SELECT jid FROM same) GROUP BY ALL
"""

CLUSTER_CORE_HOURS_MONTHLY_SQL = f"""
WITH j AS (SELECT jid, min(start_time) AS a, coalesce(max(end_time), (SELECT max(time) FROM host_data)) AS b,
                  coalesce(max(ncores), 0) AS c,
                  bool_or(coalesce(exitcode IN ({", ".join(f"'{s}'" for s in FAILED_STATES)}), false)) AS f
           FROM job_data WHERE jid IS NOT NULL GROUP BY jid),
m AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
             AS TIMESTAMP) AS m),
u AS (SELECT m, sum(h * c) AS allocated, sum(CASE WHEN f THEN h * c ELSE 0 END) AS failed FROM (
        SELECT m, c, f, (epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m))) / 3.6e9 AS h
        FROM j JOIN m ON b > m AND a < m + INTERVAL 1 MONTH AND b > a) GROUP BY m),
r AS (SELECT host, date_trunc('hour', time) AS t, avg(value) AS v FROM (SELECT DISTINCT * FROM host_data)
      WHERE event = 'cpuuser' AND time IS NOT NULL AND value >= 0 AND isfinite(value) GROUP BY ALL),
y AS (SELECT date_trunc('month', t) AS m, sum(v / 100 * cores) AS busy FROM r JOIN host_inventory USING (host)
      WHERE cores IS NOT NULL GROUP BY ALL)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       (SELECT sum(cores) FROM host_inventory) * (epoch_us(m + INTERVAL 1 MONTH) - epoch_us(CAST(m AS TIMESTAMP)))
         / 3.6e9 AS installed,
       coalesce(allocated, 0) AS allocated, coalesce(failed, 0) AS failed, coalesce(busy, 0) AS busy
FROM u FULL JOIN y USING (m)
"""

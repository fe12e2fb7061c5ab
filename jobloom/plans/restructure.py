"""The restructure job: long telemetry to wide, job-annotated monthly tables.

``restructure_month`` is the one-month job; ``restructure_all_months``
computes every month in one plan (each reading belongs to one month and the
month is part of the join key, so this equals the union of the monthly
runs). The export functions write one CSV output per month.

Both read raw tables and deduplicate them inside the plan, so callers pass
the stored tables as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double, in_month, month_of, year_of
from jobloom.operators.align import reshape_long_to_wide
from jobloom.operators.prepare import filter_jobs_month, filter_telemetry_month
from jobloom.schema import DEFAULT_METRICS, MetricSpec

# The month the one-month job runs by default.
DEFAULT_YEAR, DEFAULT_MONTH = 2022, 9


def restructure_month(host: DataFrame, jobs: DataFrame, year: int, month: int,
                      metrics: Sequence[MetricSpec] = DEFAULT_METRICS) -> DataFrame:
    """Wide rows of one calendar month (42 columns).

    Readings of the month meet single-host records submitted in the same
    month. A month whose telemetry or accounting is empty has no rows.
    """
    return reshape_long_to_wide(filter_telemetry_month(host, year, month),
                                filter_jobs_month(jobs, year, month), metrics)


def month_is_runnable(host: DataFrame, jobs: DataFrame, year: int, month: int) -> bool:
    """Both month inputs non-empty (checked before the single-host filter)."""
    return (not filter_telemetry_month(host, year, month).isEmpty()
            and not filter_jobs_month(jobs, year, month).isEmpty())


def restructure_all_months(host: DataFrame, jobs: DataFrame,
                           metrics: Sequence[MetricSpec] = DEFAULT_METRICS) -> DataFrame:
    """Wide rows of every month at once, with integer ``year`` and ``month``."""
    return reshape_long_to_wide(host, jobs, metrics, keep_month=True)


def month_filter(time_col: str, months: Iterable[tuple[int, int]]):
    """Predicate selecting rows whose time lies in any of ``months``."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | in_month(time_col, y, m)
    return cond


def restructure_month_summary(wide: DataFrame) -> DataFrame:
    """Per month of the all-months result: rows, NULL gpu/memory values, jobs, hosts."""
    return (wide.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("value_gpu").isNull()).alias("n_null_gpu"),
                 F.count_if(F.col("value_memused").isNull()).alias("n_null_memused"),
                 F.countDistinct("jid_block").alias("n_jobs"),
                 F.countDistinct("host_block").alias("n_hosts")))


def wide_back_to_long(wide: DataFrame) -> DataFrame:
    """Distinct long readings (time, jid, host, event, value) recovered from wide rows.

    The values of a sample are shuffled together, so its key travels once.
    """
    pairs = [("block", "value_block"), ("cpuuser", "value_cpuuser"), ("gpu_usage", "value_gpu"),
             ("memused", "value_memused"),
             ("memused_minus_diskcache", "value_memused_minus_diskcache"), ("nfs", "nfs")]
    # In a struct, since sets leave out bare nulls.
    samples = (wide.groupBy(F.col("time_block").alias("time"), F.col("jid_block").alias("jid"),
                            F.col("host_block").alias("host"))
               .agg(*[F.collect_set(F.struct(canonical_double(c).alias("value"))).alias(e) for e, c in pairs]))

    def readings_of(event: str) -> Column:
        return F.transform(event, lambda v: F.struct(F.lit(event).alias("event"), v["value"].alias("value")))

    readings = F.flatten(F.array(*[readings_of(e) for e, _ in pairs]))
    return (samples.select("time", "jid", "host", F.explode(readings).alias("r"))
            .select("time", "jid", "host", "r.event", "r.value")
            .where((F.col("event") != "gpu_usage") | F.col("value").isNotNull()))


# Reference SQL (DuckDB dialect) for the all-months wide table, written as a
# chain of joins so that it is independent of the grouped Spark plan.
RESTRUCTURE_ALL_MONTHS_SQL = """
WITH h AS (SELECT DISTINCT * FROM host_data WHERE time IS NOT NULL),
j AS (SELECT DISTINCT * FROM job_data WHERE submit_time IS NOT NULL),
s AS (SELECT * FROM j WHERE len(host_list) = 1),
e AS (
  SELECT h.time, h.host, h.jid, h.event, h.unit, h.value, s.exitcode, s.timelimit, s.ngpus,
         s.account, s.username, s.start_time, s.nhosts, s.end_time, s.host_list, s.queue,
         s.submit_time, s.ncores, s.jobname
  FROM h JOIN s ON h.jid = s.jid
   AND year(h.time) = year(s.submit_time) AND month(h.time) = month(s.submit_time)
  WHERE h.host IS NOT NULL),
b AS (SELECT * FROM e WHERE event = 'block'),
c AS (SELECT * FROM e WHERE event = 'cpuuser'),
g AS (SELECT time, jid, host, value FROM e WHERE event = 'gpu_usage'),
m AS (SELECT time, jid, host, value FROM e WHERE event = 'memused'),
n AS (SELECT time, jid, host, value FROM e WHERE event = 'memused_minus_diskcache'),
f AS (SELECT time, jid, host, value FROM e WHERE event = 'nfs')
SELECT
  b.time AS time_block, b.value AS value_block, b.ngpus AS ngpus_block,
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
  c.host AS host_cpuuser, c.jid AS jid_cpuuser, c.event AS event_cpuuser, c.unit AS unit_cpuuser,
  c.jobname AS jobname_cpuuser, c.exitcode AS exitcode_cpuuser,
  c.host_list AS host_list_cpuuser, c.username AS username_cpuuser,
  g.value AS value_gpu, m.value AS value_memused, n.value AS value_memused_minus_diskcache,
  f.value AS nfs,
  CAST(year(b.time) AS INTEGER) AS year, CAST(month(b.time) AS INTEGER) AS month
FROM b
JOIN c ON b.time = c.time AND b.jid = c.jid AND b.host = c.host
LEFT JOIN g ON b.time = g.time AND b.jid = g.jid AND b.host = g.host
JOIN m ON b.time = m.time AND b.jid = m.jid AND b.host = m.host
JOIN n ON b.time = n.time AND b.jid = n.jid AND b.host = n.host
JOIN f ON b.time = f.time AND b.jid = f.jid AND b.host = f.host
"""


def restructure_month_sql(year: int, month: int) -> str:
    """Reference SQL for one month: the all-months SQL restricted to it."""
    cols = ", ".join(c for c in _wide_names())
    return (f"SELECT {cols} FROM ({RESTRUCTURE_ALL_MONTHS_SQL}) w "
            f"WHERE year = {int(year)} AND month = {int(month)}")


def _wide_names() -> list[str]:
    from jobloom.schema import WIDE_COLUMNS
    return WIDE_COLUMNS


# Reference SQL (DuckDB) for the queries derived from the wide table.
RESTRUCTURE_MONTH_SUMMARY_SQL = f"""
SELECT year, month, count(*) AS n_rows, count(*) FILTER (WHERE value_gpu IS NULL) AS n_null_gpu,
       count(*) FILTER (WHERE value_memused IS NULL) AS n_null_memused,
       count(DISTINCT jid_block) AS n_jobs, count(DISTINCT host_block) AS n_hosts
FROM ({RESTRUCTURE_ALL_MONTHS_SQL}) GROUP BY year, month
"""

WIDE_BACK_TO_LONG_SQL = f"""
WITH w AS ({RESTRUCTURE_ALL_MONTHS_SQL})
SELECT DISTINCT * FROM (
  SELECT time_block AS time, jid_block AS jid, host_block AS host, 'block' AS event,
         value_block AS value FROM w
  UNION ALL SELECT time_block, jid_block, host_block, 'cpuuser', value_cpuuser FROM w
  UNION ALL SELECT time_block, jid_block, host_block, 'gpu_usage', value_gpu FROM w
            WHERE value_gpu IS NOT NULL
  UNION ALL SELECT time_block, jid_block, host_block, 'memused', value_memused FROM w
  UNION ALL SELECT time_block, jid_block, host_block, 'memused_minus_diskcache',
                   value_memused_minus_diskcache FROM w
  UNION ALL SELECT time_block, jid_block, host_block, 'nfs', nfs FROM w)
"""

"""Reports over job accounting: usage, waits, outcomes and host occupancy.

Several reports count each job once, by one chosen record: the record with
the latest end time, ties broken by the smallest exit code, start time,
account, user, queue, cores and GPUs (NULLs last each time). The choice is
a per-job window, so its cost is one shuffle of the accounting table by job
id; a job has only a handful of records, so no window partition is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import micros_between, month_of, seconds_between, year_of
from jobloom.operators.prepare import dedup_jobs


def _nulls_last(c, descending: bool = False):
    """Sort-key fields for one column: a NULL flag, then the value (negated when descending)."""
    col = F.col(c)
    if descending:
        col = -micros_between(c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return [col.isNull(), col]


def chosen_job_records(jobs: DataFrame) -> DataFrame:
    """One distinct record per non-null jid, by the ordering described above.

    The choice is a ``min`` over a struct whose leading fields encode the
    ordering (NULL flags first, end time negated for "latest first") and
    whose last field is the record itself, so it aggregates partially on the
    map side: a job with very many records never lands whole in one task.
    """
    order = ["end_time", "exitcode", "start_time", "account", "username", "queue", "ncores",
             "ngpus"]
    fields = []
    for i, c in enumerate(order):
        flag, value = _nulls_last(c, descending=(c == "end_time"))
        fields += [flag.alias(f"k{i}n"), value.alias(f"k{i}v")]
    rows = jobs.where(F.col("jid").isNotNull())
    payload = F.struct(*[F.col(c) for c in rows.columns if c != "jid"]).alias("rec")
    best = rows.groupBy("jid").agg(F.min(F.struct(*fields, payload)).alias("_best"))
    return best.select("jid", "_best.rec.*").select(*jobs.columns)


def usage_hours(df: DataFrame) -> DataFrame:
    """Records that count as usage, with the hours from start to end."""
    ok = (F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
          & F.col("ncores").isNotNull() & F.col("ngpus").isNotNull()
          & (F.col("end_time") >= F.col("start_time")))
    return df.where(ok).withColumn("hours", seconds_between("end_time", "start_time") / 3600.0)


def account_monthly_usage(jobs: DataFrame) -> DataFrame:
    """Core-hours and GPU-hours charged to accounts per month of job start."""
    return (usage_hours(chosen_job_records(jobs))
            .groupBy("account", year_of("start_time").alias("year"),
                     month_of("start_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.sum(F.col("ncores") * F.col("hours")).alias("core_hours"),
                 F.sum(F.col("ngpus") * F.col("hours")).alias("gpu_hours")))


def top_users_by_core_hours(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest users per month of job start by core-hours."""
    per_user = (usage_hours(chosen_job_records(jobs)).where(F.col("username").isNotNull())
                .groupBy("username", year_of("start_time").alias("year"),
                         month_of("start_time").alias("month"))
                .agg(F.sum(F.col("ncores") * F.col("hours")).alias("core_hours")))
    rank = Window.partitionBy("year", "month").orderBy(F.desc("core_hours"), F.asc("username"))
    return (per_user.withColumn("rank", F.row_number().over(rank).cast("int"))
            .where(F.col("rank") <= k).select("year", "month", "rank", "username", "core_hours"))


def exitcode_breakdown(jobs: DataFrame) -> DataFrame:
    """How jobs end in each queue: count and share per (queue, exit code)."""
    per = chosen_job_records(jobs).groupBy("queue", "exitcode").agg(
        F.count(F.lit(1)).alias("n_jobs"))
    total = F.sum("n_jobs").over(Window.partitionBy("queue"))
    return per.withColumn("share", F.col("n_jobs") / total)


def _waits(jobs: DataFrame) -> DataFrame:
    return (dedup_jobs(jobs).where(F.col("submit_time").isNotNull()
                                   & F.col("start_time").isNotNull())
            .withColumn("wait", seconds_between("start_time", "submit_time")))


def queue_wait_times(jobs: DataFrame) -> DataFrame:
    """Mean and maximum queue wait per queue and month of submission."""
    return (_waits(jobs)
            .groupBy("queue", year_of("submit_time").alias("year"),
                     month_of("submit_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_jobs"), F.avg("wait").alias("mean_wait_s"),
                 F.max("wait").alias("max_wait_s")))


def queue_wait_percentiles_approx(jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile wait per queue (rank error <= 1/accuracy)."""
    return (_waits(jobs).groupBy("queue")
            .agg(F.count(F.lit(1)).alias("n_jobs"),
                 F.percentile_approx("wait", [0.5, 0.95], accuracy).alias("_p"))
            .select("queue", "n_jobs", F.col("_p")[0].alias("p50_wait_s"),
                    F.col("_p")[1].alias("p95_wait_s")))


def timelimit_overruns(jobs: DataFrame) -> DataFrame:
    """Distinct job records that ran longer than their time limit."""
    rows = (dedup_jobs(jobs).where(F.col("jid").isNotNull() & F.col("start_time").isNotNull()
                                   & F.col("end_time").isNotNull()
                                   & F.col("timelimit").isNotNull())
            .select("jid", seconds_between("end_time", "start_time").alias("runtime_s"),
                    "timelimit"))
    return (rows.where(F.col("runtime_s") > F.col("timelimit")).distinct()
            .withColumn("overrun_s", F.col("runtime_s") - F.col("timelimit")))


def job_host_pairs(jobs: DataFrame) -> DataFrame:
    """One row per (job, allocated host) with the number of records listing it."""
    rows = dedup_jobs(jobs.where(F.col("jid").isNotNull()))
    pairs = rows.select("jid", F.explode(F.array_distinct("host_list")).alias("host"))
    return (pairs.where(F.col("host").isNotNull()).groupBy("jid", "host")
            .agg(F.count(F.lit(1)).alias("n_records")))


def host_intervals(jobs: DataFrame) -> DataFrame:
    """Distinct half-open occupancy intervals (jid, host, start, end) per allocated host."""
    rows = dedup_jobs(jobs).where(F.col("jid").isNotNull() & F.col("start_time").isNotNull()
                                  & F.col("end_time").isNotNull()
                                  & (F.col("end_time") > F.col("start_time")))
    return (rows.select("jid", F.explode("host_list").alias("host"),
                        F.col("start_time").alias("start"), F.col("end_time").alias("end"))
            .where(F.col("host").isNotNull()).distinct())


def host_max_concurrency(jobs: DataFrame) -> DataFrame:
    """Per host, the most distinct jobs running at one instant and when first reached.

    Each job's intervals on a host are first merged (a job counts once however
    many of its records overlap), then a sweep adds +1 at each start and -1
    at each end; deltas at one instant are summed first, so ends and starts
    at the same instant net out (the intervals are half-open).

    The running sum is two-level so that no host is swept by one task: the
    per-day net changes give each (host, day) its level at midnight, and the
    sweep within a day runs in a window partitioned by (host, day).
    """
    merged = merge_intervals(host_intervals(jobs), ["host", "jid"])
    events = merged.select("host", F.col("start").alias("t"), F.lit(1).alias("d")).unionByName(
        merged.select("host", F.col("end").alias("t"), F.lit(-1).alias("d")))
    per_instant = (events.groupBy("host", "t").agg(F.sum("d").alias("d"))
                   .withColumn("day", F.to_date("t")))
    daily = per_instant.groupBy("host", "day").agg(F.sum("d").alias("dd"))
    carry = daily.withColumn("carry", F.coalesce(F.sum("dd").over(
        Window.partitionBy("host").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("host", "day", "carry")
    within = F.sum("d").over(Window.partitionBy("host", "day").orderBy("t")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = (per_instant.join(carry, ["host", "day"])
              .withColumn("level", F.col("carry") + within))
    best = levels.groupBy("host").agg(F.min(F.struct((-F.col("level")).alias("neg"), "t"))
                                      .alias("_b"))
    return best.select("host", (-F.col("_b.neg")).cast("long").alias("max_concurrent"),
                       F.col("_b.t").alias("first_at"))


def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Union of half-open [start, end) intervals per key, as disjoint intervals.

    Intervals are made distinct first, so (start, end) orders the rows of a
    key totally and both window passes see the same order.
    """
    intervals = intervals.select(*keys, "start", "end").distinct()
    w = Window.partitionBy(*keys).orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start") > prev_end), 1).otherwise(0))
    grouped = flagged.withColumn("_grp", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*keys, "_grp").agg(F.min("start").alias("start"),
                                              F.max("end").alias("end")).drop("_grp")


def host_busy_time_daily(jobs: DataFrame) -> DataFrame:
    """Per host and calendar day: seconds some job held the host, and jobs seen."""
    iv = host_intervals(jobs)
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")

    def by_day(df):
        days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))
        return (df.withColumn("day", F.explode(days))
                .withColumn("start", F.greatest("start", day_start))
                .withColumn("end", F.least("end", day_end)))

    jobs_per_day = by_day(iv).groupBy("host", "day").agg(F.countDistinct("jid").alias("n_jobs"))
    busy = (merge_intervals(by_day(iv).drop("jid"), ["host", "day"])
            .groupBy("host", "day")
            .agg(F.sum(micros_between("end", "start")).alias("_us")))
    return (busy.join(jobs_per_day, ["host", "day"])
            .select("host", "day", (F.col("_us") / 1e6).alias("busy_s"), "n_jobs"))


# Reference SQL (DuckDB) for the accounting reports.
_CHOSEN_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY jid ORDER BY end_time DESC NULLS LAST,
    exitcode ASC NULLS LAST, start_time ASC NULLS LAST, account ASC NULLS LAST,
    username ASC NULLS LAST, queue ASC NULLS LAST, ncores ASC NULLS LAST,
    ngpus ASC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM job_data WHERE jid IS NOT NULL)) WHERE rk = 1
"""

USAGE_HOURS_SQL = f"""
SELECT *, epoch_us(end_time - start_time) / 3600e6 AS hours FROM ({_CHOSEN_SQL})
WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND ncores IS NOT NULL
  AND ngpus IS NOT NULL AND end_time >= start_time
"""

ACCOUNT_MONTHLY_USAGE_SQL = f"""
SELECT account, CAST(year(start_time) AS INTEGER) AS year,
       CAST(month(start_time) AS INTEGER) AS month, count(*) AS n_jobs,
       sum(ncores * hours) AS core_hours, sum(ngpus * hours) AS gpu_hours
FROM ({USAGE_HOURS_SQL}) GROUP BY ALL
"""

TOP_USERS_BY_CORE_HOURS_SQL = f"""
SELECT year, month, CAST(rank AS INTEGER) AS rank, username, core_hours FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY core_hours DESC,
                               username ASC) AS rank
  FROM (SELECT username, CAST(year(start_time) AS INTEGER) AS year,
               CAST(month(start_time) AS INTEGER) AS month, sum(ncores * hours) AS core_hours
        FROM ({USAGE_HOURS_SQL}) WHERE username IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

EXITCODE_BREAKDOWN_SQL = f"""
SELECT queue, exitcode, count(*) AS n_jobs,
       count(*) / sum(count(*)) OVER (PARTITION BY queue) AS share
FROM ({_CHOSEN_SQL}) GROUP BY queue, exitcode
"""

QUEUE_WAIT_TIMES_SQL = """
SELECT queue, CAST(year(submit_time) AS INTEGER) AS year,
       CAST(month(submit_time) AS INTEGER) AS month, count(*) AS n_jobs,
       avg(epoch_us(start_time - submit_time) / 1e6) AS mean_wait_s,
       max(epoch_us(start_time - submit_time) / 1e6) AS max_wait_s
FROM (SELECT DISTINCT * FROM job_data)
WHERE submit_time IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
"""

TIMELIMIT_OVERRUNS_SQL = """
SELECT DISTINCT jid, epoch_us(end_time - start_time) / 1e6 AS runtime_s, timelimit,
       epoch_us(end_time - start_time) / 1e6 - timelimit AS overrun_s
FROM job_data
WHERE jid IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND timelimit IS NOT NULL AND epoch_us(end_time - start_time) / 1e6 > timelimit
"""

JOB_HOST_PAIRS_SQL = """
SELECT jid, host, count(*) AS n_records FROM (
  SELECT DISTINCT d.rid, d.jid, u.host FROM
    (SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM job_data
                                                 WHERE jid IS NOT NULL)) d,
    unnest(d.host_list) AS u(host)
  WHERE u.host IS NOT NULL)
GROUP BY jid, host
"""

_INTERVALS_SQL = """
SELECT DISTINCT jid, u.host AS host, start_time AS s, end_time AS e
FROM (SELECT DISTINCT * FROM job_data) j, unnest(j.host_list) AS u(host)
WHERE jid IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND end_time > start_time AND u.host IS NOT NULL
"""

HOST_MAX_CONCURRENCY_SQL = f"""
WITH iv AS ({_INTERVALS_SQL}),
pts AS (SELECT DISTINCT host, s AS t FROM iv),
lv AS (SELECT p.host, p.t, count(DISTINCT iv.jid) AS level
       FROM pts p JOIN iv ON p.host = iv.host AND iv.s <= p.t AND p.t < iv.e
       GROUP BY p.host, p.t)
SELECT host, level AS max_concurrent, t AS first_at FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY level DESC, t ASC) AS r FROM lv)
WHERE r = 1
"""

HOST_BUSY_TIME_DAILY_SQL = f"""
WITH iv AS ({_INTERVALS_SQL}),
seg AS (
  SELECT iv.jid, iv.host, CAST(d.day AS DATE) AS day,
         greatest(iv.s, CAST(d.day AS TIMESTAMP)) AS s,
         least(iv.e, CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) AS e
  FROM iv, unnest(generate_series(CAST(iv.s AS DATE),
                                  CAST(iv.e - INTERVAL 1 MICROSECOND AS DATE),
                                  INTERVAL 1 DAY)) AS d(day)),
ord AS (SELECT *, max(e) OVER (PARTITION BY host, day ORDER BY s, e
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
        FROM (SELECT DISTINCT host, day, s, e FROM seg)),
grp AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe THEN 1 ELSE 0 END)
                    OVER (PARTITION BY host, day ORDER BY s, e
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM ord),
merged AS (SELECT host, day, g, min(s) AS s, max(e) AS e FROM grp GROUP BY host, day, g)
SELECT m.host, m.day, m.busy_s, j.n_jobs FROM
  (SELECT host, day, sum(epoch_us(e - s)) / 1e6 AS busy_s FROM merged GROUP BY host, day) m
  JOIN (SELECT host, day, count(DISTINCT jid) AS n_jobs FROM seg GROUP BY host, day) j
  USING (host, day)
"""

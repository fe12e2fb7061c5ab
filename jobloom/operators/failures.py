"""Failures of nodes and jobs: survival times, common causes, and what users do next.

Repeated records change none of the reports: a job's records are reduced to one row
per job, and a host's failures to one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import micros_between, micros_of
from jobloom.operators.joins import group_apart

FAILED_STATES = ("FAILED", "TIMEOUT", "OUT_OF_MEMORY", "NODE_FAIL")
HOUR_US = 3_600_000_000


def _earlier(rows: DataFrame, group: str, part: str, value: str, sums: dict[str, Column]) -> DataFrame:
    """Add sums over the rows of a group with a smaller or equal ``value``.

    ``part`` grows with ``value`` and cuts large groups into windows of their own; what the
    earlier parts hold comes from a table with one row for each part.
    """
    inside = Window.partitionBy(group, part).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = group_apart(rows, [group, part], *[F.sum(c).alias(f"_{n}") for n, c in sums.items()]).withColumns(
        {f"_{n}": F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)) for n in sums})
    own = rows.withColumns({n: F.sum(c).over(inside) for n, c in sums.items()})
    return own.join(parts, [group, part]).withColumns({n: F.col(n) + F.col(f"_{n}") for n in sums}).drop(
        *[f"_{n}" for n in sums])


def node_failure_survival(jobs: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long jobs run before a node fails, by number of hosts.

    Jobs that ended otherwise or still run count as at risk for as long as they ran. One row per
    number of hosts and run time at which a job failed.
    """
    times = ("submit_time", "start_time", "end_time")
    now = jobs.agg(F.greatest(*[F.max(micros_of(c)) for c in times])).first()[0]
    runs = (jobs.where(F.col("jid").isNotNull()).groupBy("jid").agg(
        F.min(micros_of("start_time")).alias("start"), F.max(micros_of("end_time")).alias("end"),
        F.max("nhosts").alias("n_hosts"), F.max(F.col("exitcode") == "NODE_FAIL").alias("node_fail"))
        .withColumn("failed", (F.col("end").isNotNull() & F.coalesce("node_fail", F.lit(False))).cast("long"))
        .withColumn("run_us", F.coalesce("end", F.lit(now).cast("long")) - F.col("start"))
        .where("n_hosts IS NOT NULL AND run_us >= 0"))
    by_time = runs.groupBy("n_hosts", "run_us").agg(F.count("*").alias("n"), F.sum("failed").alias("n_failed")) \
        .withColumn("part", F.floor(F.col("run_us") / HOUR_US))
    all_jobs = group_apart(by_time, ["n_hosts"], F.sum("n").alias("n_jobs"))
    at_risk = _earlier(by_time, "n_hosts", "part", "run_us", {"until": F.col("n")}).join(all_jobs, "n_hosts").select(
        "n_hosts", "run_us", "part", (F.col("n_jobs") - F.col("until") + F.col("n")).alias("n_at_risk"), "n_failed"
    ).where("n_failed > 0")
    # Products over earlier times are sums of logarithms. Once all fail, nobody is left.
    share = 1 - F.col("n_failed") / F.col("n_at_risk")
    return _earlier(at_risk, "n_hosts", "part", "run_us",
                    {"log": F.when(share > 0, F.log(share)).otherwise(-1e9)}).select(
        "n_hosts", "run_us", "n_at_risk", "n_failed", F.exp("log").alias("survival"))


def hosts_failing_together(jobs: DataFrame) -> DataFrame:
    """Pairs of hosts that failed on the same day, with the number that chance would give.

    Only single-host jobs tell which host failed. Pairs are made of the hosts that failed on one
    day, so their number depends on the size of the cluster, not of the table.
    """
    failed = jobs.where(F.col("jid").isNotNull() & (F.col("exitcode") == "NODE_FAIL")
                        & F.col("end_time").isNotNull() & (F.array_size("host_list") == 1)).select(
        F.col("host_list")[0].alias("host"), F.to_date("end_time").alias("day")).where("host IS NOT NULL").distinct()
    days = failed.agg(F.date_diff(F.max("day"), F.min("day")) + 1).first()[0]
    counts = failed.groupBy("host").agg(F.count("*").alias("n_days"))

    def side(name: str) -> tuple[DataFrame, DataFrame]:
        return (failed.withColumnRenamed("host", f"host_{name}"),
                counts.select(F.col("host").alias(f"host_{name}"), F.col("n_days").alias(f"n_days_{name}")))

    (a, n_a), (b, n_b) = side("a"), side("b")
    return (a.join(b, "day").where("host_a < host_b").groupBy("host_a", "host_b")
            .agg(F.count("*").alias("n_days_both")).join(n_a, "host_a").join(n_b, "host_b")
            .select("host_a", "host_b", "n_days_a", "n_days_b", "n_days_both",
                    (F.col("n_days_a") * F.col("n_days_b") / F.lit(days)).alias("expected_both")))


def _change(new: str, old: str) -> Column:
    return (F.when(F.col(new) > F.col(old), "more").when(F.col(new) < F.col(old), "less")
            .when(F.col(new) == F.col(old), "same").otherwise("unknown"))


def retries_after_failure(jobs: DataFrame) -> DataFrame:
    """What users change when they run failed work again, and how often that succeeds.

    A retry is the first other job with the same user and job name (digits aside) submitted once
    the failed one had ended; see the columns for what the retry asked for.
    """
    rows = jobs.where(F.col("jid").isNotNull())
    last = F.min(F.when(F.col("end_time").isNotNull(), F.struct(
        (-micros_of("end_time")).alias("latest"), F.col("exitcode").isNull().alias("none"), "exitcode")))
    one = rows.groupBy("jid").agg(
        F.min("submit_time").alias("submit"), F.max("end_time").alias("end"), last["exitcode"].alias("state"),
        F.min("username").alias("user"), F.regexp_replace(F.min("jobname"), "[0-9]", "").alias("work"),
        F.max("timelimit").alias("timelimit"), F.max("ncores").alias("ncores")).where(
        "user IS NOT NULL AND work IS NOT NULL")
    job = F.struct("submit", "jid", "state", "timelimit", "ncores")
    group = Window.partitionBy("user", "work")
    # Each submission knows the next one, as a job with clocks that disagree may come up as its own retry.
    submits = one.where("submit IS NOT NULL").select(
        "user", "work", F.col("submit").alias("moment"), F.lit(1).alias("kind"), F.col("jid").alias("tie"),
        job.alias("job"), F.lead(job).over(group.orderBy("submit", "jid")).alias("next"))
    failures = one.where((F.col("end").isNotNull()) & F.col("state").isin(*FAILED_STATES)).select(
        "user", "work", F.col("end").alias("moment"), F.lit(0).alias("kind"), F.lit("").alias("tie"),
        F.struct("jid", "state", "timelimit", "ncores").alias("failure"))
    backwards = group.orderBy(F.desc("moment"), F.desc("kind"), F.desc("tie")).rowsBetween(
        Window.unboundedPreceding, 0)
    found = submits.unionByName(failures, allowMissingColumns=True).withColumn(
        "first", F.last(F.when(F.col("kind") == 1, F.struct("job", "next")), ignorenulls=True).over(backwards)).where(
        "kind = 0")
    retry = F.when(F.col("first.job.jid") == F.col("failure.jid"), F.col("first.next")).otherwise(F.col("first.job"))
    asked = found.withColumn("retry", retry).withColumn("missing", F.col("retry.jid").isNull())
    change = {f"{name}_change": F.when(F.col("missing"), "no retry").otherwise(_change(f"retry.{c}", f"failure.{c}"))
              for name, c in (("time", "timelimit"), ("cores", "ncores"))}
    return (asked.select(F.col("failure.state").alias("state"), *[c.alias(n) for n, c in change.items()],
                         F.coalesce(F.col("retry.state") == "COMPLETED", F.lit(False)).cast("long").alias("completed"))
            .groupBy("state", *change).agg(F.count("*").alias("n_failures"), F.sum("completed").alias("n_completed")))


_STATES = ", ".join(f"'{s}'" for s in FAILED_STATES)

# Reference SQL (DuckDB).
NODE_FAILURE_SURVIVAL_SQL = """
WITH now AS (SELECT greatest(max(submit_time), max(start_time), max(end_time)) AS t FROM job_data),
j AS (SELECT jid, min(start_time) AS a, max(end_time) AS b, max(nhosts) AS n_hosts,
             bool_or(coalesce(exitcode = 'NODE_FAIL', false)) AS nf FROM job_data WHERE jid IS NOT NULL GROUP BY jid),
r AS (SELECT n_hosts, epoch_us(coalesce(b, t)) - epoch_us(a) AS run_us, b IS NOT NULL AND nf AS failed
      FROM j, now WHERE n_hosts IS NOT NULL AND coalesce(b, t) >= a),
f AS (SELECT n_hosts, run_us, count(*) AS n_failed FROM r WHERE failed GROUP BY ALL),
k AS (SELECT f.n_hosts, f.run_us, (SELECT count(*) FROM r WHERE r.n_hosts = f.n_hosts AND r.run_us >= f.run_us)
             AS n_at_risk, n_failed FROM f)
SELECT n_hosts, run_us, n_at_risk, n_failed,
       product(1 - n_failed / n_at_risk) OVER (PARTITION BY n_hosts ORDER BY run_us) AS survival FROM k
"""

HOSTS_FAILING_TOGETHER_SQL = """
WITH f AS (SELECT DISTINCT host_list[1] AS host, CAST(end_time AS DATE) AS day FROM job_data
           WHERE jid IS NOT NULL AND exitcode = 'NODE_FAIL' AND end_time IS NOT NULL AND len(host_list) = 1
             AND host_list[1] IS NOT NULL),
n AS (SELECT host, count(*) AS n FROM f GROUP BY host)
SELECT a.host AS host_a, b.host AS host_b, any_value(x.n) AS n_days_a, any_value(y.n) AS n_days_b,
       count(*) AS n_days_both,
       any_value(x.n) * any_value(y.n) / (SELECT date_diff('day', min(day), max(day)) + 1 FROM f) AS expected_both
FROM f a JOIN f b ON a.day = b.day AND a.host < b.host JOIN n x ON x.host = a.host JOIN n y ON y.host = b.host
GROUP BY ALL
"""

RETRIES_AFTER_FAILURE_SQL = f"""
WITH d AS (SELECT *, max(end_time) OVER (PARTITION BY jid) AS e FROM job_data WHERE jid IS NOT NULL),
j AS (SELECT jid, min(submit_time) AS s, max(end_time) AS e, min(exitcode) FILTER (WHERE end_time = e) AS state,
             min(username) AS u, regexp_replace(min(jobname), '[0-9]', '', 'g') AS w,
             max(timelimit) AS t, max(ncores) AS c FROM d GROUP BY jid),
f AS (SELECT * FROM j WHERE e IS NOT NULL AND u IS NOT NULL AND w IS NOT NULL AND state IN ({_STATES})),
r AS (SELECT f.*, k.jid AS rj, k.state AS rs, k.t AS rt, k.c AS rc,
             row_number() OVER (PARTITION BY f.jid ORDER BY k.s, k.jid) AS pos
      FROM f LEFT JOIN j k ON k.u = f.u AND k.w = f.w AND k.jid <> f.jid AND k.s >= f.e)
SELECT state,
  CASE WHEN rj IS NULL THEN 'no retry' WHEN rt > t THEN 'more' WHEN rt < t THEN 'less' WHEN rt = t THEN 'same'
       ELSE 'unknown' END AS time_change,
  CASE WHEN rj IS NULL THEN 'no retry' WHEN rc > c THEN 'more' WHEN rc < c THEN 'less' WHEN rc = c THEN 'same'
       ELSE 'unknown' END AS cores_change,
  count(*) AS n_failures, count(*) FILTER (WHERE rs = 'COMPLETED') AS n_completed
FROM r WHERE pos = 1 GROUP BY ALL
"""

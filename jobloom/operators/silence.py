"""Hosts that send no telemetry while a job holds them.

What matters of a host's readings is when it fell silent. So its readings are kept as life
spans, stretches without a silence of over an hour: usually one or a few rows a host,
however much it reports. Late readings join spans or fill silences, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import ntz_literal

# The longest time between two readings that is no silence.
LONGEST = "INTERVAL '1' HOUR"


def merge_life_spans(spans: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Life spans (host, first, last) after further readings; repeated ones change nothing.

    Readings without host or time are ignored.
    """
    # Readings of one clock hour are never over an hour apart.
    hours = (telemetry.where("host IS NOT NULL AND time IS NOT NULL")
             .groupBy("host", F.expr("date_trunc('HOUR', time)").alias("hour"))
             .agg(F.min("time").alias("first"), F.max("time").alias("last")).drop("hour"))
    in_order = Window.partitionBy("host").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + F.expr(LONGEST), F.lit(True))
    return (spans.unionByName(hours).withColumn("begins", begins.cast("int"))
            .withColumn("span", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("host", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("span"))


def _held_hosts(jobs: DataFrame, latest) -> DataFrame:
    """Every host of every job, with the time that the job held it, up to ``latest``."""
    jobs = jobs.where(F.col("jid").isNotNull())
    end = F.max("end_time")
    if latest is not None:
        end = F.coalesce(F.least(end, ntz_literal(latest)), ntz_literal(latest))
    times = jobs.groupBy("jid").agg(F.min("start_time").alias("start"), end.alias("end"))
    hosts = jobs.select("jid", F.explode("host_list").alias("host")).where("host IS NOT NULL").distinct()
    return hosts.join(times.where("end > start"), "jid")


def silent_hosts(spans: DataFrame, jobs: DataFrame) -> DataFrame:
    """Silences of over an hour: jid, host, silent_from, silent_until.

    A job's hosts are expected to report from its earliest start to its latest end, or to the latest
    reading of any host if that comes first. A silence lasts at least that long, so one that
    still goes on is found as soon as other hosts report.
    """
    latest = spans.agg(F.max("last")).first()[0]
    held = _held_hosts(jobs, latest)
    begin, end = held.agg(F.min("start"), F.max("end")).first()
    if begin is None:
        return held.select("jid", "host", F.col("start").alias("silent_from"), F.col("end").alias("silent_until"))
    # A reading before all jobs stands for the time in which a host hasn't reported yet.
    before = held.select("host").distinct().select("host", *[ntz_literal(begin).alias(c) for c in ("first", "last")])
    in_order = Window.partitionBy("host").orderBy("first", "last")
    silences = (spans.unionByName(before.join(spans.where(F.col("first") <= ntz_literal(begin)), "host", "left_anti"))
                .select("host", F.col("last").alias("silent"), F.coalesce(
                    F.lead("first").over(in_order), ntz_literal(end)).alias("back")).where("back > silent"))

    def by_day(rows: DataFrame, first: str, last: str) -> DataFrame:
        days = F.sequence(F.to_date(first), F.to_date(last))
        return rows.withColumn("day", F.explode(days))

    # Both sides are dealt out by day; a pair counts on the first day that it shares.
    pairs = by_day(held, "start", "end").join(by_day(silences, "silent", "back"), ["host", "day"]).where(
        F.col("day") == F.greatest(F.to_date("start"), F.to_date("silent")))
    return (pairs.select("jid", "host", F.greatest("start", "silent").alias("silent_from"),
                         F.least("end", "back").alias("silent_until"))
            .where(F.col("silent_until") > F.col("silent_from") + F.expr(LONGEST)))


# Reference SQL (DuckDB): every reading of a host within each job, one by one.
STREAM_SILENT_HOSTS_SQL = """
WITH s AS (SELECT host, time FROM host_data UNION SELECT host, time FROM host_data_delta),
t AS (SELECT max(time) AS latest FROM s WHERE host IS NOT NULL),
j AS (SELECT jid, min(start_time) AS a, max(end_time) AS b FROM job_data WHERE jid IS NOT NULL GROUP BY jid),
w AS (SELECT jid, a, CASE WHEN b IS NULL OR b > latest THEN latest ELSE b END AS b FROM j, t),
h AS (SELECT DISTINCT jid, unnest(host_list) AS host FROM job_data),
k AS (SELECT jid, host, a, b FROM w JOIN h USING (jid) WHERE host IS NOT NULL AND b > a),
p AS (SELECT jid, host, a AS moment FROM k UNION SELECT jid, host, b FROM k
      UNION SELECT k.jid, k.host, s.time FROM k JOIN s ON s.host = k.host AND s.time BETWEEN k.a AND k.b),
l AS (SELECT *, lead(moment) OVER (PARTITION BY jid, host ORDER BY moment) AS back FROM p)
SELECT jid, host, moment AS silent_from, back AS silent_until FROM l WHERE back > moment + INTERVAL 1 HOUR
"""

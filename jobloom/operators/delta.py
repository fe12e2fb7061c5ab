"""Applying later deliveries of telemetry and accounting.

A telemetry delivery is small next to the stored telemetry (about 1%), so
the plans probe the stored table with the delivery rather than shuffling
the stored table: hashes of the delivered keys are sent to every task and pick
the stored rows that the delivery may repeat or conflict with, and only those
are joined.

Whole-row comparisons use null-safe equality on every column, so NULLs
equal NULLs; Spark normalises NaN and -0.0 in join keys, so NaN equals NaN.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import month_of, year_of
from jobloom.operators.joins import BROADCAST_ROWS, hashed_if_large, possible_matches
from jobloom.schema import TELEMETRY_COLUMNS


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on null-safe equality of ``cols``."""
    r = right.select([F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, how)


def _stored_rows_matching(stored: DataFrame, delivery: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct stored rows whose ``cols`` equal those of some delivered row.

    The only pass over the stored table: rows that can't match are left out by
    their hash, and the others meet the delivered keys in a semi-join.
    """
    keys = hashed_if_large(delivery.select(*cols).distinct(), delivery.count(), BROADCAST_ROWS)
    columns = [F.col(c) for c in cols]
    likely = possible_matches(stored.select(*TELEMETRY_COLUMNS), columns, delivery, columns)
    return _null_safe_match(likely, keys, cols, "left_semi").distinct()


def new_delivery_rows(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Distinct delivered rows that equal no stored row in all columns."""
    cols = TELEMETRY_COLUMNS
    seen = _stored_rows_matching(stored, delivery, cols)
    return _null_safe_match(delivery.select(*cols).distinct(), seen, cols, "left_anti")


def merge_telemetry_delta(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored telemetry as it is, plus delivered rows not already stored.

    Corrected readings (same key, new value) are added beside the old ones.
    Merging the same delivery into the result again adds nothing.
    """
    return stored.select(*TELEMETRY_COLUMNS).unionByName(new_delivery_rows(stored, delivery))


def upsert_job_records(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Stored records of jobs absent from the delivery, plus each distinct delivered record.

    A job present in the delivery keeps only its delivered records; records
    with a NULL jid are never replaced. Applying the delivery twice gives the
    same table.
    """
    delivered = delivery.where(F.col("jid").isNotNull()).select("jid").distinct()
    kept = stored.join(delivered, ["jid"], "left_anti")
    return kept.unionByName(delivery.distinct())


def months_affected_by_delta(jobs: DataFrame, host_delta: DataFrame,
                             jobs_delta: DataFrame) -> DataFrame:
    """Months whose restructured output a delivery changes.

    Counts per month: delivered readings, delivered job records, and stored
    job records that the delivery replaces (same jid).
    """
    def per_month(df, tcol, name):
        return (df.where(F.col(tcol).isNotNull())
                .groupBy(year_of(tcol).alias("year"), month_of(tcol).alias("month"))
                .agg(F.count(F.lit(1)).alias(name)))

    delivered = jobs_delta.where(F.col("jid").isNotNull()).select("jid").distinct()
    replaced = jobs.join(delivered, ["jid"], "left_semi")
    out = (per_month(host_delta, "time", "n_delta_readings")
           .join(per_month(jobs_delta, "submit_time", "n_delta_jobs"), ["year", "month"], "full")
           .join(per_month(replaced, "submit_time", "n_replaced_jobs"), ["year", "month"], "full"))
    return out.select("year", "month",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["n_delta_readings", "n_delta_jobs", "n_replaced_jobs"]])


def affected_months(jobs: DataFrame, host_delta: DataFrame, jobs_delta: DataFrame) -> list:
    """The affected (year, month) pairs as a small driver-side list."""
    return [(r["year"], r["month"]) for r in
            months_affected_by_delta(jobs, host_delta, jobs_delta).select("year", "month")
            .collect()]


def late_telemetry_report(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per month and metric of a delivery: rows that are new, resent or a correction.

    One pass over the stored table selects its rows sharing a reading key (time,
    host, jid, event, null-safe) with some delivered row; every delivered row is
    then classified among that delivery-sized set.
    """
    key = ["time", "host", "jid", "event"]
    d = delivery.select(*TELEMETRY_COLUMNS)
    rows = (_stored_rows_matching(stored, d, key).withColumn("_stored", F.lit(True))
            .unionByName(d.withColumn("_stored", F.lit(False)))
            .groupBy(*TELEMETRY_COLUMNS).agg(F.max("_stored").alias("resent"), F.min("_stored").alias("_only_stored")))
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    tagged = rows.withColumn("_keyed", complete & F.max("resent").over(Window.partitionBy(*key))).where(
        ~F.col("_only_stored"))
    return (tagged.groupBy(year_of("time").alias("year"), month_of("time").alias("month"), "event")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("resent").alias("n_resent"),
                 F.count_if(~F.col("resent") & F.col("_keyed")).alias("n_conflicting"))
            .withColumn("n_new", F.col("n_rows") - F.col("n_resent") - F.col("n_conflicting")))


MERGE_TELEMETRY_DELTA_SQL = """
SELECT * FROM host_data
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM host_data_delta) d
WHERE NOT EXISTS (SELECT 1 FROM host_data h WHERE h.time IS NOT DISTINCT FROM d.time
  AND h.host IS NOT DISTINCT FROM d.host AND h.jid IS NOT DISTINCT FROM d.jid
  AND h.event IS NOT DISTINCT FROM d.event AND h.unit IS NOT DISTINCT FROM d.unit
  AND h.value IS NOT DISTINCT FROM d.value)
"""

UPSERT_JOB_RECORDS_SQL = """
SELECT * FROM job_data
WHERE jid IS NULL OR jid NOT IN (SELECT jid FROM job_data_delta WHERE jid IS NOT NULL)
UNION ALL
SELECT DISTINCT * FROM job_data_delta
"""

MONTHS_AFFECTED_BY_DELTA_SQL = """
WITH a AS (SELECT year(time) AS y, month(time) AS m, count(*) AS n FROM host_data_delta
           WHERE time IS NOT NULL GROUP BY 1, 2),
b AS (SELECT year(submit_time) AS y, month(submit_time) AS m, count(*) AS n FROM job_data_delta
      WHERE submit_time IS NOT NULL GROUP BY 1, 2),
c AS (SELECT year(submit_time) AS y, month(submit_time) AS m, count(*) AS n FROM job_data
      WHERE submit_time IS NOT NULL AND jid IN (SELECT jid FROM job_data_delta) GROUP BY 1, 2),
k AS (SELECT y, m FROM a UNION SELECT y, m FROM b UNION SELECT y, m FROM c)
SELECT CAST(k.y AS INTEGER) AS year, CAST(k.m AS INTEGER) AS month,
       coalesce(a.n, 0) AS n_delta_readings, coalesce(b.n, 0) AS n_delta_jobs,
       coalesce(c.n, 0) AS n_replaced_jobs
FROM k LEFT JOIN a USING (y, m) LEFT JOIN b USING (y, m) LEFT JOIN c USING (y, m)
"""

LATE_TELEMETRY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_data_delta),
c AS (SELECT d.*,
        EXISTS (SELECT 1 FROM host_data h WHERE h.time IS NOT DISTINCT FROM d.time
          AND h.host IS NOT DISTINCT FROM d.host AND h.jid IS NOT DISTINCT FROM d.jid
          AND h.event IS NOT DISTINCT FROM d.event AND h.unit IS NOT DISTINCT FROM d.unit
          AND h.value IS NOT DISTINCT FROM d.value) AS resent,
        EXISTS (SELECT 1 FROM host_data h WHERE h.time = d.time AND h.host = d.host
          AND h.jid = d.jid AND h.event = d.event) AS same_key
      FROM d)
SELECT CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, event,
       count(*) AS n_rows, count(*) FILTER (WHERE resent) AS n_resent,
       count(*) FILTER (WHERE NOT resent AND same_key) AS n_conflicting,
       count(*) FILTER (WHERE NOT resent AND NOT same_key) AS n_new
FROM c GROUP BY ALL
"""

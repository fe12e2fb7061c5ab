"""Data-quality reports and validation of incoming telemetry and accounting.

These explain what the restructure silently drops or multiplies: repeated
and conflicting rows, readings without accounting, unknown metric names,
units that disagree with the catalog, readings outside their job's window
or month. Each report is one aggregate plan; where a report needs distinct
rows, the dedup is folded into the grouping (``collect_set`` aggregated on
the map side) instead of a separate shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double, month_of, year_of
from jobloom.operators.joins import group_apart
from jobloom.operators.prepare import chunk_of, dedup_jobs, dedup_telemetry, single_host_jobs
from jobloom.schema import JOB_COLUMNS, RESHAPED_EVENTS, TELEMETRY_COLUMNS
from jobloom.session import stored


def _nan_safe_values(values):
    return F.filter(values, lambda v: v.isNotNull() & ~F.isnan(v))


def conflicting_samples(host: DataFrame) -> DataFrame:
    """Reading keys (time, jid, host, event) that carry two or more distinct rows.

    The readings of a series and day travel together. Only days with more distinct readings than
    times are looked at key by key.
    """
    key = ["time", "jid", "host", "event"]
    days = (host.where(F.col("time").isNotNull() & F.col("host").isNotNull()
                       & F.col("jid").isNotNull() & F.col("event").isNotNull())
            .groupBy("jid", "host", "event", chunk_of("time").alias("day"))
            .agg(F.collect_set(F.struct("time", "unit", canonical_double("value").alias("value"))).alias("readings")))
    times = F.array_distinct(F.transform("readings", lambda r: r["time"]))
    rows = (days.where(F.size("readings") > F.size(times))
            .select("jid", "host", "event", "day", F.explode("readings").alias("r"))
            .groupBy("jid", "host", "event", "day", F.col("r.time").alias("time"))
            .agg(F.collect_list(F.struct("r.unit", "r.value")).alias("rows")))
    values = F.transform("rows", lambda r: r["value"])
    return (rows.where(F.size("rows") >= 2)
            .select(*key, F.size("rows").cast("long").alias("n_rows"),
                    F.size(F.array_distinct(values)).cast("long").alias("n_values"),
                    F.array_min(_nan_safe_values(values)).alias("min_value"),
                    F.array_max(_nan_safe_values(values)).alias("max_value")))


CONFLICTING_SAMPLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_data
           WHERE time IS NOT NULL AND host IS NOT NULL AND jid IS NOT NULL AND event IS NOT NULL)
SELECT time, jid, host, event, count(*) AS n_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_values,
       min(CASE WHEN NOT isnan(value) THEN value END) AS min_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM d GROUP BY time, jid, host, event HAVING count(*) >= 2
"""


def conflicting_job_records(jobs: DataFrame) -> DataFrame:
    """Jobs whose accounting holds two or more distinct records."""
    payload = F.struct(*[canonical_double(c).alias(c) if c == "timelimit" else F.col(c)
                         for c in JOB_COLUMNS if c != "jid"])
    per_job = jobs.where(F.col("jid").isNotNull()).groupBy("jid").agg(
        F.collect_set(payload).alias("recs"))
    exitcodes = F.transform("recs", lambda r: r["exitcode"])
    months = F.transform("recs", lambda r: F.struct(year_of(r["submit_time"]).alias("y"),
                                                    month_of(r["submit_time"]).alias("m")))
    return (per_job.where(F.size("recs") >= 2)
            .select("jid", F.size("recs").cast("long").alias("n_records"),
                    F.size(F.array_distinct(exitcodes)).cast("long").alias("n_exitcodes"),
                    F.size(F.array_distinct(months)).cast("long").alias("n_submit_months")))


CONFLICTING_JOB_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM job_data WHERE jid IS NOT NULL)
SELECT jid, count(*) AS n_records,
       count(DISTINCT exitcode) + max(CASE WHEN exitcode IS NULL THEN 1 ELSE 0 END) AS n_exitcodes,
       count(DISTINCT CASE WHEN submit_time IS NOT NULL
             THEN year(submit_time) * 100 + month(submit_time) END)
         + max(CASE WHEN submit_time IS NULL THEN 1 ELSE 0 END) AS n_submit_months
FROM d GROUP BY jid HAVING count(*) >= 2
"""


def _duplicates_by_month(df: DataFrame, time_col: str, table_name: str) -> DataFrame:
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (counted.groupBy(year_of(time_col).alias("year"), month_of(time_col).alias("month"))
            .agg(F.sum("_n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(table_name).alias("table_name"), "year", "month", "n_rows",
                    "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_extra")))


def duplicate_row_report(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Whole-row duplication per table and month (of time / submit_time)."""
    return (_duplicates_by_month(host, "time", "host_data")
            .unionByName(_duplicates_by_month(jobs, "submit_time", "job_data")))


DUPLICATE_ROW_REPORT_SQL = """
SELECT 'host_data' AS table_name, year(time) AS year, month(time) AS month, sum(n) AS n_rows,
       count(*) AS n_distinct, sum(n) - count(*) AS n_extra
FROM (SELECT *, count(*) AS n FROM host_data GROUP BY ALL) GROUP BY 1, 2, 3
UNION ALL
SELECT 'job_data', year(submit_time), month(submit_time), sum(n), count(*), sum(n) - count(*)
FROM (SELECT *, count(*) AS n FROM job_data GROUP BY ALL) GROUP BY 1, 2, 3
"""


def orphan_samples(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs that report telemetry but have no accounting record in any month.

    Their ids are found and stored first, so that only their own readings are deduplicated.
    """
    known = jobs.where(F.col("jid").isNotNull()).select("jid").distinct()
    orphans = stored(host.where(F.col("jid").isNotNull()).select("jid").distinct().join(known, ["jid"], "left_anti"),
                     "orphans")
    return (dedup_telemetry(host.join(orphans, ["jid"], "left_semi").select(*host.columns)).groupBy("jid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("host").alias("n_hosts"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time")))


ORPHAN_SAMPLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_data WHERE jid IS NOT NULL
           AND jid NOT IN (SELECT jid FROM job_data WHERE jid IS NOT NULL))
SELECT jid, count(*) AS n_rows, count(DISTINCT host) AS n_hosts,
       min(time) AS first_time, max(time) AS last_time
FROM d GROUP BY jid
"""


def unknown_metric_report(host: DataFrame) -> DataFrame:
    """Readings (duplicates counted) whose metric name the wide reshape never uses."""
    unknown = host.where(F.col("event").isNull() | ~F.col("event").isin(RESHAPED_EVENTS))
    return (unknown.groupBy("event")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("host").alias("n_hosts"),
                 F.countDistinct("jid").alias("n_jobs")))


UNKNOWN_METRIC_REPORT_SQL = """
SELECT event, count(*) AS n_rows, count(DISTINCT host) AS n_hosts, count(DISTINCT jid) AS n_jobs
FROM host_data
WHERE event IS NULL OR event NOT IN ('block', 'cpuuser', 'gpu_usage', 'memused',
                                     'memused_minus_diskcache', 'nfs')
GROUP BY event
"""


def _job_windows(jobs: DataFrame) -> DataFrame:
    """Per jid: earliest start, latest end and whether any record lists a host."""
    return group_apart(
        jobs.where(F.col("jid").isNotNull()), ["jid"], F.min("start_time").alias("start"), F.max("end_time").alias("end"),
        F.bool_or(F.exists("host_list", lambda e: e.isNotNull())).alias("has_hosts"))


def samples_outside_job_window(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job: readings before its start, after its end, or on hosts it was not given."""
    readings = dedup_telemetry(host.where(F.col("time").isNotNull() & F.col("jid").isNotNull()))
    matched = readings.join(_job_windows(jobs), ["jid"], "inner")
    allocated = group_apart(jobs.select("jid", F.explode("host_list").alias("host")), ["jid", "host"],
                            F.max(F.lit(True)).alias("listed"))
    matched = matched.join(allocated, ["jid", "host"], "left")
    foreign = F.col("host").isNotNull() & F.col("has_hosts") & F.col("listed").isNull()
    return (matched.groupBy("jid")
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 F.count_if(F.col("time") < F.col("start")).alias("n_before_start"),
                 F.count_if(F.col("time") > F.col("end")).alias("n_after_end"),
                 F.count_if(foreign).alias("n_foreign_host")))


SAMPLES_OUTSIDE_JOB_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT * FROM host_data WHERE time IS NOT NULL AND jid IS NOT NULL),
w AS (SELECT jid, min(start_time) AS s, max(end_time) AS e FROM job_data
      WHERE jid IS NOT NULL GROUP BY jid),
hl AS (SELECT DISTINCT jid, unnest(host_list) AS h FROM job_data WHERE jid IS NOT NULL),
hs AS (SELECT jid, list(h) AS hosts FROM hl WHERE h IS NOT NULL GROUP BY jid)
SELECT d.jid, count(*) AS n_samples,
       count(*) FILTER (WHERE d.time < w.s) AS n_before_start,
       count(*) FILTER (WHERE d.time > w.e) AS n_after_end,
       count(*) FILTER (WHERE d.host IS NOT NULL AND hs.hosts IS NOT NULL
                        AND NOT list_contains(hs.hosts, d.host)) AS n_foreign_host
FROM d JOIN w ON d.jid = w.jid LEFT JOIN hs ON d.jid = hs.jid
GROUP BY d.jid
"""


def cross_month_samples(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per single-host job month: its readings that fall outside the submit month.

    Records without a jid count as one job; no reading belongs to it.
    """
    keys = (single_host_jobs(dedup_jobs(jobs))
            .select("jid", year_of("submit_time").alias("submit_year"),
                    month_of("submit_time").alias("submit_month")).distinct())
    per_month = (dedup_telemetry(host.where(F.col("jid").isNotNull() & F.col("time").isNotNull()))
                 .groupBy("jid", year_of("time").alias("y"), month_of("time").alias("m"))
                 .agg(F.count(F.lit(1)).alias("n")))
    per_job = per_month.groupBy("jid").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct(F.col("y") * 100 + F.col("m"), "n")))
        .alias("by_month"))
    joined = keys.join(per_job, ["jid"], "left")
    in_own = F.coalesce(F.element_at("by_month", F.col("submit_year") * 100 + F.col("submit_month")),
                        F.lit(0))
    n_samples = F.coalesce(F.col("total"), F.lit(0)).cast("long")
    return joined.select(
        "jid", "submit_year", "submit_month", n_samples.alias("n_samples"),
        (n_samples - F.when(F.col("submit_year").isNotNull(), in_own).otherwise(0))
        .cast("long").alias("n_other_months"),
        F.when(n_samples > 0, (n_samples - F.when(F.col("submit_year").isNotNull(), in_own)
                               .otherwise(0)) / n_samples).alias("share"))


CROSS_MONTH_SAMPLES_SQL = """
WITH k AS (SELECT DISTINCT jid, year(submit_time) AS submit_year, month(submit_time) AS submit_month
           FROM (SELECT DISTINCT * FROM job_data) WHERE len(host_list) = 1),
d AS (SELECT DISTINCT * FROM host_data WHERE jid IS NOT NULL AND time IS NOT NULL)
SELECT k.jid, k.submit_year, k.submit_month, count(d.jid) AS n_samples,
       count(d.jid) FILTER (WHERE k.submit_year IS NULL OR year(d.time) <> k.submit_year
                            OR month(d.time) <> k.submit_month) AS n_other_months,
       CASE WHEN count(d.jid) > 0 THEN
         (count(d.jid) FILTER (WHERE k.submit_year IS NULL OR year(d.time) <> k.submit_year
                               OR month(d.time) <> k.submit_month)) / count(d.jid) END AS share
FROM k LEFT JOIN d ON k.jid = d.jid
GROUP BY k.jid, k.submit_year, k.submit_month
"""


def null_value_report(host: DataFrame) -> DataFrame:
    """Missing (NULL), NaN and negative readings per month and metric."""
    return (dedup_telemetry(host)
            .groupBy(year_of("time").alias("year"), month_of("time").alias("month"), "event")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("value").isNull()).alias("n_null"),
                 F.count_if(F.isnan("value")).alias("n_nan"),
                 F.count_if(F.col("value") < 0).alias("n_negative")))


NULL_VALUE_REPORT_SQL = """
SELECT year(time) AS year, month(time) AS month, event, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value < 0 AND NOT isnan(value)) AS n_negative
FROM (SELECT DISTINCT * FROM host_data) GROUP BY ALL
"""


def unit_consistency(host: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reported (event, unit) pairs against the catalog's expected unit."""
    pairs = host.groupBy("event", "unit").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = catalog.select("event", F.col("unit").alias("expected_unit"))
    joined = pairs.join(expected, ["event"], "left")
    return joined.select("event", "unit", "n_rows", "expected_unit",
                         F.when(F.col("unit").isNotNull() & F.col("expected_unit").isNotNull(),
                                F.col("unit") == F.col("expected_unit")).alias("matches"))


UNIT_CONSISTENCY_SQL = """
SELECT p.event, p.unit, p.n_rows, c.unit AS expected_unit,
       CASE WHEN p.unit IS NOT NULL AND c.unit IS NOT NULL THEN p.unit = c.unit END AS matches
FROM (SELECT event, unit, count(*) AS n_rows FROM host_data GROUP BY event, unit) p
LEFT JOIN metric_catalog c ON p.event = c.event
"""


def validate_telemetry(host: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every reading with a ``reason`` it can never be used, or NULL when accepted."""
    known = catalog.select("event", F.lit(True).alias("_known")).distinct()
    tagged = host.join(known, ["event"], "left")
    reason = (F.when(F.col("time").isNull() | F.col("host").isNull() | F.col("jid").isNull(),
                     F.lit("null_key"))
              .when(F.col("_known").isNull(), F.lit("unknown_event")))
    return tagged.select(*TELEMETRY_COLUMNS, reason.alias("reason"))


VALIDATE_TELEMETRY_SQL = """
SELECT h.*, CASE WHEN h.time IS NULL OR h.host IS NULL OR h.jid IS NULL THEN 'null_key'
                 WHEN h.event IS NULL OR h.event NOT IN (SELECT event FROM metric_catalog)
                   THEN 'unknown_event' END AS reason
FROM host_data h
"""


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Every job record with a ``reason`` it can never be placed, or NULL when accepted."""
    reason = (F.when(F.col("jid").isNull(), F.lit("null_jid"))
              .when(F.col("submit_time").isNull(), F.lit("null_submit_time")))
    return jobs.select(*JOB_COLUMNS, reason.alias("reason"))


VALIDATE_JOBS_SQL = """
SELECT *, CASE WHEN jid IS NULL THEN 'null_jid'
               WHEN submit_time IS NULL THEN 'null_submit_time' END AS reason
FROM job_data
"""


def write_validated(checked: DataFrame, out_dir: str) -> None:
    """Write accepted rows and quarantined rows as two tables in one pass.

    ``<out_dir>/status=accepted`` holds the clean rows, ``status=quarantined``
    the rows with a reason; the input is scanned once. Earlier rows of both are
    replaced.
    """
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    (checked.withColumn("status", status).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("status").parquet(out_dir))

"""Preparation steps of the restructure: month scoping, dedup, single-host jobs.

These are the filters and set operations that run before any reading is
annotated with a job. They are plain DataFrame transformations; month
selection is written as a timestamp range so Parquet scans receive it as a
pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double, host_list_length, in_month, micros_of, month_of, year_of


def _of_month(rows: DataFrame, time_col: str, year: int, month: int) -> DataFrame:
    """The month's rows. Of a table in month folders, only that month's are read.

    Its folder columns ``year`` and ``month`` are dropped.
    """
    chosen = rows.where(in_month(time_col, year, month))
    if {"year", "month"} <= set(rows.columns):
        chosen = chosen.where((F.col("year") == year) & (F.col("month") == month)).drop(
            "year", "month")
    return chosen


def filter_telemetry_month(host: DataFrame, year: int, month: int) -> DataFrame:
    """Readings whose ``time`` falls in the calendar month; NULL times drop out."""
    return _of_month(host, "time", year, month)


def filter_jobs_month(jobs: DataFrame, year: int, month: int) -> DataFrame:
    """Job records *submitted* in the month, whenever they ran."""
    return _of_month(jobs, "submit_time", year, month)


def dedup_telemetry(host: DataFrame) -> DataFrame:
    """Whole-row distinct readings; NULLs equal NULLs and NaN equals NaN.

    Readings are compared by series first. Spark sorts them in that order where memory is short, and
    neighbours that are alike take little room on disk.
    """
    series = [c for c in ("jid", "host", "event") if c in host.columns]
    return host.select(*series, *[c for c in host.columns if c not in series]).distinct().select(*host.columns)


def chunk_of(c: str, hours: int = 24) -> Column:
    """Number of the time chunk (a day, unless given) that a timestamp falls into."""
    return F.floor(micros_of(c) / F.lit(hours * 3_600_000_000)).cast("long")


def distinct_by_chunk(host: DataFrame, keys: list[str], columns: list[str], hours: int = 24) -> DataFrame:
    """Distinct ``columns`` of the readings of each ``keys`` and time chunk ``_c``, in one shuffle.

    All rows of a chunk end in one task, so what follows by ``keys`` and ``_c`` needs no other
    shuffle. Copies collapse before it, and the keys travel once for each chunk.
    """
    rows = host.withColumn("_c", chunk_of("time", hours))
    if "value" in columns:
        rows = rows.withColumn("value", canonical_double("value"))
    sets = rows.groupBy(*keys, "_c").agg(F.collect_set(F.struct(*columns)).alias("_rows"))
    return sets.select(*keys, "_c", F.explode("_rows").alias("_row")).select(*keys, "_c", "_row.*")


def events_by_sample(host: DataFrame, events: list[str]) -> DataFrame:
    """Which of ``events`` each job and host reported at each time: bit n of ``events`` for the nth.

    One small row for each sample is shuffled, however many readings it has.
    """
    bit = F.coalesce(*[F.when(F.col("event") == e, F.lit(1 << n)) for n, e in enumerate(events)])
    rows = host.where(F.col("time").isNotNull() & F.col("jid").isNotNull() & F.col("host").isNotNull()
                      & F.col("event").isin(events))
    return rows.groupBy("jid", "host", "time").agg(F.bit_or(bit).alias("events"))


def dedup_jobs(jobs: DataFrame) -> DataFrame:
    """Whole-row distinct job records; host lists compare element by element.

    Conflicting records of one job (another exit code, another end time)
    are different rows and both stay.
    """
    return jobs.distinct()


def single_host_jobs(jobs: DataFrame) -> DataFrame:
    """Records whose host list has exactly one element (``[NULL]`` included).

    NULL lists, empty lists and lists of two or more elements, even two
    equal ones, are dropped; ``nhosts`` is not consulted.
    """
    return jobs.where(host_list_length("host_list") == 1)


def with_year_month(df: DataFrame, time_col: str, year_col: str = "year",
                    month_col: str = "month") -> DataFrame:
    return df.withColumn(year_col, year_of(time_col)).withColumn(month_col, month_of(time_col))


def month_input_counts(host: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per month: distinct readings and distinct job records a month run starts from.

    ``runnable`` tells whether both are non-empty; a month run with either
    side empty writes nothing.
    """
    t = (dedup_telemetry(host.where(F.col("time").isNotNull()))
         .groupBy(year_of("time").alias("year"), month_of("time").alias("month"))
         .agg(F.count(F.lit(1)).alias("telemetry_rows")))
    j = (dedup_jobs(jobs.where(F.col("submit_time").isNotNull()))
         .groupBy(year_of("submit_time").alias("year"), month_of("submit_time").alias("month"))
         .agg(F.count(F.lit(1)).alias("job_rows")))
    out = (t.join(j, ["year", "month"], "full")
           .select("year", "month",
                   F.coalesce("telemetry_rows", F.lit(0)).alias("telemetry_rows"),
                   F.coalesce("job_rows", F.lit(0)).alias("job_rows")))
    return out.withColumn("runnable", (F.col("telemetry_rows") > 0) & (F.col("job_rows") > 0))


def discover_months(host: DataFrame) -> DataFrame:
    """Distinct (year, month) of telemetry time in calendar order, NULL month last.

    The month list is tiny (one row per calendar month), so numbering it
    with an unpartitioned window is a single small task.
    """
    months = host.select(year_of("time").alias("year"), month_of("time").alias("month")).distinct()
    order = Window.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    return months.select(F.row_number().over(order).cast("int").alias("position"), "year", "month")


def host_list_shape_report(jobs: DataFrame) -> DataFrame:
    """Per submit month, why distinct job records pass or fail the single-host rule."""
    n = F.array_size("host_list")
    distinct_n = F.array_size(F.array_distinct("host_list"))
    has_null = F.exists("host_list", lambda e: e.isNull())
    d = dedup_jobs(jobs.where(F.col("submit_time").isNotNull()))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return (d.groupBy(year_of("submit_time").alias("year"), month_of("submit_time").alias("month"))
            .agg(count_if(n == 1).alias("n_single"),
                 count_if((n >= 2) & (distinct_n == n)).alias("n_multi"),
                 count_if((n >= 2) & (distinct_n < n)).alias("n_repeated"),
                 count_if(n == 0).alias("n_empty"),
                 count_if(F.col("host_list").isNull()).alias("n_null"),
                 count_if(has_null).alias("n_null_element"),
                 count_if(F.col("nhosts").isNotNull() & n.isNotNull()
                          & (F.col("nhosts") != n)).alias("n_nhosts_mismatch")))


# Reference SQL (DuckDB) for the preparation steps.
DEDUP_TELEMETRY_SQL = "SELECT DISTINCT * FROM host_data"

DEDUP_JOBS_SQL = "SELECT DISTINCT * FROM job_data"

SINGLE_HOST_JOBS_SQL = "SELECT DISTINCT * FROM job_data WHERE len(host_list) = 1"

MONTH_INPUT_COUNTS_SQL = """
WITH t AS (SELECT year(time) AS y, month(time) AS m, count(*) AS n
           FROM (SELECT DISTINCT * FROM host_data) WHERE time IS NOT NULL GROUP BY 1, 2),
j AS (SELECT year(submit_time) AS y, month(submit_time) AS m, count(*) AS n
      FROM (SELECT DISTINCT * FROM job_data) WHERE submit_time IS NOT NULL GROUP BY 1, 2)
SELECT CAST(coalesce(t.y, j.y) AS INTEGER) AS year, CAST(coalesce(t.m, j.m) AS INTEGER) AS month,
       coalesce(t.n, 0) AS telemetry_rows, coalesce(j.n, 0) AS job_rows,
       coalesce(t.n, 0) > 0 AND coalesce(j.n, 0) > 0 AS runnable
FROM t FULL JOIN j ON t.y = j.y AND t.m = j.m
"""

DISCOVER_MONTHS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY y NULLS LAST, m NULLS LAST) AS INTEGER) AS position,
       CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month
FROM (SELECT DISTINCT year(time) AS y, month(time) AS m FROM host_data)
"""

HOST_LIST_SHAPE_REPORT_SQL = """
SELECT CAST(year(submit_time) AS INTEGER) AS year, CAST(month(submit_time) AS INTEGER) AS month,
  count(*) FILTER (WHERE len(host_list) = 1) AS n_single,
  count(*) FILTER (WHERE len(host_list) >= 2
                   AND len(list_distinct(host_list))
                       + CASE WHEN len(host_list) > list_count(host_list) THEN 1 ELSE 0 END
                       = len(host_list)) AS n_multi,
  count(*) FILTER (WHERE len(host_list) >= 2
                   AND len(list_distinct(host_list))
                       + CASE WHEN len(host_list) > list_count(host_list) THEN 1 ELSE 0 END
                       < len(host_list)) AS n_repeated,
  count(*) FILTER (WHERE len(host_list) = 0) AS n_empty,
  count(*) FILTER (WHERE host_list IS NULL) AS n_null,
  count(*) FILTER (WHERE len(host_list) > list_count(host_list)) AS n_null_element,
  count(*) FILTER (WHERE nhosts IS NOT NULL AND host_list IS NOT NULL
                   AND nhosts <> len(host_list)) AS n_nhosts_mismatch
FROM (SELECT DISTINCT * FROM job_data) WHERE submit_time IS NOT NULL GROUP BY ALL
"""

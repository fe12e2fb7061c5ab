"""Structured Streaming versions of the telemetry and accounting jobs.

Every job reads files as they land (declared schema, any batch size and
order), keeps its progress in a checkpoint folder and writes through a sink
that makes replays harmless:

* ``start_dedup`` — each batch's distinct rows that no earlier batch held, in
  a folder named by batch id (late rows of any age are still recognised);
* ``start_metric_windows`` — each batch's counts, sums and maxima of
  five-minute windows per host and metric, in a folder named by batch id;
  :func:`current_windows` adds them up;
* ``start_job_state`` — a log of accounting exports, one folder per batch id;
  the current table holds each job's records from its latest export;
* ``high_cpu_alert_stream`` and ``restructure_stream`` — ``foreachBatch``
  jobs that append the batch to a stored table (one folder per batch id,
  overwritten on replay) and recompute only what the batch touched: the
  affected days of each series, or the affected calendar months.

What the jobs remember lies in these folders as Parquet files, so no executor
has to hold it in memory, and a replayed batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.functions.columns import canonical_double, month_of, valid_value, year_of
from jobloom.operators.delta import new_delivery_rows
from jobloom.plans.restructure import month_filter, restructure_all_months
from jobloom.schema import HOST_DATA_SCHEMA, JOB_COLUMNS, JOB_DATA_SCHEMA, TELEMETRY_COLUMNS

# Months of which a task writes files at the same time; it sorts the rows of further ones.
OPEN_MONTHS = 60
_DEDUP_SCHEMA = T.StructType([*HOST_DATA_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


def read_stream(spark: SparkSession, pattern: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files matching ``pattern`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- deduplication ----------------------------------------------------------------

def start_dedup(telemetry: DataFrame, out_dir: str, checkpoint: str):
    """Write each distinct reading exactly once, however late it arrives.

    Values are canonicalised first so that every NaN is the same value. The
    copies within a batch collapse before any shuffle.
    """
    spark = telemetry.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("value", canonical_double("value"))
        if batch_id > 0:
            earlier = spark.read.schema(_DEDUP_SCHEMA).parquet(out_dir).where(F.col("batch_id") < batch_id)
            rows = new_delivery_rows(earlier, rows)
        rows.distinct().write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (telemetry.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# --- five-minute windows --------------------------------------------------------------

_WINDOW = ["window_start", "host", "event"]


def start_metric_windows(telemetry: DataFrame, store_dir: str, checkpoint: str):
    """Keep five-minute aggregates per (window start, host, event); duplicates are counted."""
    v = valid_value("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("time").isNotNull() & F.col("host").isNotNull())
         .withColumn("window_start", F.window("time", "5 minutes").start.cast("timestamp_ntz"))
         .groupBy(*_WINDOW).agg(F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("n_values"),
                                F.sum(v).alias("total"), F.max(v).alias("max_value"))
         .write.mode("overwrite").parquet(f"{store_dir}/batch_id={batch_id}"))

    return (telemetry.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_windows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every window over all batches so far, late readings included."""
    return (spark.read.parquet(store_dir).groupBy(*_WINDOW)
            .agg(F.sum("n_rows").alias("n_rows"),
                 F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"),
                 F.max("max_value").alias("max_value")))


# --- job records: latest export wins --------------------------------------------------

_JOB_LOG_SCHEMA = T.StructType([*JOB_DATA_SCHEMA.fields, T.StructField("seq", T.LongType())])


def start_job_state(records: DataFrame, log_dir: str, checkpoint: str):
    """Log a stream of accounting exports, each record tagged with its export's ``seq``.

    Each batch keeps its distinct records in a folder named by batch id, so a
    replayed batch overwrites itself. :func:`current_job_table` reads the
    current records from the log.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_job_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """Job table after the stream: the distinct records of each job's latest export.

    Exports may arrive in any order. Records without a job id are all kept.
    """
    log = spark.read.schema(_JOB_LOG_SCHEMA).parquet(log_dir)
    latest = log.where(F.col("jid").isNotNull()).groupBy("jid").agg(F.max("seq").alias("seq"))
    return (log.join(latest, ["jid", "seq"], "left_semi")
            .unionByName(log.where(F.col("jid").isNull())).select(*JOB_COLUMNS).distinct())


# --- high CPU alerts --------------------------------------------------------------------

_LEVELS = "jid string, host string, time timestamp_ntz, level double, day int, batch_id long, month int"
_SERIES_DAY = ["jid", "host", "day"]


def high_level_pieces(levels: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Runs of consecutive times with ``level >= threshold``, cut at midnight.

    ``levels`` holds one row per (jid, host, day, time). ``opens`` and ``closes`` tell
    whether a piece holds its day's first and last time, where it may go on in another day.
    """
    by_day = Window.partitionBy(*_SERIES_DAY)
    rows = (levels.withColumn("_pos", F.row_number().over(by_day.orderBy("time")))
            .withColumn("_size", F.count(F.lit(1)).over(by_day))
            .where(F.col("level") >= threshold)
            .withColumn("_run", F.col("_pos") - F.row_number().over(by_day.orderBy("time"))))
    return (rows.groupBy(*_SERIES_DAY, "_run")
            .agg(F.min("time").alias("run_start"), F.max("time").alias("run_end"),
                 F.count(F.lit(1)).alias("n_samples"), (F.min("_pos") == 1).alias("opens"),
                 (F.max("_pos") == F.max("_size")).alias("closes")).drop("_run"))


def start_high_cpu_alerts(telemetry: DataFrame, store_dir: str, checkpoint: str,
                          threshold: float = 95.0):
    """Keep runs of high CPU use current per (jid, host) as readings arrive in any order.

    Each batch's cpuuser readings are stored by month under its batch id. Then the pieces of
    runs are found anew for every series and day that the batch touched, which reads the
    stored readings of those months only. :func:`current_alerts` joins the pieces.
    """
    spark = telemetry.sparkSession
    cpu = telemetry.where(F.col("time").isNotNull() & F.col("jid").isNotNull()
                          & F.col("host").isNotNull() & (F.col("event") == "cpuuser"))

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("jid", "host", "time").agg(F.max(valid_value("value")).alias("level"))
         .withColumn("day", F.unix_date(F.to_date("time")))
         .withColumn("month", year_of("time") * 12 + month_of("time")).hint("rebalance", "month")
         .write.mode("overwrite").partitionBy("month").parquet(f"{store_dir}/levels/batch_id={batch_id}"))
        stored = (spark.read.schema(_LEVELS).parquet(f"{store_dir}/levels")
                  .where(F.col("batch_id") <= batch_id))
        arrived = stored.where(F.col("batch_id") == batch_id)
        touched = f"{store_dir}/touched/batch_id={batch_id}"
        arrived.select(*_SERIES_DAY).distinct().write.mode("overwrite").parquet(touched)
        months = [r["month"] for r in arrived.select("month").distinct().collect()]
        levels = (stored.where(F.col("month").isin(months))
                  .join(spark.read.parquet(touched), _SERIES_DAY, "left_semi")
                  .groupBy(*_SERIES_DAY, "time").agg(F.max("level").alias("level")))
        (high_level_pieces(levels, threshold).write.mode("overwrite")
         .parquet(f"{store_dir}/pieces/batch_id={batch_id}"))

    return (cpu.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, store_dir: str, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` samples, from each series' and day's latest pieces.

    Only pieces at the edge of a day can go on in the series' next day with readings.
    """
    series = Window.partitionBy("jid", "host")
    days = (spark.read.parquet(f"{store_dir}/touched").groupBy(*_SERIES_DAY)
            .agg(F.max("batch_id").alias("batch_id"))
            .withColumn("_nth", F.row_number().over(series.orderBy("day"))))
    pieces = spark.read.parquet(f"{store_dir}/pieces").join(days, [*_SERIES_DAY, "batch_id"])
    at_edge = F.col("opens") | F.col("closes")
    in_order = series.orderBy("run_start")
    goes_on = (F.col("opens") & F.lag("closes").over(in_order)
               & (F.lag("_nth").over(in_order) == F.col("_nth") - 1))
    joined = (pieces.where(at_edge)
              .withColumn("_new", F.when(goes_on, 0).otherwise(1))
              .withColumn("_run", F.sum("_new").over(in_order))
              .groupBy("jid", "host", "_run")
              .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                   F.sum("n_samples").alias("n_samples")))
    columns = ["jid", "host", "run_start", "run_end", "n_samples"]
    return (pieces.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
            .where(F.col("n_samples") >= min_len))


# --- streaming restructure ---------------------------------------------------------------

def start_restructure(telemetry: DataFrame, jobs: DataFrame, store_dir: str, checkpoint: str):
    """Keep the monthly wide table current as telemetry arrives.

    Each batch is stored partitioned by month under its batch id; then the
    months the batch touched are recomputed from every stored reading of
    those months against the (static) accounting table and their partitions
    of the wide table are replaced.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only this stream's session: tasks keep a file open for each month instead of sorting their rows.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_MONTHS)
        rows = batch.where(F.col("time").isNotNull()).select(
            *TELEMETRY_COLUMNS, year_of("time").alias("year"), month_of("time").alias("month"))
        rows.write.mode("overwrite").partitionBy("year", "month").parquet(
            f"{store_dir}/telemetry/batch_id={batch_id}")
        months = [(r["year"], r["month"]) for r in
                  rows.select("year", "month").distinct().collect()]
        if not months:
            return
        stored = (batch.sparkSession.read.parquet(f"{store_dir}/telemetry")
                  .where(F.col("batch_id") <= batch_id)
                  .where((F.col("year") * 100 + F.col("month"))
                         .isin([y * 100 + m for y, m in months]))
                  .select(*TELEMETRY_COLUMNS))
        wide = restructure_all_months(stored, jobs.where(month_filter("submit_time", months)))
        (wide.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(f"{store_dir}/wide"))

    return (telemetry.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# Reference SQL (DuckDB) for the final state of each stream, over both deliveries.
_ALL_TELEMETRY = "(SELECT * FROM host_data UNION ALL SELECT * FROM host_data_delta)"

STREAM_DEDUP_TELEMETRY_SQL = f"SELECT DISTINCT * FROM {_ALL_TELEMETRY}"

STREAM_METRIC_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, host, event, count(*) AS n_rows,
       avg(CASE WHEN NOT isnan(value) THEN value END) AS mean_value,
       max(CASE WHEN NOT isnan(value) THEN value END) AS max_value
FROM {_ALL_TELEMETRY} WHERE time IS NOT NULL AND host IS NOT NULL GROUP BY ALL
"""

STREAM_JOB_STATE_UPSERT_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM job_data
  WHERE jid IS NULL OR jid NOT IN (SELECT jid FROM job_data_delta WHERE jid IS NOT NULL)
  UNION ALL SELECT * FROM job_data_delta)
"""

STREAM_HIGH_CPU_ALERTS_SQL = f"""
WITH l AS (SELECT jid, host, time, max(CASE WHEN NOT isnan(value) THEN value END) AS level
           FROM {_ALL_TELEMETRY}
           WHERE time IS NOT NULL AND jid IS NOT NULL AND host IS NOT NULL AND event = 'cpuuser'
           GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY jid, host ORDER BY time) AS pos,
             coalesce(level >= 95, false) AS high FROM l),
h AS (SELECT *, pos - row_number() OVER (PARTITION BY jid, host ORDER BY time) AS g
      FROM p WHERE high)
SELECT jid, host, min(time) AS run_start, max(time) AS run_end, count(*) AS n_samples
FROM h GROUP BY jid, host, g HAVING count(*) >= 3
"""


def stream_restructure_sql(all_months_sql: str) -> str:
    """The all-months reference SQL with both telemetry deliveries as its input."""
    return all_months_sql.replace("FROM host_data WHERE", f"FROM {_ALL_TELEMETRY} WHERE")

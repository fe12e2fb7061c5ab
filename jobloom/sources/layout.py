"""Month-partitioned layout of raw telemetry.

Monthly jobs filter on a timestamp range, which Parquet row-group
statistics cannot always prune; directory partitions by ``year`` and
``month`` can. Rows with a NULL time keep NULL partition values and land
in Spark's default partition, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.functions.columns import month_of, year_of
from jobloom.schema import HOST_DATA_SCHEMA, TELEMETRY_COLUMNS


def with_month_columns(host: DataFrame) -> DataFrame:
    """Every telemetry row unchanged, plus integer ``year`` and ``month`` of its time."""
    return host.select(*TELEMETRY_COLUMNS, year_of("time").alias("year"),
                       month_of("time").alias("month"))


def layout_telemetry_by_month(host: DataFrame, out_dir: str) -> None:
    """Write telemetry partitioned by year and month, replacing the months written.

    Rows are clustered by month before the write, so that months get few
    files; adaptive execution splits a large month over many tasks by size.
    """
    rows = with_month_columns(host)
    (rows.hint("rebalance", "year", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(out_dir))


def read_month_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned telemetry layout; ``year``/``month`` filters prune folders."""
    schema = T.StructType(HOST_DATA_SCHEMA.fields + [T.StructField("year", T.IntegerType()),
                                                     T.StructField("month", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


# Reference SQL (DuckDB): every telemetry row with its month columns.
LAYOUT_TELEMETRY_BY_MONTH_SQL = """
SELECT *, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month
FROM host_data
"""


def write_split_by_metric(enriched: DataFrame, out_dir: str) -> None:
    """Store annotated readings as one output per metric name, replacing earlier ones.

    The folder ``metric=<name>`` has the exact name, escaped by Spark. A NULL
    name goes to the default partition. An empty name, which Spark would put
    there too, and names that start with a quote are written in quotes. Large
    metrics are split over many tasks by size.
    """
    quoted = (F.col("event") == "") | F.col("event").startswith('"')
    rows = enriched.withColumn("metric", F.when(quoted, F.concat(F.lit('"'), "event", F.lit('"')))
                               .otherwise(F.col("event")))
    (rows.hint("rebalance", "metric").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("metric").parquet(out_dir))


def read_split_by_metric(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_split_by_metric` stored, ``metric`` being the exact name.

    ``schema`` is that of the readings. Declaring the name a string keeps
    names such as ``007`` from turning into numbers.
    """
    stored = spark.read.schema(T.StructType([
        *schema.fields, T.StructField("metric", T.StringType())])).parquet(path)
    name = F.col("metric")
    return stored.withColumn("metric", F.when(
        name.startswith('"'), F.expr("substring(metric, 2, length(metric) - 2)")).otherwise(name))

"""Readers for the telemetry, accounting and catalog tables.

Each table is stored as Parquet named ``<table>.parquet`` inside a data
folder, or as a folder of Parquet files. Reads always use the declared
schema, so a file that drifts in type fails loudly instead of silently
changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_host_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_data")


def read_job_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_data")


def read_host_data_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_data_delta")


def read_job_data_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_data_delta")


def read_metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_catalog")


def read_host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_inventory")

"""Parallel copy of the telemetry and accounting tables from a relational database.

A table is read in slices of a time column. Every slice is a condition that the
database evaluates for one task; together they cover each row exactly once, rows without a
time included. Credentials come from the caller and are never stored.

The copy becomes a new version of a lake table (see :mod:`jobloom.sources.lake`), so
readers switch to it at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA
from jobloom.sources import lake

# The time column that each table is sliced by.
SLICED_BY = {"host_data": (HOST_DATA_SCHEMA, "time"), "job_data": (JOB_DATA_SCHEMA, "submit_time")}

# Reads the rows of a table that meet any of some conditions, each in a task of its own.
ReadSlices = Callable[[str, list[str]], DataFrame]


def time_slices(column: str, first: dt.datetime | None, last: dt.datetime | None, n: int) -> list[str]:
    """At most ``n`` SQL conditions, of which every row of a table meets exactly one.

    They cut the time from ``first`` to ``last`` in equal parts. The outer ones are open, so rows
    that arrive after the bounds were read are copied too.
    """
    if first is None or last is None or n < 2 or first == last:
        return ["1 = 1"]
    cuts = sorted({first + (last - first) * i / n for i in range(1, n)})
    limits = [f"TIMESTAMP '{cut:%Y-%m-%d %H:%M:%S.%f}'" for cut in cuts]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(limits, limits[1:])]
    return [f"{column} < {limits[0]} OR {column} IS NULL", *inner, f"{column} >= {limits[-1]}"]


def copy_tables(spark: SparkSession, read_slices: ReadSlices, lake_dir: str,
                num_slices: int = 64) -> dict[str, int]:
    """Copy both tables into versioned lake tables; returns the versions.

    Every source row is copied once, copies and NULLs included, and cast to the declared types.
    """
    versions = {}
    for table, (schema, column) in SLICED_BY.items():
        first, last = read_slices(table, ["1 = 1"]).agg(F.min(column), F.max(column)).first()
        rows = read_slices(table, time_slices(column, first, last, num_slices))
        versions[table] = lake.publish_version(spark, f"{lake_dir}/{table}", _typed(rows, schema))
    return versions


def _typed(rows: DataFrame, schema: StructType) -> DataFrame:
    names = {c.lower(): c for c in rows.columns}
    return rows.select([F.col(names[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_from_database(spark: SparkSession, url: str, lake_dir: str, *, user: str | None = None,
                         password: str | None = None, driver: str | None = None,
                         num_slices: int = 64, fetch_size: int = 10_000) -> dict[str, int]:
    """Copy ``host_data`` and ``job_data`` from the database at a JDBC ``url``."""
    given = {"user": user, "password": password, "driver": driver, "fetchsize": str(fetch_size),
             "preferTimestampNTZ": "true"}
    options = {key: value for key, value in given.items() if value is not None}

    def read_slices(table: str, conditions: list[str]) -> DataFrame:
        return spark.read.jdbc(url, table, predicates=conditions, properties=options)

    return copy_tables(spark, read_slices, lake_dir, num_slices)

"""Restoring tables from a relational database's text dumps, without the database.

A dump has one line for each row, as ``COPY ... TO`` and directory-format backups write it:
fields in column order with tabs between them, ``\\N`` for NULL, and backslash escapes for
tabs, line ends and backslashes. As no row spans two lines, Spark reads one file in
many slices at once and every row ends up in exactly one of them. Splitting,
unescaping and converting are built-in functions, so nothing leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.schema import HOST_DATA_SCHEMA, JOB_DATA_SCHEMA
from jobloom.sources import lake

# What stands for a character after a backslash; any other character stands for itself.
ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "b": "\b", "f": "\f", "v": "\v"}
# An element of an array literal: quoted with escapes, or plain.
ELEMENT = r'(?s)"[^"\\]*(?:\\.[^"\\]*)*"|[^,{}"]+'


def unescape(field: Column) -> Column:
    """The text that a dumped field stands for."""
    # Escaped backslashes go first: what lies between them holds single escapes only.
    def single(part: Column) -> Column:
        named = reduce(lambda text, e: F.replace(text, F.lit(f"\\{e[0]}"), F.lit(e[1])), ESCAPES.items(), part)
        return F.replace(named, F.lit("\\"), F.lit(""))

    parts = F.split(field, r"\\\\", -1)
    return F.when(field.contains("\\"), F.array_join(F.transform(parts, single), "\\")).otherwise(field)


def parse_array(literal: Column, element: T.DataType) -> Column:
    """The array that a literal such as ``{a,NULL,"b c"}`` stands for (one dimension)."""
    def value(e: Column) -> Column:
        inner = F.regexp_replace(F.substring(e, F.lit(2), F.length(e) - 2), r"(?s)\\(.)", "$1")
        text = F.when(e.startswith('"'), inner).when(F.upper(e) != "NULL", e)
        return text.cast(element)

    return F.transform(F.regexp_extract_all(literal, F.lit(ELEMENT), 0), value)


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of one table's dump, a file or a folder of files, as ``schema`` says.

    Columns must be in the dump's order. ``spark.sql.files.maxPartitionBytes`` sets how much of a
    file one task reads. The end mark ``\\.`` and empty lines
    after it are no rows. A line with another number of fields, or a value that its column can't
    hold, stops the job with an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    end = F.col("value") == "\\."
    if len(schema) > 1:
        end = end | (F.col("value") == "")
    fields = F.split("value", "\t", -1)
    wrong = F.raise_error(F.concat(F.lit(f"a row must have {len(schema)} fields: "), "value"))
    rows = lines.where(~end).select(F.when(F.size(fields) == len(schema), fields).otherwise(
        wrong.cast("array<string>")).alias("fields"))

    def value(i: int, kind: T.DataType) -> Column:
        field = F.col("fields")[i]
        text = unescape(field)
        parsed = parse_array(text, kind.elementType) if isinstance(kind, T.ArrayType) else text.cast(kind)
        return F.when(field != "\\N", parsed)

    return rows.select([value(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def restore_dumps(spark: SparkSession, dump_dir: str, lake_dir: str) -> dict[str, int]:
    """Load the dumps ``host_data`` and ``job_data`` into versioned tables; returns the versions.

    See :mod:`jobloom.sources.lake` for reading them.
    """
    return {name: lake.publish_version(spark, f"{lake_dir}/{name}", read_dump(spark, f"{dump_dir}/{name}", schema))
            for name, schema in (("host_data", HOST_DATA_SCHEMA), ("job_data", JOB_DATA_SCHEMA))}

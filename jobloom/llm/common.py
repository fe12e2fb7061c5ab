"""Column expressions and the running total that several operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.session import stored

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str | Column) -> Column:
    """Words in a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(*columns: str | Column) -> Column:
    """A 96-bit key of a row's values; rows that agree in all of them share it.

    Joining on this key takes a decision back to the rows it was made for,
    also where ids are NULL or repeated.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in columns]
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    values += [c.isNull() for c in values]
    return F.struct(F.xxhash64(*values).alias("a"), F.hash(*values, F.lit(1)).alias("b"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def whole_components(vector: str, scale: int, largest: int) -> Column:
    """A vector's components as integers ``floor(scale * x)``.

    NULL for a NULL vector, and if a component is NULL, not finite or, once scaled, as large as
    ``largest``.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    fits = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    return F.when(fits, F.transform(scaled, lambda x: F.floor(x)))


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                  value: Column, name: str = "before") -> DataFrame:
    """Add the total of ``value`` over the rows of the same group that sort earlier.

    The rows are dealt out by range and stored with the number of their range.
    Each range adds up its own rows; what earlier ranges hold comes from a
    table with one row per group and range. So one group may fill many tasks.
    """
    keys = [*group, "_range"]
    dealt = stored(rows.repartitionByRange(*[F.col(c) for c in group], *order)
                   .withColumn("_range", F.spark_partition_id()).withColumn("_value", value),
                   "ranges")
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (dealt.groupBy(*keys).agg(F.sum("_value").alias("_total"))
              .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
              .select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(keys)], "_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(keys)]
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(ranges, same, "inner")
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .select(*rows.columns, name))

"""Joining per-group results to the rows of their groups, hot groups included.

The planner broadcasts a side by its size in bytes. Where it is too large for that, adaptive
execution splits the partitions of a hot key, but only if both sides are shuffled for the
join itself. A side that was aggregated by the join keys isn't shuffled again, so such
sides are built with :func:`group_apart`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.columns import canonical_double, micros_of

# Up to so many rows, hashes of their keys are sent to every task: well under 1 GB in memory.
BROADCAST_HASHES = 4_000_000
# Tables of up to so many rows are left to the planner, which may broadcast them.
BROADCAST_ROWS = 100_000


def group_apart(rows: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """``rows`` aggregated by ``keys``, so that a join on the keys can split a hot one.

    The rows are grouped by one struct of all keys. A join on the keys then has to shuffle the
    (small) result for itself, which lets adaptive execution split the other side.
    """
    grouped = rows.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *[c for c in grouped.columns if c != "_keys"])


def hashed_if_large(side: DataFrame, rows: int, most: int = BROADCAST_ROWS) -> DataFrame:
    """The smaller ``side`` of a join, which comes from ``rows`` rows.

    If these are more than ``most``, each task hashes its part of them, so that the larger side needn't be sorted.
    """
    return side.hint("shuffle_hash") if rows > most else side


def key_hash(df: DataFrame, *keys: Column) -> Column:
    """A 64-bit hash of ``keys``, equal for keys that a null-safe join finds equal."""
    doubles = {c for c, kind in df.select(*keys).dtypes if kind == "double"}
    names = df.select(*keys).columns
    return F.xxhash64(*[canonical_double(k) if n in doubles else k for n, k in zip(names, keys, strict=True)])


def possible_matches(rows: DataFrame, keys: Sequence[Column], other: DataFrame,
                     other_keys: Sequence[Column]) -> DataFrame:
    """``rows`` without those that a join on the keys with ``other`` would drop anyway.

    For use before ``rows`` are shuffled. Rows are compared by a hash of their keys, so a few without a
    match may stay, and the join itself is still needed. Where ``other`` has too many rows to send
    their hashes to every task, or the session has turned broadcasts off, all ``rows`` stay.
    """
    off = other.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if off or other.count() > BROADCAST_HASHES:
        return rows
    hashes = other.select(key_hash(other, *other_keys).alias("_hash"))
    return (rows.withColumn("_hash", key_hash(rows, *keys))
            .join(F.broadcast(hashes), ["_hash"], "left_semi").drop("_hash"))


def attach_group_stats(fact: DataFrame, stats: DataFrame, group: Sequence[str],
                       time_col: str = "time", chunk_hours: int = 24,
                       how: str = "inner") -> DataFrame:
    """Join per-group statistics back to the rows of each group, skew-free.

    A direct join on ``group`` sends all rows of a hot group to one task.
    Instead the statistics are first spread over the (group, time chunk)
    pairs that occur in ``fact`` (a small, partially aggregated table), and
    the rows are joined on (group, chunk), a key as fine-grained as the
    chunks. With ``how="left"``, rows of groups without statistics stay.
    """
    group = list(group)
    chunk = F.floor(micros_of(time_col) / F.lit(chunk_hours * 3_600_000_000)).cast("long")
    keyed = fact.withColumn("_chunk", chunk)
    pairs = keyed.select(*group, "_chunk").distinct()
    spread = pairs.join(stats, group)
    return keyed.join(spread, group + ["_chunk"], how).drop("_chunk")

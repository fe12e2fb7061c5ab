"""Sharding documents by extendible hashing.

A directory maps hash prefixes to shards. It starts with as many prefix bits
as the corpus needs on average. Then only the buckets above the byte limit
split on one more bit, until each one fits. Everything is DataFrame work: the
splitting rounds see one slim row per hash, and the documents are read once
more to be labelled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.common import free_name
from jobloom.session import stored

SHARD_BYTES = 64 << 20
BITS = 62
# Rows of the directory (about 100 bytes each) that may be sent to every executor.
BROADCAST_ROWS = 500_000


def _prefix(bits: int, of: str = "hash") -> Column:
    return F.shiftright(of, BITS - bits)


def split_buckets(sizes: DataFrame, limit: int) -> DataFrame:
    """Cut the hash space in buckets of at most ``limit`` bytes.

    ``sizes`` has one row per ``hash`` (``BITS`` bits) with its ``bytes`` and
    the number of ``rows``. Returns ``depth`` (prefix bits), ``prefix``,
    ``bytes`` and ``rows`` of every bucket. A bucket above the limit is left
    only where a single hash exceeds it.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total / limit))))
    active, done = sizes, None
    while True:
        buckets = active.groupBy(_prefix(depth).alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("hashes"))
        buckets = stored(buckets.select(F.lit(depth).alias("depth"), "*"), "buckets")
        over = (F.col("bytes") > limit) & (F.col("hashes") > 1)
        kept = buckets.where(~over).drop("hashes")
        done = kept if done is None else done.unionByName(kept)
        large = buckets.where(over).select("prefix")
        if large.isEmpty():
            return done
        active = stored(active.withColumn("prefix", _prefix(depth))
                        .join(large, "prefix", "left_semi").drop("prefix"), "to-split")
        depth += 1


def shard_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                    limit: int = SHARD_BYTES) -> DataFrame:
    """Add the column ``shard`` so that no shard holds more than ``limit`` bytes of text.

    A shard is named by the bits of its hash prefix (``-`` if one shard holds
    everything). Rows that repeat an id and its text share a hash and can't be
    parted by bits. If they exceed the limit, they go to overflow pages, named
    after the shard. A single text above the limit gets a shard or page to
    itself. NULL ids and texts are hashed like others; a NULL text has 0
    bytes. An existing column ``shard`` is replaced.
    """
    hash_, size = free_name(docs, "hash"), free_name(docs, "bytes")
    value = F.shiftrightunsigned(F.xxhash64(id_column, text), 64 - BITS)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sizes = stored(docs.select(value.alias("hash"), n_bytes.alias("bytes")).groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")), "hashes")
    buckets = stored(split_buckets(sizes, limit), "directory")
    base = buckets.agg(F.min("depth")).first()[0] or 0
    name = F.when(F.col("depth") == 0, "-").otherwise(
        F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")))
    leaf = F.struct(F.expr(f"shiftleft(prefix, {BITS} - depth)").alias("first"), name.alias("name"),
                    ((F.col("bytes") > limit) & (F.col("rows") > 1)).alias("overflows"))
    entry, leaves = free_name(docs, "entry"), free_name(docs, "leaves")
    directory = buckets.groupBy(F.expr(f"shiftright(prefix, depth - {base})").alias(entry)).agg(
        F.sort_array(F.collect_list(leaf)).alias(leaves))
    if buckets.count() <= BROADCAST_ROWS:
        directory = F.broadcast(directory)
    found = F.element_at(F.filter(leaves, lambda x: x["first"] <= F.col(hash_)), -1)
    bucket = free_name(docs, "bucket")
    others = [c for c in docs.columns if c.lower() != "shard"]
    labelled = (docs.withColumn(hash_, value)
                .withColumn(entry, F.shiftright(hash_, BITS - base)).join(directory, entry)
                .withColumn(bucket, found))
    fits = labelled.where(~F.col(bucket)["overflows"]).select(
        *others, F.col(bucket)["name"].alias("shard"))
    if buckets.where((F.col("bytes") > limit) & (F.col("rows") > 1)).isEmpty():
        return fits
    part, place = free_name(docs, "part"), free_name(docs, "place")
    alike = Window.partitionBy(hash_, part).orderBy(hash_)
    per_page = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest(F.col(size), F.lit(1))))
    pages = (labelled.where(F.col(bucket)["overflows"]).withColumn(size, n_bytes)
             .withColumn(part, F.spark_partition_id())
             .withColumn(place, F.floor((F.row_number().over(alike) - 1) / per_page)))
    return fits.unionByName(pages.select(*others, F.concat_ws(
        ".", F.col(bucket)["name"], F.col(part), F.col(place)).alias("shard")))

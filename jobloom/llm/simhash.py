"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits. A bit is set if it is set in more than
half of the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Only distinct fingerprints are compared, so copies cost nothing. Two
fingerprints within ``max_bits`` agree in some choice of bit bands, because
the differing bits can't touch every band. Fingerprints that agree there meet
in one shard. Each shard is indexed by BK-trees of limited size (children
keyed by their Hamming distance to the parent), and every tree is sent to all
parts of its own shard, which follow only the edges within the radius.
Searches report just the links that join two groups, not every pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.graph import connected_components
from jobloom.session import ship_package, stored

SEED = 42
# Fingerprints in one BK-tree; larger shards get several trees.
TREE_SIZE = 2048
# Rows that one call of the search gets, on average.
ROWS_PER_CALL = 50_000
# Fingerprints that may share a shard's key by chance before keys get longer.
CHANCE_MATCHES = 256

# Row 256 * i + v: which of the 64 bits the byte value v sets at byte i.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_BYTE_AT = np.arange(0, 2048, 256, dtype=np.uint16)


def fingerprint_of(text: bytes | None, words: int = 3) -> int:
    """The unsigned SimHash of one UTF-8 text (no words: 0)."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64,
                         len(tokens) - width + 1)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
    ones = np.einsum("iv,vb->ib", seen.reshape(8, 256), _BYTE_BITS)
    bits = np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint(text: Column, words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint_of(t.as_py(), words) for t in texts), np.uint64,
                             len(texts))
        return pa.array(prints.view(np.int64))

    return simhash(text.cast("binary"))


class BKTree:
    """Fingerprints whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        new = len(self.values) - 1
        at = 0
        while at != new:
            at = self.children[at].setdefault((value ^ self.values[at]).bit_count(), new)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all fingerprints at most ``radius`` bits away."""
        pending = [0] if self.values else []
        while pending:
            at = pending.pop()
            distance = (value ^ self.values[at]).bit_count()
            if distance <= radius:
                yield at
            children = self.children[at]
            if len(children) > 2 * radius:
                pending += [children[d] for d in range(distance - radius, distance + radius + 1)
                            if d in children]
            else:
                pending += [c for d, c in children.items() if abs(d - distance) <= radius]


def _joining_links(tree_part: list[int], other_part: list[int] | None,
                   radius: int) -> Iterator[tuple[int, int]]:
    """Links between the parts (or inside one) that connect something new."""
    tree, leader = BKTree(), list(range(len(tree_part) + len(other_part or ())))

    def top(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for i, value in enumerate(tree_part):
        if other_part is None:
            for j in tree.within(value, radius):
                if (x := top(i)) != (y := top(j)):
                    leader[x] = y
                    yield value, tree_part[j]
        tree.add(value)
    for i, value in enumerate(other_part or (), len(tree_part)):
        for j in tree.within(value, radius):
            if (x := top(i)) != (y := top(j)):
                leader[x] = y
                yield value, tree_part[j]


def _band_masks(bands: int, free: int) -> list[int]:
    """Bit masks of every choice of ``bands - free`` bands out of ``bands``."""
    edges = [64 * i // bands for i in range(bands + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in itertools.combinations(parts, bands - free)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits``.

    Directly or through others, every two fingerprints that close end up
    connected; not every such pair is listed.
    """
    bands = max_bits + 1
    n = prints.count()
    while n > CHANCE_MATCHES * 2 ** (64 * (bands - max_bits) // bands) and bands < 16:
        bands += 1
    masks = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(_band_masks(bands, max_bits))])
    members = prints.select("fp", F.inline(masks))
    shards = stored(members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size"))
                    .where(F.col("size") > 1), "shards")
    rows = shards.agg(F.sum(F.col("size") * F.ceil(F.col("size") / TREE_SIZE))).first()[0] or 0
    calls = max(1, math.ceil(rows / ROWS_PER_CALL))
    parts = F.ceil(F.col("size") / TREE_SIZE).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    meetings = (members.join(shards, ["band", "key"])
                .select("band", "key", "fp", F.pmod(F.xxhash64("fp"), parts).cast("int").alias("part"),
                        other.alias("other"))
                .select(F.pmod(F.xxhash64("band", "key", F.least("part", "other"),
                                          F.greatest("part", "other")), F.lit(calls)).alias("call"),
                        "band", "key", F.least("part", "other").alias("lo"),
                        F.greatest("part", "other").alias("hi"), "part", "fp"))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("band", "key", "lo", "hi", "part", "fp")])
        group = np.stack([table[c].to_numpy() for c in ("band", "key", "lo", "hi")])
        prints = table["fp"].to_numpy().view(np.uint64)
        part = table["part"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (group[:, 1:] != group[:, :-1]).any(axis=0)])
        ends = np.r_[starts[1:], len(prints)]
        pairs = starts[ends - starts == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found = list(zip(prints[near].tolist(), prints[near + 1].tolist()))
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            values = prints[start:end].tolist()
            lo, hi = group[2, start], group[3, start]
            cut = int(np.searchsorted(part[start:end], hi)) if lo != hi else len(values)
            found += _joining_links(values[:cut], None if lo == hi else values[cut:], max_bits)
        links = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    ship_package(prints.sparkSession)
    return meetings.groupBy("call").applyInArrow(search, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                          words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates.

    Returns, for each row of ``docs``, the id column, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest id that can be
    reached over links of at most ``max_bits`` bits, itself included.

    NULL and empty texts have fingerprint zero and are linked like any other.
    NULL ids are never the smallest; a group that holds nothing else gets
    NULL. Repeated rows come out as often as they went in. The id may be of
    any type that has an order. Other columns are ignored, so their names
    can't clash.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint(F.col(text), words).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-prints")
    groups = connected_components(near_links(distinct.select("fp"), max_bits))
    named = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
             .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(answers, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                       words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: one row of each group stays.

    It is the row with the smallest id (NULL ids last). Rows that repeat an id
    with another text are documents of their own. All columns are returned.
    """
    from jobloom.llm.common import free_name, row_key

    key = free_name(docs, "row")
    order = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                     row_key(id_column, text).alias("row"))
    keyed = docs.withColumn(key, order)
    first = group_near_duplicates(keyed, key, text, words, max_bits).select(
        F.col("component_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)

"""Removing passages that repeat an earlier document, by content-defined blocks.

Documents are compared with all earlier documents (those with a smaller id),
block by block, by joining on equal hashes. A block is a run of windows
(``window`` words each) whose rarest-looking word group, the one with the
least hash, is the same; so equal text falls into equal blocks wherever it
stands.

* A block that an earlier document has too is a factor, taken whole.
* At the boundaries of factors, blocks share their word group with other
  blocks but differ in extent. There, single windows are looked up.

Neighbouring factors join. Every word that a factor covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.common import row_key
from jobloom.operators.joins import group_apart
from jobloom.session import ship_package, stored

WINDOW = 50
GROUP = 10
# Hashes of words that a Python worker remembers.
REMEMBERED_WORDS = 500_000

_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, put together from runs of 1, 2, 4, ..."""
    run, power, total, done = words, _BASE, None, 0
    size = 1
    while True:
        if length & size:
            part = run[done:]
            if total is None:
                total = part
            else:
                n = min(len(total), len(part))
                total = total[:n] * power + part[:n]
            done += size
        if done == length:
            return _mixed(total[:len(words) - length + 1])
        run = run[:-size] * power + run[size:]
        power, size = power * power, 2 * size


def _least_of(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbouring values."""
    size, n = 1, len(values) - length + 1
    while 2 * size <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[length - size:length - size + n])


def windows_of(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of a text: its hash, and the hash of its block's word group."""
    tokens = (text or b"").split()
    if len(tokens) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    words = np.fromiter(map(_word_hashes.__getitem__, tokens), np.uint64, len(tokens))
    group = min(GROUP, window)
    return (_sequence_hashes(words, window),
            _least_of(_sequence_hashes(words, group), window - group + 1))


def _block_starts(anchors: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else \
        np.empty(0, np.int64)


def _blocks(window: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, sizes, anchors, contents = [], [], [], [], []
            for i, text in enumerate(batch["text"]):
                hashes, anchor = windows_of(text.as_py(), window)
                first = _block_starts(anchor)
                if len(first):
                    rows.append(np.full(len(first), i))
                    starts.append(first)
                    sizes.append(np.diff(np.r_[first, len(anchor)]))
                    anchors.append(anchor[first])
                    contents.append(np.add.reduceat(_mixed(hashes), first))
            if rows:
                at = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(at), batch["place"].take(at),
                     pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(sizes).astype(np.int32)),
                     pa.array(np.concatenate(anchors).view(np.int64)),
                     pa.array(np.concatenate(contents).view(np.int64))],
                    ["row", "place", "start", "size", "anchor", "content"])

    return parse


def _boundary_windows(window: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                hashes, anchors = windows_of(text.as_py(), window)
                at = np.concatenate([np.arange(s["start"], s["start"] + s["size"])
                                     for s in batch["blocks"][i].as_py()])
                one = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(one), batch["place"].take(one),
                     pa.array(at.astype(np.int32)), pa.array(anchors[at].view(np.int64)),
                     pa.array(hashes[at].view(np.int64))],
                    ["row", "place", "start", "anchor", "content"])

    return look


def find_factors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows (``start``, ``size``) that an earlier document has too.

    ``docs`` has ``row`` (a key), ``place`` (orders the documents; equal places
    are never earlier) and ``text`` (binary).
    """
    ship_package(docs.sparkSession)
    row_type = docs.schema["row"].dataType.simpleString()
    blocks = stored(docs.mapInArrow(
        _blocks(window), f"row {row_type}, place long, start int, size int, anchor long, "
                         "content long"), "blocks")
    known = blocks.groupBy("anchor", "content").agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    shared = stored(known.groupBy("anchor").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        (F.min("content") != F.max("content")).alias("differ"))
        .where(F.col("first") < F.col("last")).select("anchor", "differ"), "shared-anchors")
    candidates = stored(blocks.join(shared, "anchor"), "candidates")
    first = group_apart(candidates, ["anchor", "content"], F.min("place").alias("first"))
    judged = stored(candidates.join(first, ["anchor", "content"])
                    .withColumn("factor", F.col("place") > F.col("first"))
                    .where(F.col("factor") | F.col("differ"))
                    .select("row", "place", "start", "size", "factor"), "judged-blocks")
    boundary = judged.where(~F.col("factor")).groupBy("row").agg(
        F.collect_set(F.struct("start", "size")).alias("blocks"))
    windows = stored(docs.join(boundary, "row").dropDuplicates(["row"]).mapInArrow(
        _boundary_windows(window), f"row {row_type}, place long, start int, anchor long, "
                                   "content long"), "boundary-windows")
    earliest = group_apart(
        windows, ["anchor", "content"], F.min("place").alias("first"), F.max("place").alias("last")).where(
        F.col("first") < F.col("last"))
    single = windows.join(earliest, ["anchor", "content"]).where(F.col("place") > F.col("first"))
    return judged.where("factor").select("row", "start", "size").unionByName(
        single.select("row", "start", F.lit(1).alias("size")))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Remove every word inside ``window`` words that an earlier document has too.

    A document is earlier if its id is smaller. What repeats is judged on the
    texts as given, not on what is left of them. Returns one row per row of
    ``docs``: the id, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words with single spaces, binary).

    NULL and empty texts have no words. A NULL id comes after all others.
    Rows that share an id, or have none, take nothing from each other. Other
    columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), row_key(id_column, text).alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("place"),
        F.col(text).cast("binary").alias("text"))
    spans = find_factors(rows.drop("id"), window).groupBy("row").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for content, found in zip(batch["text"], batch["spans"]):
                words = (content.as_py() or b"").split()
                drop = np.zeros(len(words) + 1, np.int64)
                for span in found.as_py() or ():
                    drop[span["start"]] += 1
                    drop[span["start"] + span["size"] + window - 1] -= 1
                keep = np.cumsum(drop[:-1]) == 0
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k]
                                      if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary())], ["id", "n_words", "n_removed", "kept"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.join(spans, "row", "left").select("id", "text", "spans")
            .mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, kept binary")
            .withColumnRenamed("id", id_column))

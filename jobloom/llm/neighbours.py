"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a
Hilbert curve. Near vectors tend to be close on the curve, and several curves
with other projections and shifts catch most of what one misses. Spark deals
each order out by range; a query is compared with all vectors in a window
around its place on every curve, and the results are merged.

How wide the window must be depends on the vectors. So it is measured: a few
queries are compared with all vectors, and the window covers most of their
true neighbours on at least one curve. Vectors with little structure need a
wide window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.common import running_total
from jobloom.session import ship_package, stored

CURVES = 6
DIMENSIONS = 6
BITS = 8
# Queries that measure the window, and the share of their neighbours it must cover.
PROBES = 48
COVERED = 0.97
# Vectors that a query is compared with in one call, at least and at most.
LEAST_BLOCK, MOST_BLOCK = 4096, 32768
# Queries that one call answers, about.
MOST_QUERIES = 16384
SEED = 7


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of grid cells, one per row (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for i in range(n):
            high = (x[i] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        flip = np.where(x[n - 1] & step, flip ^ (step - 1), flip)
        step >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its best ``k`` vectors, itself left out."""
    for first in range(0, len(queries), 256):
        rough = queries[first:first + 256] @ vectors.T
        for row, query, own in zip(rough, queries[first:first + 256], query_ids[first:]):
            row[ids == own] = -np.inf
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                chosen = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least)))
                                        & (row > -np.inf))
            else:
                chosen = np.flatnonzero(row > -np.inf)
            # Equal vectors must get equal scores, whatever their place in the matrix.
            scores = (vectors[chosen] * query).sum(axis=1)
            order = np.lexsort((ids[chosen], -scores))[:k]
            yield ids[chosen][order], scores[order]


FOUND = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


def _answers(query_ids: np.ndarray, results: Iterator) -> pa.Table:
    rows = [[{"score": s, "vec_id": i} for i, s in zip(ids.tolist(), scores.tolist())]
            for ids, scores in results]
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "found": pa.array(rows, FOUND)})


def _merge(answers: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query: query_id, rank, vec_id, score."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = answers.select("query_id", F.inline("found")).distinct()
    return (pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _places(vectors: DataFrame, size: int) -> DataFrame:
    """Each vector's place (``before``) on every curve."""
    random = np.random.default_rng(SEED)
    turns = random.normal(size=(CURVES, size, DIMENSIONS)) / np.sqrt(size)
    shifts = random.uniform(-0.5, 0.5, size=(CURVES, DIMENSIONS))
    spread = vectors.select(F.sqrt(F.avg(F.aggregate(
        "vector", F.lit(0.0), lambda a, x: a + x * x)) / size)).first()[0] or 1.0

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = _matrix(batch["vector"]) / spread
            for curve in range(CURVES):
                # Four deviations to either side fill the grid.
                places = (values @ turns[curve] + shifts[curve]) / 8 + 0.5
                cells = np.clip(places * 2 ** BITS, 0, 2 ** BITS - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(batch.num_rows, curve, np.int32)), batch["vec_id"],
                     batch["is_query"], batch["vector"], pa.array(hilbert_keys(cells))],
                    ["curve", "vec_id", "is_query", "vector", "key"])

    keyed = vectors.mapInArrow(order, "curve int, vec_id long, is_query boolean, "
                                      "vector array<double>, key long")
    return stored(running_total(keyed, ["curve"], ["key", "vec_id"], F.lit(1)), "curves")


def _exact(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The true neighbours of a few queries (at most ``PROBES``), by comparing all vectors."""
    rows = queries.collect()
    ids = np.array([r["vec_id"] for r in rows], np.int64)
    probes = np.array([r["vector"] for r in rows], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _answers(ids, nearest(probes, ids, _matrix(batch["vector"]),
                                                 batch["vec_id"].to_numpy(), k)).to_batches()

    return _merge(vectors.mapInArrow(
        compare, "query_id long, found array<struct<score: double, vec_id: long>>"), k)


def _groups(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Both tables together, with the ``part`` of its block that each row belongs to.

    The windows of very many queries may touch one block. Its queries are dealt
    over as many parts as they need, and each part gets all of its candidates.
    """
    parts = stored(queries.groupBy("curve", "block").agg(
        F.ceil(F.count("*") / MOST_QUERIES).cast("int").alias("parts")), "parts")
    own = F.pmod(F.xxhash64("vec_id", "vector"), "parts").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (queries.join(parts, ["curve", "block"]).withColumn("part", own).unionByName(
        candidates.join(parts, ["curve", "block"]).withColumn("part", every))
        .select("curve", "block", "part", "vec_id", "is_query", "vector"))


def find_neighbours(table: DataFrame, is_query: Column, id_column: str = "vec_id",
                    vector: str = "embedding", k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors of every query row, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product in double precision). Ties go to the smaller id. The query's own
    id is no candidate. With fewer than ``k`` candidates all are returned.

    Vectors take no part if they or their id are NULL, if a component is NULL or not finite, if
    all are zero, or if their length isn't the most common one. Of equal
    vectors only the ``k + 1`` smallest ids are candidates, since no others can
    be among the nearest. Repeated ids with one vector count once. Other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(id_column).isNotNull() & finite & F.exists(vector, lambda x: x != 0)) \
        .select(F.col(id_column).cast("long").alias("vec_id"), is_query.alias("is_query"),
                F.col(vector).cast("array<double>").alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size")
    first = sizes.first()
    if first is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = first["size"]
    rows = rows.where(F.size("vector") == size)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    few = rows.dropDuplicates(["vec_id", "vector"]).withColumn(
        "copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)
    vectors = stored(few.select("vec_id", F.lit(False).alias("is_query"), "vector").unionByName(
        rows.where("is_query").dropDuplicates(["vec_id", "vector"])), "vectors")
    places = _places(vectors, size)
    queries, candidates = places.where("is_query"), places.where(~F.col("is_query"))

    probes = vectors.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PROBES)
    truth = stored(_exact(vectors.where(~F.col("is_query")), probes, k), "true-neighbours")
    apart = (truth.join(queries.select(F.col("vec_id").alias("query_id"), "curve",
                                       F.col("before").alias("from")), "query_id")
             .join(candidates.select("vec_id", "curve", "before"), ["vec_id", "curve"])
             .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("before") - F.col("from")))
                                                .alias("apart")))
    window = int(apart.agg(F.percentile("apart", F.lit(COVERED))).first()[0] or 0) + 1
    block = min(MOST_BLOCK, max(LEAST_BLOCK, window))

    last = places.agg(F.max("before")).first()[0] // block
    reach = F.sequence(F.greatest(F.lit(0), F.floor((F.col("before") - window) / block)),
                       F.least(F.lit(last), F.floor((F.col("before") + window) / block)))
    met = _groups(queries.withColumn("block", F.explode(reach)),
                  candidates.withColumn("block", F.floor(F.col("before") / block)))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["is_query"].to_numpy()
        ids, values = table["vec_id"].to_numpy(), _matrix(table["vector"])
        return _answers(ids[asks], nearest(values[asks], ids[asks], values[~asks], ids[~asks], k))

    return _merge(met.groupBy("curve", "block", "part").applyInArrow(
        compare, "query_id long, found array<struct<score: double, vec_id: long>>"), k)

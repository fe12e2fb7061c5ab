"""Clustering of vectors around centroids with bit planes.

The components of a vector become integers, and bit ``p`` of all 64 components is
packed into one 64-bit number, a bit plane. The inner product of two vectors is
then a weighted sum of the bits that pairs of their planes have in common, so
counting bits gives exact products and distances without any rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.common import whole_components
from jobloom.session import ship_package, stored

COMPONENTS = 64
# Larger components could make a squared distance exceed a 64-bit number.
LARGEST = 1 << 27
# Vectors compared at once.
ROWS = 8192


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of rows of 64 integers, the lowest bits first; the last plane holds the signs."""
    bits = values[:, None, :] >> np.arange(planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def plane_bits(planes: np.ndarray) -> np.ndarray:
    """The single bits that :func:`bit_planes` packed, by vector, plane and component."""
    return np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2)


def plane_weights(planes: int) -> np.ndarray:
    weights = 1 << np.arange(planes)
    weights[-1] *= -1
    return weights


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all vectors of ``left`` with all of ``right``, given as planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for i, high in enumerate(weights):
        part = np.zeros_like(total)
        for j, low in enumerate(weights):
            part += low * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
        total += high * part
    return total


def nearest_centroid(planes: np.ndarray, squares: np.ndarray,
                     centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance; ties: smaller number."""
    own = bit_planes(centroids, planes.shape[1])
    number, distance = np.empty(len(planes), np.int32), np.empty(len(planes), np.int64)
    for first in range(0, len(planes), ROWS):
        rows = slice(first, first + ROWS)
        apart = (squares[rows, None] + (centroids ** 2).sum(axis=1)
                 - 2 * inner_products(planes[rows], own))
        number[rows], distance[rows] = apart.argmin(axis=1), apart.min(axis=1)
    return number, distance


def _planes(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch["planes"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return flat.reshape(batch.num_rows, -1)


def _pack(vectors: DataFrame, planes: int) -> DataFrame:
    """Every vector as its bit planes, with the sum of its squared components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["v"].flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
                packed = bit_planes(values, planes).view(np.int64)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * planes
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], pa.ListArray.from_arrays(ends, packed.ravel()),
                     pa.array((values ** 2).sum(axis=1))], ["id", "planes", "square"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(pack, f"id {kind}, planes array<long>, square long")


def _means(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the rounded-down mean of their vectors; empty ones stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            planes = _planes(batch)
            number, _ = nearest_centroid(planes, batch["square"].to_numpy(), centroids)
            for cluster in np.unique(number):
                bits = plane_bits(planes[number == cluster])
                sums = plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(COMPONENTS, cluster)), pa.array(np.arange(COMPONENTS)),
                     pa.array(sums), pa.array(np.full(COMPONENTS, len(bits)))],
                    ["cluster", "component", "total", "n"])

    parts = packed.mapInArrow(add_up, "cluster int, component long, total long, n long")
    moved = centroids.copy()
    # Never more rows than centroids times components.
    for row in parts.groupBy("cluster", "component").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
            F.sum("n").alias("n")).collect():
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                    clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids.

    A component ``x`` counts as the integer ``floor(scale * x)``. The centroids start as the
    vectors with the smallest SHA-256 of ``seed:id`` (in hexadecimal digits; ties: smallest
    vector) and move to the rounded-down mean of their vectors ``rounds`` times.

    Returns for every vector its id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (the sum of distances in its cluster and overall), and ``centroid``, the
    integer components of its centroid. Vectors take no part unless they have exactly 64
    components, all finite and none NULL, and no integer beyond 2^27. Repeated rows are
    vectors of their own, also those without id, which are the last choice for a start.
    With fewer vectors than ``clusters``, each starts a cluster. Other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    vectors = (table.where(F.size(vector) == COMPONENTS)
               .select(F.col(id_column).alias("id"), whole_components(vector, scale, LARGEST).alias("v"))
               .where("v IS NOT NULL"))
    order = [F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)), "v"]
    start = np.array([r["v"] for r in vectors.orderBy(*order).limit(clusters).collect()], np.int64)
    if not len(start):
        start = start.reshape(0, COMPONENTS)
    widest = vectors.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    planes = max(int(x if x >= 0 else ~x).bit_length() for x in (*widest, 0) if x is not None) + 1
    packed = stored(_pack(vectors, planes), "planes")
    centroids = start
    for _ in range(rounds if len(start) else 0):
        centroids = _means(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest_centroid(_planes(batch), batch["square"].to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(number), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    kind = packed.schema["id"].dataType.simpleString()
    assigned = stored(packed.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned")
    # One row for each centroid.
    sums = {r["cluster"]: r["total"] for r in
            assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = spark.createDataFrame(
        [(c, total, sum(sums.values()), centroids[c].tolist()) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

"""Hard negatives: rows of other labels that score nearly as high as an anchor's own.

Every positive of an anchor allows negatives up to a limit below its own score.
The limits of all positives cut the scores into slots that don't overlap. The best
rows of each slot are kept, first within every block of rows, then over all blocks. What a
positive allows is then its own slot and all lower ones, best first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.common import whole_components
from jobloom.session import ship_package, stored

# Larger components could make a score exceed a 64-bit number.
LARGEST = 1 << 24
# Anchors and rows that one call compares, about.
ANCHORS, ROWS = 65536, 65536
# Anchors whose scores are held at once.
HELD = 64

FOUND = "found array<struct<slot: int, score: long, vec_id: long>>"
_FOUND = pa.list_(pa.struct([("slot", pa.int32()), ("score", pa.int64()), ("vec_id", pa.int64())]))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Exact inner products of each anchor with all rows."""
    widest = max(int(np.abs(m).max(initial=0)) for m in (anchors, rows))
    # Floats multiply faster and hold sums up to 2^53 exactly.
    kind = np.float64 if widest ** 2 * rows.shape[1] < 1 << 53 else np.int64
    anchors, rows = anchors.astype(kind), rows.astype(kind)
    for first in range(0, len(anchors), HELD):
        yield from (anchors[first:first + HELD] @ rows.T).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first; ties: smaller ids."""
    chosen = np.arange(len(scores))
    if len(scores) > k:
        chosen = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]


def _compare(anchors: DataFrame, rows: DataFrame, select, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and slot: anchor_id, slot, score, vec_id.

    ``select(anchor, scores, same_label)`` yields slots and the places of the rows in them. Anchors
    and rows are dealt into blocks, and every block of anchors meets every block of rows.
    """
    blocks = [max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHORS), (rows, ROWS))]

    def dealt(df: DataFrame, own: str, other: str, n: int, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    both = dealt(anchors, "a", "r", *blocks).withColumn("is_anchor", F.lit(True)).unionByName(
        dealt(rows, "r", "a", *blocks[::-1]).withColumn("is_anchor", F.lit(False)),
        allowMissingColumns=True)

    def compare(table: pa.Table) -> pa.Table:
        asks, others = table.filter(table["is_anchor"]), table.filter(pc.invert(table["is_anchor"]))
        ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
        answers = []
        if asks.num_rows and others.num_rows:
            scores = _scores(_matrix(asks["v"], len(asks)), _matrix(others["v"], len(others)))
            for anchor, row in zip(asks.drop_columns(["v"]).to_pylist(), scores):
                found = []
                for slot, places in select(anchor, row, ids, labels == anchor["label"]):
                    places = places[best(row[places], ids[places], k)]
                    found += [{"slot": slot, "score": s, "vec_id": i}
                              for s, i in zip(row[places].tolist(), ids[places].tolist())]
                if found:
                    answers.append((anchor["vec_id"], found))
        return pa.table({"anchor_id": pa.array([a for a, _ in answers], pa.int64()),
                         "found": pa.array([f for _, f in answers], _FOUND)})

    first = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return (both.groupBy("a", "r").applyInArrow(compare, f"anchor_id long, {FOUND}")
            .select("anchor_id", F.inline("found"))
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= k).drop("place"))


def _same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray):
    yield 0, np.flatnonzero(same & (ids != anchor["vec_id"]))


def _slots(anchor: dict, scores: np.ndarray, ids: np.ndarray, same: np.ndarray):
    """Rows of other labels by slot: below the limit of positive ``slot``, above the next one's."""
    limits = np.array(anchor["limits"])
    places = np.flatnonzero(~same & (scores >= anchor["least"]) & (scores <= limits[0]))
    slots = len(limits) - 1 - np.searchsorted(limits[::-1], scores[places])
    for slot in np.unique(slots):
        yield int(slot), places[slots == slot]


def mine_hard_negatives(table: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                        label: str = "label", every: int = 100, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """The best rows of other labels for each anchor and each of its positives.

    A component ``x`` counts as the integer ``floor(scale * x)``. A row's score is its inner
    product with the anchor; higher scores come first, ties by smaller id. Anchors are the rows whose
    id is divisible by ``every``, and an anchor's positives its first ``positives`` other rows of
    the same label. For each of them the first ``negatives`` rows of other labels are returned that
    score from ``low`` to ``high`` percent of the positive's score.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``. Rows take no part if their id, label or vector is NULL, if a component is
    NULL or not finite or its integer beyond 2^24, or if their vector's length isn't the most common
    one. Of rows that share an id, the one with the smallest label and vector counts.
    Other columns are ignored.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = (table.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
            .select(F.col(id_column).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                    whole_components(vector, scale, LARGEST).cast("array<int>").alias("v"))
            .where("v IS NOT NULL"))
    size = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    rows = stored(rows.where(F.size("v") == size["size"]).groupBy("vec_id").agg(
        F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.label", "r.v"), "rows")
    anchors = rows.where(F.col("vec_id") % every == 0)

    found = _compare(anchors, rows, _same_label, positives).where("score >= 0")
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    wanted = stored(found.groupBy("anchor_id").agg(best_first.alias("p")).select(
        "anchor_id", F.transform("p", lambda p: F.struct(p["vec_id"].alias("id"),
                                                         (-p["below"]).alias("score"))).alias("p")), "positives")
    # A score is an integer, so limits are rounded down and the least score up.
    asks = anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "v", F.expr(f"transform(p.score, s -> s * {high} div 100)").alias("limits"),
        F.expr(f"(element_at(p.score, -1) * {low} + 99) div 100").alias("least"))
    slots = _compare(stored(asks, "anchors"), rows, _slots, negatives)

    # Slots follow one another downwards, so sorting by slot also sorts by score.
    ordered = F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id")))
    merged = slots.groupBy("anchor_id").agg(ordered.alias("n")).join(wanted, "anchor_id")
    allowed = F.slice(F.filter("n", lambda n: n["slot"] >= F.col("slot")), 1, negatives)
    return (merged.select("anchor_id", "n", F.posexplode("p").alias("slot", "positive"))
            .select("anchor_id", "positive", F.posexplode(F.filter(
                allowed, lambda n: -n["below"] * 100 >= F.col("positive.score") * low)).alias("place", "n"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"),
                    (F.col("place") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
                    F.col("positive.score").alias("positive_score"), (-F.col("n.below")).alias("negative_score")))

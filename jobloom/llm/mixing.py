"""Mixing sources to target weights by systematic sampling.

Every source gets a target in words. Its documents, smallest first, each
expect the same number of copies (target over source size). The expected
copies are added up along the source, starting at one random offset, and a
document is taken once for every whole number that its step crosses. So the
number of copies is a document's expectation rounded up or down, and the
words taken miss the target by about one long document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.common import free_name, n_words, row_key, running_total
from jobloom.session import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size), one row per source, with each source's target.

    The sources, in code point order and NULL last, get the weights in turn.
    They divide ``share`` times all words by weight. None gets more than
    ``most`` times its own size; what is left over goes to the others by
    weight until nobody is above.
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = running_total(sizes, [], order, F.lit(1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1)
                          .cast("int"))
    weighted = stored(ranked.select("source", "source_size", weight.alias("weight")), "sources")
    whole, weight_sum = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    level = share * (whole or 0) / (weight_sum or 1)  # words per unit of weight
    most_words, full = F.col("source_size") * most, None
    while True:
        capped = most_words <= F.lit(level) * F.col("weight")
        n_full, used, free = weighted.agg(F.count_if(capped), F.sum(F.when(capped, most_words)),
                                          F.sum(F.when(~capped, F.col("weight")))).first()
        if n_full == full or not free:
            break
        full, level = n_full, (share * whole - (used or 0)) / free
    return weighted.select("source", "source_size", F.least(
        most_words, F.lit(level) * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, id_column: str | Column = "doc_id", text: str = "text",
                source: str = "source", weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                most: float = MOST, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: the id (as ``doc_id``), ``source``,
    ``size`` (words), ``source_size``, ``target`` (of its source), ``copies``
    and ``taken`` (words taken, repeats counted). No document is taken more
    than ``most`` times, rounded up. Reruns over the same rows agree.

    NULL texts have no words. NULL is a source of its own. NULL and repeated
    ids are fine: each row is a document. Other columns are ignored.
    """
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    rows = stored(docs.select(column.alias("doc_id"), F.col(source).alias("source"),
                              n_words(text).alias("size"), F.xxhash64(column, text).alias("mark")),
                  "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    placed = running_total(rows, ["source"], ["size", "mark", "doc_id"], F.lit(1))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = (F.floor(offset + F.col("rate") * (F.col("before") + 1))
               - F.floor(offset + F.col("rate") * F.col("before")))
    return (placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("rate", rate)
            .withColumn("copies", F.least(crossed, F.ceil("rate")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def take_mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
             source: str = "source", **options) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    Rows that differ in any column are documents of their own.
    """
    key, copies = free_name(docs, "row"), free_name(docs, "copies")
    # Maps have no hash, and those of arrays and structs pass over NULLs; their JSON has neither fault.
    identity = row_key(*[F.to_json(F.struct(f.name)) if "<" in f.dataType.simpleString()
                         else f.name for f in docs.schema])
    wanted = (mix_sources(docs, identity, text, source, **options).where(F.col("copies") > 0)
              .groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").cast("int").alias(copies)))
    return (docs.withColumn(key, identity).join(wanted, key).dropDuplicates([key])
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*docs.columns))

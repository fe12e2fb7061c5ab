"""Language identification that weighs several kinds of evidence.

The text itself speaks through a model of letter triples per language, trained
on labelled documents. Three more witnesses may exist for a web document: the
language its markup declares, the suffix of its address, and its host. What
each says is learned from the corpus: grouped counts of the languages that the
texts suggest, smoothed hierarchically (a host by its suffix, everything by
the whole corpus). Bayes' rule joins them, so a long text decides for itself
and a short one leans on its surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.common import row_key
from jobloom.operators.joins import group_apart
from jobloom.session import ship_package, stored

# Labelled documents of each language that train the text model, at most.
TRAINING_DOCS = 1000
BUCKETS = 1 << 15
# What ``triples`` takes for a letter.
LETTER = r"[A-Za-z\x{AA}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{10FFFF}]"
# Letter triples aren't independent. A text counts as this many at most.
MOST_TRIPLES = 60
# Documents' worth of the wider prior that each count is mixed with.
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5


def triples(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's letter triples; other characters count as gaps."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = (codes >= 97) & (codes <= 122) | (codes >= 0xAA) & (codes != 0xD7) & (codes != 0xF7)
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) \
        + codes[2:] * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1))[codes[1:-1] != 32]


def train_text_model(labelled: DataFrame, text: str, label: str) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each triple (rows) in each of them (columns).

    Every label that stands on a text with letters is a language, however rare. Each
    is learned from at most ``TRAINING_DOCS`` different documents, chosen by their
    hashes; the model takes 128 KB a language. One more column stands for no
    language: every triple equally likely.
    """
    ship_package(labelled.sparkSession)
    usable = (labelled.select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
              .where(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
              .withColumn("mark", F.xxhash64("text")))
    # One hash in so many leaves about four times the documents needed, at any corpus size.
    # Copies of a text share a hash, so only different texts count.
    thinned = stored(usable.groupBy("label").agg(F.greatest(F.lit(1), F.floor(
        F.approx_count_distinct("mark") / (4 * TRAINING_DOCS))).alias("one_in")), "labels")
    by_hash = Window.partitionBy("label").orderBy("mark")
    chosen = (usable.join(thinned, "label").where(F.pmod("mark", "one_in") == 0)
              .dropDuplicates(["mark", "label"]).withColumn("nth", F.row_number().over(by_hash))
              .where(F.col("nth") <= TRAINING_DOCS).select("label", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label_, text_ in zip(batch["label"], batch["text"]):
                bucket, n = np.unique(triples(text_.as_py()), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label_.as_py()] * len(bucket), pa.string()),
                     pa.array(bucket.astype(np.int32)), pa.array(n.astype(np.int64))],
                    ["label", "bucket", "n"])

    counts = stored(chosen.mapInArrow(count, "label string, bucket int, n long")
                    .groupBy("label", "bucket").agg(F.sum("n").alias("n"))
                    .groupBy("label").agg(F.collect_list(F.struct("bucket", "n")).alias("seen"))
                    .select("label", "seen.bucket", "seen.n"), "triples")
    languages = sorted(r["label"] for r in counts.select("label").collect())
    column = {language: i for i, language in enumerate(languages)}
    seen = np.full((BUCKETS, len(languages) + 1), 0.5, np.float64)
    for row in counts.toLocalIterator():
        seen[row["bucket"], column[row["label"]]] += row["n"]
    seen[:, -1] = 1.0
    return languages, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Log-likelihoods of a text, one per column of the model; NULL without letters."""
    step = max(1, 6_400_000 // model.shape[1])  # triples looked up at once

    @F.arrow_udf("array<float>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            found = triples(value.as_py())
            total = sum((model[found[i:i + step]].sum(axis=0, dtype=np.float64)
                         for i in range(0, len(found), step)), np.zeros(model.shape[1]))
            rows.append(total * (min(len(found), MOST_TRIPLES) / len(found)) if len(found) else None)
        return pa.array(rows, pa.list_(pa.float32()))

    return likelihoods(text)


def _prior(counts: Column, wider: Column) -> Column:
    """Shares of the languages in ``counts``, drawn towards the wider shares."""
    n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, wider, lambda c, w: (c + SMOOTHING * w) / (n + SMOOTHING))


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], key: str | Column,
                      text: str = "text", declared: Column | None = None,
                      suffix: Column | None = None, host: Column | None = None) -> DataFrame:
    """Decide each document's language from its text and its surroundings.

    Returns one row per row of ``docs``: ``key``, ``language``, ``confidence``
    (its probability) and ``accepted``. A document is rejected, and its
    language is NULL, if no language is more likely than the others together,
    or if its text is NULL or has no letters. Witnesses that are missing or
    NULL say nothing. NULL and repeated keys are kept, other columns ignored.
    """
    ship_package(docs.sparkSession)
    languages, weights = model
    names = [*languages, None]
    nothing = F.lit(None).cast("string")
    scored = stored(docs.select(
        (F.col(key) if isinstance(key, str) else key).alias("key"),
        text_evidence(F.col(text), weights).alias("says"),
        *[(nothing if c is None else F.lower(c.cast("string"))).alias(n)
          for n, c in (("declared", declared), ("suffix", suffix), ("host", host))])
        .withColumn("best", F.array_position("says", F.array_max("says"))), "text-evidence")
    overall = np.ones(len(names))
    for row in scored.where(F.col("best") > 0).groupBy("best").count().collect():
        overall[row["best"] - 1] += row["count"]
    everywhere = F.array(*[F.lit(float(x)) for x in overall / overall.sum()])

    def votes(name: str) -> DataFrame:
        """Documents by the language that their text suggests, for each value of a witness."""
        each = F.map_from_entries(F.collect_list(F.struct("best", "n")))
        return (scored.where(F.col(name).isNotNull() & (F.col("best") > 0)).groupBy(name, "best")
                .agg(F.count("*").cast("double").alias("n"), F.max("suffix").alias("_suffix"))
                .transform(group_apart, [name], each.alias("each"), F.max("_suffix").alias("_suffix"))
                .withColumn("votes", F.transform(
                    F.sequence(F.lit(1), F.lit(len(names))),
                    lambda i: F.coalesce(F.try_element_at("each", i), F.lit(0.0)))))

    def witness(name: str) -> DataFrame:
        return votes(name).select(name, _prior(F.col("votes"), everywhere).alias(f"{name}_prior"))

    suffixes = witness("suffix")
    hosts = (votes("host").withColumnRenamed("_suffix", "suffix").join(suffixes, "suffix", "left")
        .select("host", _prior(F.col("votes"), F.coalesce("suffix_prior", everywhere))
                .alias("host_prior")))
    # A host's prior already holds its suffix; the suffix speaks alone without a host.
    place = F.coalesce("host_prior", "suffix_prior", everywhere)
    claim = F.coalesce("declared_prior", everywhere)
    joined = (scored.join(witness("declared"), "declared", "left").join(suffixes, "suffix", "left")
              .join(hosts, "host", "left")
              .withColumn("says", F.zip_with("says", F.zip_with(
                  place, F.zip_with(claim, everywhere, lambda c, e: F.log(c) - F.log(e)),
                  lambda p, c: F.log(p) + c), lambda s, p: s + p))
              .withColumn("top", F.array_max("says")))
    share = 1 / F.aggregate("says", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    language = F.element_at(F.array(*map(F.lit, names)),
                            F.array_position("says", F.col("top")).cast("int"))
    accepted = F.coalesce(language.isNotNull() & (share >= LEAST_CONFIDENCE), F.lit(False))
    return joined.select("key", F.when(accepted, language).alias("language"),
                         share.alias("confidence"), accepted.alias("accepted"))


def keep_known_languages(docs: DataFrame, text: str = "text", label: str = "lang",
                         host: str = "source") -> DataFrame:
    """The documents whose language is identified, with all their columns.

    ``label`` both trains the text model and serves as the declared language.
    """
    from jobloom.llm.common import free_name

    key = free_name(docs, "row")
    identity = row_key(text, label, host)
    found = identify_language(docs, train_text_model(docs, text, label), identity, text,
                              declared=F.col(label), host=F.col(host))
    rejected = stored(found.where(~F.col("accepted")).select(F.col("key").alias(key)).distinct(),
                      "rejected")
    return docs.withColumn(key, identity).join(rejected, key, "left_anti").select(*docs.columns)

"""The corpus operators applied to stored tables.

Every function takes ``(spark, data_dir)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import (boilerplate, centroids, contamination, language, mixing, neighbours,
                         passages, personal, quality, shards, simhash, warc)
from jobloom.session import new_scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.group_near_duplicates(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with set source weights takes from every document."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, its label and its source."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_text_model(docs, "text", "lang")
    return language.identify_language(docs, model, "doc_id", declared=F.col("lang"),
                                      host=F.col("source")).withColumnRenamed("key", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address suffix and host."""
    model = language.train_text_model(_table(spark, data_dir, "documents"), "text", "lang")
    pages = _table(spark, data_dir, "pages")
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/:?#]+)", 1)), F.lit(""))
    markup = F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([A-Za-z]+)", 1), F.lit(""))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[a-z]+;", " ")
    return language.identify_language(
        pages.withColumn("html", text).withColumn("_markup", markup), model, "page_id", "html",
        declared=F.col("_markup"), suffix=F.substring_index(host, ".", -1),
        host=host).withColumnRenamed("key", "page_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.find_neighbours(_table(spark, data_dir, "embeddings"),
                                      F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words inside passages that earlier documents have too."""
    return passages.remove_repeated_passages(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return boilerplate.remove_boilerplate_lines(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and list the captures read back from it."""
    path = new_scratch_dir(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.list_captures(warc.read_archive(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the size-limited shard that each belongs to."""
    return shards.shard_documents(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the usual forms, and all spans."""
    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("usual", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return personal.find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("usual"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contamination.find_contamination(_table(spark, data_dir, "documents"),
                                            _table(spark, data_dir, "benchmark"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well tokenizer vocabularies fit every document, and which ones to keep."""
    return quality.rate_documents(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its final centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings")).withColumn(
        "centroid_sha256", digest).drop("centroid")

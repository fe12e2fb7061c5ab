"""From raw documents to training shards, in five stages.

Every stage is written before the next one reads it, so a stopped run loses
one stage at most if it is started again with the same folder. What a stage stores on
its way is deleted once its result is written. Stages take ``(spark, docs, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm import contamination, language, mixing, shards, simhash
from jobloom.session import new_scratch_dir, temporary_tables
from jobloom.sources import lake


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without an identifiable language."""
    return language.keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.take_mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a shard of limited size."""
    return shards.shard_documents(docs)


STAGES = [
    ("languages", known_languages),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over the stored documents; returns the last one's result.

    ``folder`` keeps what each stage wrote. A run that was stopped goes on after its last finished
    stage if it is started again with the same folder. By default it is a new scratch folder.
    """
    folder = folder or new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        root = f"{folder}/{name}"
        if lake.current(spark, root) is None:
            with temporary_tables(spark):
                lake.publish_version(spark, root, stage(spark, docs, data_dir))
        docs = lake.read_current(spark, root)
    return docs

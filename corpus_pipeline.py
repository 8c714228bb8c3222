"""A corpus from raw documents to training shards.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the
stage before it kept.  ``run`` writes each stage's result as Parquet below the
session's shared checkpoint folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import decontamination, languages, mixing, near_duplicates, resharding
from hearth.llm.common import stored, table, without_rows


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text is in no language."""
    found = languages.identify(languages.document_evidence(docs), *languages.train(docs))
    return without_rows(docs, found.where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the lowest id."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources have their target weights."""
    return mixing.mixed_texts(mixing.mix(docs))


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the training shard of each document; shards have equal sizes."""
    return resharding.shard_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; the last one's result."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""The text operators applied to whole tables of documents and pages.

Each function takes ``(spark, tables_dir)``, where the folder holds the tables
as ``<name>.parquet``, and returns one row per document or page unless it says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import decontamination, fingerprints, language_model, languages, main_text, mixing, near_duplicates, repeated_passages, resharding, url_rules
from hearth.llm.common import table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with target weights takes."""
    docs = table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by rules for its URL and its other addresses."""
    return url_rules.judge_pages(table(spark, root, "pages").select("page_id", "url", "html"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents, and how near they are to an edited and to another text's."""
    return fingerprints.fingerprint_edits(table(spark, root, "documents").select("doc_id", "text"))


def reshard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A shard of equal size and a slot in it for each document, moving the fewest bytes."""
    docs = resharding.shard_documents(table(spark, root, "documents").select("doc_id", "text"))
    rows = docs.select("doc_id", resharding.byte_size(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return resharding.with_slots(rows).select("*", F.lit(None).cast("int").alias("grown_shard"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with one of a lower id; a row for each passage."""
    return repeated_passages.repeated_passages(table(spark, root, "documents").select("doc_id", "text"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, how sure that is, and whether its text is in any language."""
    docs = table(spark, root, "documents")
    return languages.identify(languages.document_evidence(docs), *languages.train(docs)).drop("text_hash")


def identify_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each web page's language, from its text, markup, address and host; learned from documents."""
    pages = languages.page_evidence(table(spark, root, "pages"), url_rules.url_host(F.col("url")))
    return languages.identify(pages, *languages.train(table(spark, root, "documents")))


def extract_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each web page's article as plain text."""
    return main_text.main_texts(table(spark, root, "pages"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of shingles and the lowest id among its near duplicates."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents")).drop("text_hash")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under a language model of six sevenths of the documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return language_model.score(docs, held_out)

"""Language identification that fuses a text with what is declared about it.

The text's likelihood under each language comes from byte trigrams.  It is
combined by Bayes' rule with the declared language (a markup attribute or a
metadata field), the suffix of the address, and a prior for the host.  How far
each of these can be trusted is counted over all rows.  A host's prior is
smoothed towards its parent domain's and that one towards the whole table's, so
that hosts with few pages don't decide by themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import batches, stored

BINS = 1 << 16
LABEL_ROWS = 1_000
TEXT_WEIGHT = 0.1  # neighbouring trigrams overlap, so they count for less than independent ones
HOST_ROWS = 20.0  # rows that a smoothed prior counts for
NONE = ""


def trigram_bins(text: bytes) -> np.ndarray:
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64)
    return _bins(data[:-2], data[1:-1], data[2:])


def _bins(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    return (((a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def train(labelled: DataFrame, label_rows: int = LABEL_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of trigrams, from ``labelled (text, lang)``.

    Fits on at most ``label_rows`` different texts of each label, picked by
    their hash, so a language is learned however small its share of the table.
    The last class, ``""``, stands for noise: bytes in their usual shares, in
    random order.  Labels with under 10 different texts don't count.
    """
    rows = labelled.where("lang is not null and lang <> '' and text <> ''").select(
        "lang", "text", F.xxhash64(F.lit(3), "text").alias("place"))
    # Half as many again as wanted get past this bound, so few texts leave their tasks.
    wanted = 1.5 * label_rows / F.approx_count_distinct("place")
    bounds = rows.groupBy("lang").agg(F.when(wanted < 1, (wanted * 2.0**64 - 2.0**63).cast("long")).otherwise(F.lit((1 << 63) - 1)).alias("bound"))
    rows = rows.join(F.broadcast(bounds), "lang").where("place <= bound").groupBy("place", "lang").agg(F.first("text").alias("text"))

    def count(table: pa.Table) -> pa.Table:
        trigrams, single = np.zeros(BINS), np.zeros(256)
        texts = table.sort_by("place").slice(0, label_rows).column("text").to_pylist()
        for text in texts:
            trigrams += np.bincount(trigram_bins(text.encode()), minlength=BINS)
            single += np.bincount(np.frombuffer(text.encode().lower(), np.uint8), minlength=256)
        return pa.table({"lang": [table.column("lang")[0].as_py()], "n": [len(texts)], "trigrams": [trigrams.astype(np.float32).tobytes()], "single": [single.tobytes()]})

    found = rows.groupBy("lang").applyInArrow(count, "lang string, n long, trigrams binary, single binary").where("n >= 10").collect()
    found.sort(key=lambda r: r["lang"])
    names = [r["lang"] for r in found]
    counts, single = np.zeros((len(names) + 1, BINS)), np.ones(256)
    for i, r in enumerate(found):
        counts[i] = np.frombuffer(r["trigrams"], np.float32)
        single += np.frombuffer(r["single"])
    share, every = single / single.sum(), np.arange(256, dtype=np.uint32)
    for first in range(256):
        second, third = np.repeat(every, 256), np.tile(every, 256)
        counts[-1] += np.bincount(_bins(np.full(65536, first, np.uint32), second, third),
                                  share[first] * share[second] * share[third] * 1e7, BINS)
    counts += 0.1
    return [*names, NONE], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def text_scores(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """``rows (key, text, declared, suffix, host)`` with ``scores`` in place of the text: a log-likelihood for each class."""
    known = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T))
    kept = [f for f in rows.schema.fields if f.name != "text"]
    shape = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]) + ", scores array<double>"

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        for batch in batches(parts):
            sums = [table[b].sum(0, dtype=np.float64) if len(b := trigram_bins(t.encode() if t else b"")) else np.zeros(table.shape[1])
                    for t in batch.column("text").to_pylist()]
            names = [f.name for f in kept]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array([s.tolist() for s in sums], pa.list_(pa.float64()))],
                                             names=[*names, "scores"])

    return rows.mapInArrow(score, shape)


def identify(rows: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``rows`` without ``text``, with ``language``, ``probability`` and ``kept``.

    ``rows`` has ``text, declared, suffix, host`` and any columns that name a
    row.  Null declared, suffix or host are no evidence.  A row is not kept if
    its text is null or has under three bytes, or is more likely noise than any
    language; its language is then null.  A text that is declared to be in a
    language not known here may look like noise, so it is kept, with a null
    language.  Without languages to know, all rows with text are kept so.
    """
    if len(languages) < 2:
        enough = F.coalesce(F.octet_length("text") >= 3, F.lit(False))
        return rows.select(*[c for c in rows.columns if c not in ("text", "declared", "suffix", "host")],
                           F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), enough.alias("kept"))
    names = [c for c in rows.columns if c not in ("text", "declared", "suffix", "host")]
    n = len(languages) - 1  # without noise
    scored = stored(text_scores(rows, model), "language-scores")
    best = F.array_position("scores", F.array_max("scores"))
    scored = scored.withColumn("guess", F.when(F.array_max("scores") < 0, best))
    tally = F.array(*[F.sum((F.col("guess") == i + 1).cast("double")) for i in range(n)])
    counted = scored.where(F.col("guess") <= n)
    total = [float(x or 0) for x in counted.agg(tally).first()[0]]
    prior = [(t + 1) / (sum(total) + n) for t in total]
    lit = lambda values: F.array(*[F.lit(float(v)) for v in values])

    def declared_as(column: str) -> DataFrame:
        """log P(value | language), for each value that occurs."""
        seen = counted.where(F.col(column).isNotNull()).groupBy(column).agg(tally.alias("c"))
        return seen.select(column, F.zip_with("c", lit(total), lambda c, t: F.log((c + 1) / (t + 20))).alias(f"{column}_says"))

    parent = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    counted, scored = counted.withColumn("parent", parent), scored.withColumn("parent", parent)
    smooth = lambda c, p: F.zip_with(c, p, lambda x, y: (x + HOST_ROWS * y))
    share = lambda a: F.transform(a, lambda x: x / F.aggregate(a, F.lit(0.0), lambda s, v: s + v))
    hosts = counted.where("host is not null").groupBy("host", "parent").agg(tally.alias("c"))
    columns = [F.sum(F.col("c")[i]) for i in range(n)]
    parents = hosts.groupBy("parent").agg(F.array(*columns).alias("c")).select("parent", smooth("c", lit(prior)).alias("p"))
    parents = parents.withColumn("p", share(F.col("p")))
    hosts = hosts.join(parents, "parent").withColumn("q", smooth("c", "p")).select("host", F.transform(share(F.col("q")), lambda x: F.log(x)).alias("host_says"))

    fused = scored.join(declared_as("declared"), "declared", "left").join(declared_as("suffix"), "suffix", "left").join(hosts, "host", "left")
    none = lit([0.0] * n)
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    text = F.transform(F.slice("scores", 1, n), lambda s: s * TEXT_WEIGHT)
    points = add(add(text, F.coalesce("declared_says", none)), add(F.coalesce("suffix_says", none), F.coalesce("host_says", lit([math.log(p) for p in prior]))))
    fused = fused.withColumn("points", points).withColumn("top", F.array_max("points"))
    kept = F.coalesce(F.col("guess") <= n, F.lit(False))
    mass = F.aggregate("points", F.lit(0.0), lambda s, p: s + F.exp(p - F.col("top")))
    language = F.element_at(F.array(*[F.lit(x) for x in languages[:n]]), F.array_position("points", F.col("top")).cast("int"))
    foreign = F.col("guess").isNotNull() & (F.col("declared") != "") & ~F.col("declared").isin([x.lower() for x in languages[:n]])
    return fused.select(*names, F.when(kept, language).alias("language"), F.when(kept, 1 / mass).otherwise(0.0).alias("probability"),
                        (kept | F.coalesce(foreign, F.lit(False))).alias("kept"))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents' own fields as evidence: their declared language, and their source as host."""
    suffix = F.regexp_extract("source", r"\.([^.]+)$", 1)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.lower("lang").alias("declared"),
                       F.when(suffix != "", suffix).alias("suffix"), F.col("source").alias("host"))


def page_evidence(pages: DataFrame, host: Column) -> DataFrame:
    """Pages' text, the language that their markup declares, and their address."""
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    return pages.select("page_id", text.alias("text"), F.when(declared != "", declared).alias("declared"),
                        F.when(host.contains("."), F.substring_index(host, ".", -1)).alias("suffix"), F.when(host != "", host).alias("host"))

"""Document fingerprints that follow edit distance: Order MinHash on words.

A text's k-mers are its pairs of neighbouring words, numbered by occurrence so
that repeats count.  Each numbered k-mer hashes into one of 128 cells and each
cell keeps its smallest.  Two cells form a tuple whose k-mers are put back in
text order and hashed together, so that moving passages changes the signature
as much as replacing words does.  Everything is a built-in array function.

The steps are separate columns that are each used more than once: Spark then
computes them once instead of inlining them into the lambdas that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hearth.llm.common import SPACES

PLACE_BITS, HASH_BITS = 30, 33
CELL_SHIFT = PLACE_BITS + HASH_BITS - 7
DOCS_PER_RANGE, MOST_RANGES = 5_000, 100_000


def _packed(value: Column, place: Column) -> Column:
    """A hash above a place in the text, in one non-negative long that sorts by hash."""
    low = value.bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    return F.shiftleft(low, PLACE_BITS).bitwiseOR(place.cast("long"))


def with_signature(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``, up to 64 longs: a tuple's number above a 24-bit hash of the tuple.

    Null and empty texts have no words and an empty signature.  A last word
    without successor is a k-mer of its own, so one word is enough for one.
    """
    place = F.lit((1 << PLACE_BITS) - 1)
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACES), lambda w: w != "")
    df = df.withColumn("_w", words)
    pairs = F.zip_with("_w", F.slice("_w", 2, F.size("_w")), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_s", F.sort_array(F.transform(pairs, _packed))).drop("_w")
    at = lambda column, i: F.get(F.col(column), i)
    kmer = lambda v: F.shiftright(v, PLACE_BITS)
    first = F.transform("_s", lambda v, i: F.when((i == 0) | (kmer(v) != kmer(at("_s", i - 1))), i))
    df = df.withColumn("_r", F.filter(first, lambda i: i.isNotNull()))
    ends = F.concat(F.slice("_r", 2, F.size("_r")), F.array(F.size("_s")))
    count = F.flatten(F.zip_with("_r", ends, lambda a, b: F.when(b > a, F.sequence(F.lit(0), b - a - 1)).otherwise(F.array(F.lit(0)))))
    numbered = F.zip_with("_s", F.when(F.size("_s") > 0, count).otherwise(F.array().cast("array<int>")),
                          lambda v, n: F.coalesce(_packed(F.xxhash64(kmer(v), n), v.bitwiseAND(place)), F.lit(0)))
    df = df.withColumn("_n", F.sort_array(numbered)).drop("_s", "_r")
    cell = lambda v: F.shiftright(v, CELL_SHIFT)
    df = df.withColumn("_c", F.filter("_n", lambda v, i: (i == 0) | (cell(v) != cell(at("_n", i - 1))))).drop("_n")
    pair = lambda v: F.shiftright(v, CELL_SHIFT + 1)

    def signed(v: Column, i: Column) -> Column:
        other = at("_c", i + 1)
        both = pair(other) == pair(v)
        ordered = F.when(v.bitwiseAND(place) <= other.bitwiseAND(place), F.xxhash64(kmer(v), kmer(other))).otherwise(
            F.xxhash64(kmer(other), kmer(v)))
        tuple_hash = F.when(both, ordered).otherwise(F.xxhash64(kmer(v)))
        begins = (i == 0) | (pair(v) != pair(at("_c", i - 1)))
        return F.when(begins, F.shiftleft(pair(v), 24).bitwiseOR(tuple_hash.bitwiseAND(F.lit((1 << 24) - 1))))

    return df.withColumn(out, F.filter(F.transform("_c", signed), lambda v: v.isNotNull())).drop("_c")


def as_text(signature: Column) -> Column:
    """Eight hexadecimal digits a tuple."""
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of tuples that agree, 0 to 1; two empty signatures are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the document with the next lower id.

    After the last comes the first.  Rows with equal ids follow each other by
    their text's hash; null ids come last.  Ids are cut into ranges that are
    sorted separately; each range also gets the head of the range after it.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    ranges = min(MOST_RANGES, -(-n // DOCS_PER_RANGE)) or 1
    width = (high - low) // ranges + 1 if low is not None else 1
    # In doubles, which hold the distance between any two ids; rounding keeps their order.
    bucket = F.coalesce(F.floor((F.col("doc_id").cast("double") - float(low or 0)) / float(width)), F.lit(-1)).cast("long")
    tie = F.xxhash64("text")
    rows = docs.withColumns({"_bucket": bucket, "_tie": tie})
    heads = docs.select(bucket.alias("_bucket"), "doc_id").groupBy("_bucket").agg(F.max("doc_id").alias("_head"))
    up = W.orderBy("_bucket")  # over one row a range
    heads = heads.select("_head", "_bucket", F.lead("_bucket").over(up).alias("_up"), F.min("_bucket").over(W.partitionBy()).alias("_last"))
    # At most MOST_RANGES rows; null ids have a range of their own.
    heads = F.broadcast(heads.select(F.col("_bucket").alias("_own"), "_head", F.coalesce("_up", "_last").alias("_to")))
    guests = rows.join(heads, (F.col("_bucket") == F.col("_own")) & F.col("doc_id").eqNullSafe(F.col("_head")))
    guests = guests.withColumn("_bucket", F.col("_to")).select(*rows.columns, F.lit(1).alias("_guest"))
    order = W.partitionBy("_bucket").orderBy("_guest", F.desc_nulls_last("doc_id"), "_tie")
    both = rows.withColumn("_guest", F.lit(0)).union(guests)
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("_guest = 0").drop("_guest", "_bucket", "_tie")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs (doc_id, text)`` and of an edited version of each.

    The edited text's last third is the beginning of the next document's text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_signature(rows, "text", "signature"), ["text", "signature"])
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next.text", F.lit(1), third))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "signature",
                       F.col("next.signature").alias("next_signature"))
    rows = with_signature(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_signature")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("signature")).alias("fingerprint"), as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))

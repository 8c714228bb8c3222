"""Word frequencies of free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import words


def word_counts(
    df: DataFrame,
    text: str,
    by: Sequence[str] = (),
    unit: str | None = None,
    unit_count: str = "n_units",
) -> DataFrame:
    """Occurrences of each word per group.

    Words are maximal runs of Unicode letters, lower-cased.  With ``unit``
    (a column identifying a document), ``unit_count`` also counts the
    documents containing the word.  Counting is an aggregation, combined on
    the map side, so frequent words do not pile up in one task.
    """
    exploded = df.select(*by, *([unit] if unit else []), F.explode(words(text)).alias("word"))
    if unit is None:
        return exploded.groupBy(*by, "word").agg(F.count("*").alias("n"))
    per_doc = exploded.groupBy(*by, unit, "word").agg(F.count("*").alias("_n"))
    return per_doc.groupBy(*by, "word").agg(
        F.sum("_n").cast("bigint").alias("n"), F.count("*").alias(unit_count)
    )

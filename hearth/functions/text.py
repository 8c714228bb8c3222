"""Label normalisation and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearth.functions.parse import strip_space

# A word is a maximal run of Unicode letters (general category L).
WORD = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_lower(c: Column | str) -> Column:
    """White space trimmed at both ends, lower-cased; null stays null."""
    return F.lower(strip_space(_col(c)))


def label_key(c: Column | str) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased.

    Two labels that differ only in case or white space get the same key.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def words(c: Column | str) -> Column:
    """Array of lower-cased words; null text gives an empty array."""
    runs = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD), 0)
    return F.transform(runs, lambda w: F.lower(w))

"""Parsing of numbers and years shown as text on listing pages.

Pages show values the way a person typed them: padded with spaces or tabs,
with unit suffixes (万, ㎡), in full-width digits, or as placeholders such
as ``N/A`` and 面议 (negotiable).  Only plain ASCII decimal text is trusted;
everything else becomes null rather than a guess.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space (spaces, tabs, line breaks).
EDGE_SPACE = r"^\s+|\s+$"
# ASCII digits with at most one decimal point, at least one digit.
DECIMAL_TEXT = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
YEAR_TEXT = r"^[0-9]{4}$"


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, EDGE_SPACE, "")


def decimal_text(c: Column | str) -> Column:
    """Trimmed ASCII decimal text as a double, else null."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def year_text(c: Column | str, lo: int | None = None, hi: int | None = None) -> Column:
    """Trimmed four-digit year as an int, else null; optionally range-checked."""
    t = strip_space(c)
    year = F.when(t.rlike(YEAR_TEXT), t.cast("int"))
    if lo is not None and hi is not None:
        year = F.when(year.between(lo, hi), year)
    return year


def positive_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when ``den`` is positive, else null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n / d)

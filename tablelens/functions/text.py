"""Text helpers that treat whitespace the Unicode way (Java's ``\\s`` alone does not)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.split()/str.strip() see it.
WS = r"[\s\p{Z}\u0085\u001c-\u001f]"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def quoted(name: str) -> Column:
    """Column reference for any column name, dots, spaces and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_ws(x: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(_c(x), rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(x: Column | str) -> Column:
    """Turn every run of Unicode whitespace into one space and trim."""
    return trim_ws(F.regexp_replace(_c(x), rf"(?U){WS}+", " "))


def is_blank(x: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    x = _c(x)
    return x.isNull() | (trim_ws(x) == "")


def normalize_name(x: Column | str) -> Column:
    """Column name as the naming rules see it: trimmed, lower-cased, '-' and ' ' as '_'."""
    return F.translate(F.lower(trim_ws(x)), "- ", "__")

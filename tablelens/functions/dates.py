"""Date-text recognition with an explicit list of layouts (never a bare cast)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.text import WS, trim_ws
from tablelens.settings import DATE_FORMATS

DATE_PREFIX = r"^\d{4}[-/]\d{1,2}[-/]\d{1,2}"


def _shape(layout: str) -> str:
    """Pattern that every text read by ``layout`` matches; it tells numbers and words from dates at little cost."""
    fields = re.sub("'[^']*'", "", layout)
    if re.search(r"MMM|[\[\]]|(?![yMdHms])[A-Za-z]", fields):   # names or optional parts
        return ".*"
    parts = re.findall(r"'([^']*)'|([A-Za-z]+)|([^A-Za-z'])", layout)
    return "".join(r"[+-]?\d+" if field else re.escape(quoted or sign) for quoted, field, sign in parts)


def parse_date_text(x: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Timestamp of the first layout that reads the trimmed text whole, else null."""
    x = F.col(x) if isinstance(x, str) else x
    t = trim_ws(x)
    shapes = "|".join(_shape(f) for f in formats)
    return F.when(x.rlike(rf"(?iUs)^{WS}*(?:{shapes}){WS}*$"), F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats]))


def looks_date_like(x: Column | str) -> Column:
    """Text that starts like ``2024-1-5`` or ``2024/01/05``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.coalesce(x.rlike(DATE_PREFIX), F.lit(False))

"""Column-expression helpers. All are built from ``pyspark.sql.functions`` and stay in codegen."""

from tablelens.functions.numbers import double_text, py_round, share_text
from tablelens.functions.text import collapse_ws, normalize_name, trim_ws, is_blank
from tablelens.functions.dates import parse_date_text, looks_date_like

__all__ = [
    "double_text", "py_round", "share_text", "collapse_ws", "normalize_name",
    "trim_ws", "is_blank", "parse_date_text", "looks_date_like",
]

"""Number rendering and rounding that agree with how the rules are specified.

Rates are rounded half-to-even on the exact binary value of the double, and floats
are shown as the shortest text that reads back to the same value. Spark's ``bround``
decides ties on the decimal text of the double instead, and its string cast switches
to E-notation at 1e7, so both are corrected here with plain column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, Dekker's constant for splitting a double


def py_round(x: Column | str, digits: int) -> Column:
    """Round half-to-even on the exact binary value of ``x`` (Python's ``round``)."""
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    scale = 2 * 10 ** digits            # exact small integer
    t = x * F.lit(float(scale))
    k = F.round(t)                      # nearest integer to 2 * 10**d * x
    is_odd = F.pmod(k, F.lit(2.0)) == F.lit(1.0)
    # The decimal tie k / scale is represented by exactly this double?
    is_tie = is_odd & ((k / F.lit(float(scale))) == x)
    # Exact sign of (x * scale - k), via Dekker's error-free product.
    c = F.lit(_SPLITTER) * x
    hi = c - (c - x)
    lo = x - hi
    p = x * F.lit(float(scale))
    err = (hi * F.lit(float(scale)) - p) + lo * F.lit(float(scale))
    diff = (p - k) + err
    tie_result = (
        F.when(diff > 0, (k + 1) / 2 / F.lit(float(10 ** digits)))
        .when(diff < 0, (k - 1) / 2 / F.lit(float(10 ** digits)))
        .otherwise(F.bround(x, digits))
    )
    return (
        F.when(x.isNull() | F.isnan(x), x)
        .when(is_tie, tie_result)
        .otherwise(F.bround(x, digits))
    )


def double_text(x: Column | str) -> Column:
    """Shortest round-trip text of a double, laid out as Python prints floats.

    ``72.5``, ``310.0``, ``12345678.0``, ``0.00015``, ``1e+16``, ``1.5e-05``.
    Spark's decimal cast of a double starts from the shortest digits, so the plain
    range only needs trailing zeros removed; outside it the exponent is reformatted.
    """
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    a = F.abs(x)
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    s = x.cast("string")
    mant = F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", "")
    e = F.substring_index(s, "E", -1).cast("int")
    sci = F.concat(
        mant, F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(e).cast("string"), 2, "0"),
    )
    return (
        F.when(x.isNull() | F.isnan(x), F.when(x.isNull(), F.lit(None)).otherwise(F.lit("nan")))
        .when(x == 0.0, F.lit("0.0"))
        .when(a == float("inf"), F.when(x > 0, F.lit("inf")).otherwise(F.lit("-inf")))
        .when((a >= 1e-4) & (a < 1e16), plain)
        .otherwise(sci)
    )


def share_text(x: Column | str, digits: int = 1) -> Column:
    """A share as percent text with ``digits`` decimals, e.g. ``12.5%``."""
    x = F.col(x) if isinstance(x, str) else x
    return F.concat(F.format_string(f"%.{digits}f", x * 100.0), F.lit("%"))

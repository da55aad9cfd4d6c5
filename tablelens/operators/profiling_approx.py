"""Column overview with approximate distinct counts, for tables too large for exact counts.

Distinct counts come from HyperLogLog++ sketches (``approx_count_distinct``), which merge
across partitions without shuffling values. Columns whose sketch reports few values are
counted exactly, since a small exact count is cheap and a sketch may be off by one there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.numbers import py_round
from tablelens.operators.profiling import KEYS, TableProfile


def approximate_overview(tp: TableProfile, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Same columns as ``TableProfile.overview``; unique counts within about ``rsd`` relative error."""
    cells = tp.cells
    approx = cells.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("non_null"),
        F.approx_count_distinct("text", rsd).alias("u_approx"),
    )
    small = approx.where(F.col("u_approx") <= exact_below).select(*KEYS)
    exact = (cells.join(small, KEYS, "left_semi").groupBy(*KEYS, "text").agg(F.lit(1).alias("one"))
             .groupBy(*KEYS).agg(F.count(F.lit(1)).alias("u_exact")))
    stats = approx.join(exact, KEYS, "left").select(
        *KEYS, "non_null", F.coalesce(F.col("u_exact"), F.col("u_approx")).alias("u"))
    n = F.col("n")
    missing = (n - F.coalesce(F.col("non_null"), F.lit(0))).cast("long")
    u = F.coalesce(F.col("u"), F.lit(0)).cast("long")
    denom = F.greatest(n, F.lit(1)).cast("double")
    return (
        tp.columns.join(tp.counts, "dataset_id").join(stats, KEYS, "left")
        .select("dataset_id", "col_pos", "column", "dtype", "n", missing.alias("missing_count"),
                py_round(missing / denom, 4).alias("missing_rate"), u.alias("unique_count"),
                py_round(u / denom, 4).alias("unique_rate"))
    )

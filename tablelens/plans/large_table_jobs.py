"""Jobs over tables that are very wide or that keep growing, each ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import correlation
from tablelens.operators.growing import add_load, overview_after_loads
from tablelens.session import new_work_dir
from tablelens.sources.tables import load


def closest_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For each position of the stored vectors, the other position that moves with it most closely."""
    vectors = load(spark, folder, "embeddings").select("embedding")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0   # one number
    position = F.sequence(F.lit(0), F.lit(max(width, 1) - 1))
    numbers = F.transform(position, lambda i: F.get("embedding", i).cast("double"))
    found = correlation.column_correlations(vectors.select(F.lit("embeddings").alias("dataset_id"), numbers.alias("numbers")))
    return correlation.closest_columns(found).select(
        F.col("x").alias("position"), F.col("y").alias("closest"), F.col("r").alias("correlation"), F.col("n").alias("rows"))


def overview_of_growing_table(spark: SparkSession, folder: str) -> DataFrame:
    """Column overview of the order lines after each yearly load; rows without a ship date come first, as load 0.

    The last load runs twice, as after a broken run, and is still counted once.
    """
    lines = load(spark, folder, "lineitem")
    year = F.coalesce(F.year("l_shipdate"), F.lit(0))
    years = sorted(r[0] for r in lines.select(year).distinct().collect())   # one row per year
    store = new_work_dir(spark, "growing-overview")
    for y in years + years[-1:]:
        start, end = (F.make_date(F.lit(x), F.lit(1), F.lit(1)) for x in (y, y + 1))
        shipped = F.col("l_shipdate")
        add_load(lines.where((shipped >= start) & (shipped < end) if y else shipped.isNull()), store, y)
    return overview_after_loads(spark, store).select("load", "column", "rows", "missing_count", "distinct_values")

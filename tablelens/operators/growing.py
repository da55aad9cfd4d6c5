"""Column overview of a table that grows load by load, without reading earlier loads again.

Each load leaves one small row per column: its row and missing counts, and a HyperLogLog sketch of
its distinct values. Sketches merge, so the overview after any load comes from these rows alone.
A load that runs again replaces what it left before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tablelens.functions.text import quoted
from tablelens.streaming.common import attempt_id, read_batches

#: Base-2 logarithm of the sketch's registers: a standard error of 0.8%.
SKETCH_SIZE = 14
STORED = "column string, position int, rows bigint, missing_count bigint, sketch binary, batch_id int"


def _comparable(name: str, kind: T.DataType) -> Column:
    """The column in a type that sketches take: NaN is missing, 0.0 and -0.0 are one value."""
    c = quoted(name)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c + F.lit(0.0)).cast("string")
    if isinstance(kind, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.when(c.isNotNull(), F.to_json(F.struct(c)))
    return c if isinstance(kind, T.BinaryType) else c.cast("string")


def add_load(rows: DataFrame, store: str, load: int) -> None:
    """Summarise the rows of one load under ``store``; the same load again takes the place of the first."""
    # Numbered names, since a header may hold any character.
    values = rows.select(*(_comparable(f.name, f.dataType).alias(f"c{i}") for i, f in enumerate(rows.schema.fields)))
    figures = values.agg(F.count(F.lit(1)).alias("rows"), F.array(*(
        F.struct(F.lit(name).alias("column"), F.lit(i).alias("position"), F.count(f"c{i}").alias("present"),
                 F.hll_sketch_agg(f"c{i}", F.lit(SKETCH_SIZE)).alias("sketch"))
        for i, name in enumerate(rows.columns))).alias("columns"))
    (figures.select("rows", F.inline("columns"))
     .select("column", "position", "rows", (F.col("rows") - F.col("present")).alias("missing_count"), "sketch")
     .write.parquet(f"{store}/batch_id={load}/attempt={attempt_id()}"))


def overview_after_loads(spark: SparkSession, store: str) -> DataFrame:
    """``load, column, position, rows, missing_count, distinct_values`` of all rows up to each load.

    Distinct counts are estimates, nearly always within 3% and exact for a few values. A column
    that first came with a later load has no row before it, and counts as missing in loads without it.
    """
    stored = read_batches(spark, store, STORED).where("rows > 0")
    loads = stored.groupBy(F.col("batch_id").alias("load")).agg(F.max("rows").alias("load_rows"))
    so_far = loads.alias("a").join(F.broadcast(loads.alias("b")), F.expr("b.load <= a.load")).groupBy("a.load").agg(
        F.sum("b.load_rows").alias("all_rows"))
    merged = (stored.join(F.broadcast(loads), F.expr("batch_id <= load")).groupBy("load", "column")
              .agg(F.max_by("position", "batch_id").alias("position"), F.sum(F.col("rows") - F.col("missing_count")).alias("present"),
                   F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_values")))
    return merged.join(F.broadcast(so_far), "load").select(
        "load", "column", "position", F.col("all_rows").alias("rows"), (F.col("all_rows") - F.col("present")).alias("missing_count"),
        "distinct_values")

"""Reading tables with a stable row order.

Several rules look at the "first" values of a column, so a table read from files
carries ``_ord``, its place in file order (files sorted by path, rows by their index
inside the file). By default ``_ord`` is the pair ``(file_path, row_index)`` taken from
the scan's metadata, which orders rows at no extra cost. Jobs that print 0-based row
numbers ask for ``dense=True``: per-file row counts and a running offset over the file
list then give exact positions, still without a global sort or a single-task window
over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.text import quoted

ORD = "_ord"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", dense: bool = False) -> DataFrame:
    """Read a table and add ``_ord``: (file, row) order, or the 0-based position with ``dense``."""
    raw = spark.read.format(fmt).load(path)
    if not dense:
        return raw.withColumn(ORD, F.struct(F.col("_metadata.file_path").alias("file"),
                                            F.col("_metadata.row_index").alias("row")))
    base = raw.withColumn("_file", F.col("_metadata.file_path")).withColumn("_rix", F.col("_metadata.row_index"))
    return with_file_order(base, "_file", "_rix").drop("_file", "_rix")


def with_file_order(df: DataFrame, file_col: str, index_col: str) -> DataFrame:
    """Add ``_ord`` from a file name and a position inside the file.

    The per-file count table has one row per file, so it is bounded by the file
    listing the driver already holds; it is broadcast to the scan.
    """
    per_file = df.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(file_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        df.join(F.broadcast(offsets), file_col, "left")
        .withColumn(ORD, (F.col("_off") + F.col(index_col)).cast("long"))
        .drop("_off")
    )


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str, ordered: bool = False, dense: bool = False) -> DataFrame:
    """Load the table ``name`` from ``folder``; with ``ordered`` it carries ``_ord`` (see ``read_table``)."""
    path = table_path(folder, name)
    if ordered:
        return read_table(spark, path, dense=dense)
    return spark.read.parquet(path)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN in float columns by null, as missing values are treated alike."""
    exprs = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if f.dataType.typeName() in ("double", "float"):
            exprs.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).cast(f.dataType).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)

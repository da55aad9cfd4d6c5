"""Row sets: many tables in one DataFrame.

A row set holds one row per table row: ``dataset_id``, ``_ord`` (row position used
wherever "first" values matter) and ``vals``, an array with one
``struct<kind, text, num>`` per column in column order. ``kind`` is ``int``,
``float``, ``bool``, ``string``, ``ts`` or ``other``, or null for a missing value;
``text`` is the value as text and ``num`` its numeric value for number kinds.

Both a typed DataFrame and the catalogue of stored JSON rows become row sets, so
every rule downstream is written once and runs over all tables in a single job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import quoted
from pyspark.sql import types as T

from tablelens.functions.numbers import double_text
from tablelens.sources.tables import ORD

INT_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
NUMERIC_DTYPES = INT_TYPES + FLOAT_TYPES

# Stored rows of a dataset that stay together when they are exchanged.
ROWS_PER_BLOCK = 10_000

CELL = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
])


@dataclass(frozen=True)
class RowSet:
    """Rows of one or many tables plus their column list.

    ``columns`` has ``dataset_id, col_pos (1-based), column, dtype``; ``dtype`` is null
    when it must be inferred from the values (stored JSON rows).
    """

    rows: DataFrame
    columns: DataFrame
    typed: bool


def _kind_of(dt: T.DataType) -> str:
    name = dt.simpleString()
    if name in INT_TYPES:
        return "int"
    if name in FLOAT_TYPES or isinstance(dt, T.DecimalType):
        return "float"
    if isinstance(dt, T.BooleanType):
        return "bool"
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "ts"
    return "other"


def _typed_cell(name: str, dt: T.DataType) -> Column:
    c = quoted(name)
    kind = _kind_of(dt)
    if kind == "float":
        c = F.when(F.isnan(c), F.lit(None)).otherwise(c).cast("double")
        text, num = double_text(c), c
    elif kind == "int":
        text, num = c.cast("string"), c.cast("double")
    elif kind == "bool":
        text, num = F.lower(c.cast("string")), F.lit(None).cast("double")
    elif kind in ("string", "ts"):
        text, num = c.cast("string"), F.lit(None).cast("double")
    elif isinstance(dt, T.BinaryType):
        text, num = F.base64(c), F.lit(None).cast("double")
    else:
        text, num = F.to_json(c), F.lit(None).cast("double")
    return F.when(c.isNull(), F.lit(None).cast(CELL)).otherwise(
        F.struct(F.lit(kind).alias("kind"), text.alias("text"), num.alias("num"))
    )


def from_dataframe(df: DataFrame, dataset_id: str, order_col: str = ORD) -> RowSet:
    """Row set of a single typed table. ``order_col`` (any orderable type) gives table order."""
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if f.name != order_col]
    rows = df.select(
        F.lit(dataset_id).alias("dataset_id"),
        F.col(order_col).alias(ORD),
        F.array(*[_typed_cell(f.name, f.dataType) for f in fields]).alias("vals"),
    )
    columns = spark.createDataFrame(
        [(dataset_id, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "dataset_id string, col_pos int, column string, dtype string",
    )
    return RowSet(rows, columns, typed=True)


def union_row_sets(*sets: RowSet) -> RowSet:
    """Many typed tables, each with columns and a row order of its own, as one row set.

    Orders are only compared within a table, so each kind of order gets a field that is null
    elsewhere. Tables need different dataset ids.
    """
    if not all(s.typed for s in sets):
        raise ValueError("only typed tables can be put together")
    kinds = list(dict.fromkeys(s.rows.schema[ORD].dataType.simpleString() for s in sets))

    def order(own: str) -> Column:
        return F.struct(*(F.when(F.lit(k == own), F.col(ORD) if k == own else F.lit(None)).cast(k).alias(f"order{i}")
                          for i, k in enumerate(kinds)))

    rows = [s.rows.withColumn(ORD, order(s.rows.schema[ORD].dataType.simpleString())) if len(kinds) > 1 else s.rows for s in sets]
    return RowSet(reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, [s.columns for s in sets]), typed=True)


def _variant_cell(x: Column) -> Column:
    """Cell struct from ``struct<t: type name, v: variant>`` (the type is computed once per value)."""
    t, v = x["t"], x["v"]
    kind = (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("bool"))
        .otherwise(F.lit("other"))
    )
    text = F.when(t == "STRING", v.cast("string")).otherwise(F.to_json(v))
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    num = F.when(numeric, F.to_json(v).cast("double"))
    return F.when(kind.isNull(), F.lit(None).cast(CELL)).otherwise(
        F.struct(kind.alias("kind"), text.alias("text"), num.alias("num"))
    )


def _with_header(dataset_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """dataset_id, row_index, row_data, columns: the newest row per row index with its dataset's column names.

    Rows are exchanged once, in blocks of a dataset, for both finding the newest and joining the names. A
    join on the dataset alone would exchange and sort all text again, a huge dataset's in one task.
    """
    block = F.coalesce(F.floor(F.col("row_index") / ROWS_PER_BLOCK), F.lit(0)).alias("block")
    blocks = dataset_rows.select("dataset_id", block).distinct()
    headers = blocks.join(registry.select(F.col("id").alias("dataset_id"), "columns"), "dataset_id")
    latest = (dataset_rows.select("dataset_id", block, "row_index", "id", "row_data").repartition("dataset_id", "block")
              .groupBy("dataset_id", "block", "row_index").agg(F.max_by("row_data", "id").alias("row_data")))
    return latest.join(headers, ["dataset_id", "block"])


def from_stored(dataset_rows: DataFrame, registry: DataFrame) -> RowSet:
    """Row set of every stored dataset: the newest row per row index, registry column order.

    A value is the JSON value under the exact column name; an absent key and JSON null
    are both missing. Datasets without a registry row are left out.
    """
    parsed = _with_header(dataset_rows, registry).select(
        "dataset_id",
        F.col("row_index").alias(ORD),
        "columns",
        F.from_json("row_data", "map<string,variant>").alias("m"),
    )
    typed = F.transform("columns", lambda c: F.struct(
        F.schema_of_variant(F.element_at(F.col("m"), c)).alias("t"), F.element_at(F.col("m"), c).alias("v")))
    rows = parsed.select("dataset_id", ORD, F.transform(typed, _variant_cell).alias("vals"))
    columns = registry.select(
        F.col("id").alias("dataset_id"),
        F.posexplode("columns").alias("p", "column"),
    ).select("dataset_id", (F.col("p") + 1).cast("int").alias("col_pos"), "column",
             F.lit(None).cast("string").alias("dtype"))
    return RowSet(rows, columns, typed=False)


def restrict(rs: RowSet, dataset_ids: DataFrame) -> RowSet:
    """Keep only the datasets listed in ``dataset_ids`` (one column ``dataset_id``)."""
    return RowSet(
        rs.rows.join(dataset_ids, "dataset_id", "left_semi"),
        rs.columns.join(dataset_ids, "dataset_id", "left_semi"),
        rs.typed,
    )

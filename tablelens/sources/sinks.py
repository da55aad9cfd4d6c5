"""Writers: JSON records, stored-row snapshots, CSV and JSON Lines folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import quoted

from tablelens.sources.tables import ORD, nan_to_null

JSON_OPTS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_records(df: DataFrame, order_col: str = ORD) -> DataFrame:
    """Each row as one JSON object (every column a key, null and NaN as null), keeping ``order_col``."""
    cols = [c for c in df.columns if c != order_col]
    clean = nan_to_null(df.select(order_col, *[quoted(c) for c in cols]))
    body = F.to_json(F.struct(*[quoted(c) for c in cols]), JSON_OPTS)
    return clean.select(order_col, body.alias("json"))


def snapshot_rows(df: DataFrame, dataset_id: str, order_col: str = ORD) -> DataFrame:
    """Rows as stored under ``dataset_id``: 0-based row_index in table order, JSON row_data."""
    rec = json_records(df, order_col)
    return rec.select(F.lit(dataset_id).alias("dataset_id"), F.col(order_col).cast("long").alias("row_index"),
                      F.col("json").alias("row_data"))


def write_csv_folder(df: DataFrame, path: str) -> DataFrame:
    """Write a header line in every file with RFC 4180 quoting; return the folder read back."""
    (df.write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    # Nulls are written as bare empty fields and empty strings as "". Reading with a null
    # marker that never occurs keeps the two apart: bare empty fields come back null.
    return (df.sparkSession.read.schema(df.schema)
            .option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .csv(path))


def write_jsonl_folder(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per line (non-ASCII kept as characters); return the folder read back."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    return df.sparkSession.read.schema(df.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def write_lines(lines: DataFrame, column: str, path: str) -> None:
    """Write a text column as line-delimited files."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)

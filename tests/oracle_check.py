"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["subscribers", "datasets", "dataset_rows", "analysis_reports", "questions", "model_replies",
          "upload_files", "reupload_rows", "knowledge_files"]


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, names, duck_rows):
    a = sorted((tuple(_norm(r[n]) for n in names) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    return a == b, a[:3], b[:3]

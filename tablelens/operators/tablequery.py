"""Screening and running model-written SQL against one table, read-only.

Statements run in a separate session where the table is the only view (``dataset``),
reading files by path is switched off and double-quoted names are identifiers. The
word list is a guard against mistakes, not a sandbox; calls that reach into the JVM
(``reflect``, ``java_method``, script ``TRANSFORM``) are refused before planning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.sqltext import extract_sql, reaches_outside, screen_reason
from tablelens.session import new_work_dir

#: Statements that run side by side, so that small ones need not wait for a long one.
AT_ONCE = 8


def extracted(replies: DataFrame) -> DataFrame:
    """reply_id, question_id, sql."""
    return replies.select("reply_id", "question_id", extract_sql(F.col("text")).alias("sql"))


def screened(replies: DataFrame) -> DataFrame:
    """reply_id, question_id, sql, verdict, reason."""
    e = extracted(replies).withColumn("reason", screen_reason(F.col("sql")))
    return e.select("reply_id", "question_id", "sql",
                    F.when(F.col("reason").isNull(), "allowed").otherwise("refused").alias("verdict"), "reason")


def refusal_summary(screen: DataFrame) -> DataFrame:
    """reason ('allowed' for allowed statements), replies, share."""
    total = screen.count()   # one number: all replies
    return screen.groupBy(F.coalesce(F.col("reason"), F.lit("allowed")).alias("reason")).agg(
        F.count(F.lit(1)).alias("replies")).withColumn("share", F.col("replies") / F.lit(float(max(total, 1))))


def query_session(spark: SparkSession, table: DataFrame | None = None, table_path: str | None = None) -> SparkSession:
    """A separate session holding only the view ``dataset``, with path reads disabled."""
    s = spark.newSession()
    s.conf.set("spark.sql.runSQLOnFiles", "false")
    s.conf.set("spark.sql.ansi.doubleQuotedIdentifiers", "true")
    if table_path is not None:
        s.read.parquet(table_path).createOrReplaceTempView("dataset")
    elif table is not None:
        name = "table_query_source"
        table.createOrReplaceGlobalTempView(name)
        s.table(f"global_temp.{name}").createOrReplaceTempView("dataset")
    return s


def run_statement(session: SparkSession, sql: str, max_rows: int = 500) -> tuple[str, list[Row], bool, str | None]:
    """(status, rows, truncated, error) for one screened statement.

    At most ``max_rows + 1`` rows are computed, with all their columns, so that a failing
    expression counts as an error even where only the number of rows is wanted.
    """
    if reaches_outside(sql):
        return "error", [], False, "the statement reaches outside the table it was given"
    try:
        rows = session.sql(sql).limit(max_rows + 1).collect()
        return "ok", rows[:max_rows], len(rows) > max_rows, None
    except Exception as e:  # any planning or runtime failure is reported as a value
        return "error", [], False, f"{type(e).__name__}: {e}"


def table_query(spark: SparkSession, replies: DataFrame, table_path: str, max_rows: int = 500) -> DataFrame:
    """reply_id, status, rows_returned, truncated, error for every reply.

    Each distinct allowed statement is planned and run once, several at a time (statements repeat a lot);
    the outcome is joined back to every reply carrying it.
    """
    sc = screened(replies)
    distinct = [r["sql"] for r in sc.where(F.col("verdict") == "allowed").select("sql").distinct().collect()]
    session = query_session(spark, table_path=table_path)

    def outcome(sql: str) -> tuple:
        status, rows, truncated, error = run_statement(session, sql, max_rows)
        return sql, status, len(rows), truncated, error

    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes = list(pool.map(outcome, distinct))
    schema = "sql string, status string, rows_returned bigint, truncated boolean, error string"
    res = spark.createDataFrame(outcomes, schema)
    allowed = sc.where(F.col("verdict") == "allowed").join(res, "sql", "left").select(
        "reply_id", "status", "rows_returned", "truncated", "error")
    refused = sc.where(F.col("verdict") == "refused").select(
        "reply_id", F.lit("refused").alias("status"), F.lit(0).cast("long").alias("rows_returned"),
        F.lit(False).alias("truncated"), F.col("reason").alias("error"))
    return allowed.unionByName(refused)


def statement_rows(spark: SparkSession, replies: DataFrame, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All result rows of each distinct allowed statement, and the statements that failed.

    The first table has ``sql, row_data`` (a JSON object per row, nulls included), the second
    ``sql, error``. Each result is written by the executors to its own new folder; none passes
    through the driver.
    """
    allowed = screened(replies).where(F.col("verdict") == "allowed").select("sql").distinct()
    session = query_session(spark, table=table)

    def write_rows(sql: str) -> tuple[str | None, str | None]:
        """The folder with the statement's rows, or why it has none."""
        if reaches_outside(sql):
            return None, "the statement reaches outside the table it was given"
        path = new_work_dir(spark, "statement-rows")
        try:
            found = session.sql(sql)
            body = F.to_json(F.struct(*[found[i] for i in range(len(found.columns))]), {"ignoreNullFields": "false"})
            found.select(F.lit(sql).alias("sql"), body.alias("row_data")).write.parquet(path)
            return path, None
        except Exception as e:  # any planning or runtime failure is reported as a value
            return None, f"{type(e).__name__}: {e}"

    statements = [r["sql"] for r in allowed.collect()]
    with ThreadPoolExecutor(AT_ONCE) as pool:
        outcomes = list(pool.map(write_rows, statements))
    written = [path for path, _ in outcomes if path]
    failed = [(sql, error) for sql, (_, error) in zip(statements, outcomes) if error]
    schema = "sql string, row_data string"
    rows = spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
    return rows, spark.createDataFrame(failed, "sql string, error string")

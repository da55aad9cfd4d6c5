"""Jobs over one uploaded customer table (``subscribers``) in a folder of Parquet tables.

Each job takes ``(spark, folder)`` and returns a DataFrame. They show how a team runs the
library on one table: profile it, list its quality issues, plan and compute charts,
write insights and reports, export it, and run the typical ad-hoc queries on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.text import quoted
from tablelens.operators.localize import localize_findings
from tablelens.operators.profiling import KEYS, corrected_types
from tablelens.plans.workflow import Analysis, analyze_table
from tablelens.session import new_work_dir
from tablelens.sources.sinks import json_records, write_csv_folder
from tablelens.sources.tables import ORD, load, nan_to_null

TABLE = "subscribers"


def subscribers(spark: SparkSession, folder: str, dense: bool = False) -> DataFrame:
    """The customer table with its file order ``_ord`` (0-based positions with ``dense``)."""
    return load(spark, folder, TABLE, ordered=True, dense=dense)


def analysis(spark: SparkSession, folder: str, language: str = "en", approximate: bool = False) -> Analysis:
    """The full analysis of the customer table."""
    return analyze_table(subscribers(spark, folder), TABLE, language=language, approximate=approximate)


def _of_columns(spark: SparkSession, folder: str, *columns: str) -> Analysis:
    """The analysis of a few columns; the others are not even read."""
    return analyze_table(subscribers(spark, folder).select(ORD, *map(quoted, columns)), TABLE)


def _col_keys(a: Analysis, column: str) -> DataFrame:
    return a.tp.columns.where(F.col("column") == column).select(*KEYS)


# ---- summary and profile ------------------------------------------------------------

def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, missing cells, duplicate rows and estimated size of the table."""
    return analysis(spark, folder).summary.drop("dataset_id")


def column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Type, missing and distinct counts and rates of every column."""
    return analysis(spark, folder).tp.overview.select(
        "column", F.col("col_pos").alias("position"), "dtype", "missing_count", "missing_rate",
        "unique_count", "unique_rate")


def approx_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The column overview with sketch-based distinct counts."""
    from tablelens.operators.profiling_approx import approximate_overview
    a = analysis(spark, folder)
    return approximate_overview(a.tp).select(
        "column", F.col("col_pos").alias("position"), "dtype", "missing_count", "missing_rate",
        "unique_count", "unique_rate")


def example_values(spark: SparkSession, folder: str) -> DataFrame:
    """The first three distinct values of every column."""
    return analysis(spark, folder).profile.select("column", "example_values")


def detect_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns look like a prediction target."""
    return analysis(spark, folder).tp.detectors.select("column", "unique_count", "is_target")


def detect_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns look like identifiers."""
    return analysis(spark, folder).tp.detectors.select("column", "is_identifier")


def detect_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Date hint and parse rates of every column's leading values."""
    return analysis(spark, folder).tp.detectors.select("column", "hint_rate", "parse_rate", "is_datetime")


def detect_numeric_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Which numeric columns have so few values that they act as categories."""
    from tablelens.operators.profiling import is_numeric_dtype
    d = analysis(spark, folder).tp.detectors
    return d.where(is_numeric_dtype(F.col("dtype"))).select("column", "is_low_cardinality")


def detect_text(spark: SparkSession, folder: str) -> DataFrame:
    """Which string columns hold free text."""
    d = analysis(spark, folder).tp.detectors
    return d.where(F.col("dtype") == "string").select("column", "mean_length", "is_text")


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """Semantic type and analysis role of every column."""
    return analysis(spark, folder).profile.select(
        "column", F.col("col_pos").alias("position"), "dtype", "missing_count", "missing_rate", "unique_count",
        "unique_rate", "smart_type", "analysis_role", "reason", "example_values")


def feature_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns per semantic type."""
    return analysis(spark, folder).tp.feature_type_counts().select(
        F.col("rank").cast("int").alias("rank"), "smart_type", "count")


# ---- quality ----------------------------------------------------------------------------

def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated-rows issue, if any."""
    return analysis(spark, folder).qc.duplicate_rows.select("issue_type", "scope", "column", "severity", "affected", "rate")


def missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """One issue per column with missing values."""
    return analysis(spark, folder).qc.missing_values.select(
        "issue_type", "column", "severity", "affected", "rate", "recommendation")


def constant_field(spark: SparkSession, folder: str) -> DataFrame:
    """Columns holding a single value."""
    return analysis(spark, folder).qc.constant_field.select("issue_type", "column", "severity", "value", "affected")


def identifier_field(spark: SparkSession, folder: str) -> DataFrame:
    """Columns classified as identifiers."""
    return analysis(spark, folder).qc.identifier_field.select("issue_type", "column", "severity", "affected", "rate")


def high_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Category or text columns with mostly distinct values."""
    return analysis(spark, folder).qc.high_cardinality.select("issue_type", "column", "severity", "affected", "rate")


def numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """IQR outlier issues of the numerical columns."""
    return analysis(spark, folder).qc.numeric_outliers.select(
        "issue_type", "column", "severity", "affected", "rate", "lower", "upper")


def target_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Target columns whose smallest class is under-represented."""
    return analysis(spark, folder).qc.target_imbalance.select(
        "issue_type", "column", "severity", "classes", "min_share", "max_share")


def quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality issue in severity, type and column order."""
    return analysis(spark, folder).issues.select(
        "position", "severity", "issue_type", "scope", "column", "affected", "rate", "metric", "details",
        "recommendation")


def reanalyze_with_corrections(spark: SparkSession, folder: str, types: dict[str, str] | None = None) -> DataFrame:
    """Quality issues after a person has set the types of columns that were classified wrongly.

    The corrected profile, and the plan and insights that follow from it, are kept in a fresh folder.
    """
    types = types or {"total_charges": "numerical_feature", "promo_code": "categorical_feature"}
    given = corrected_types(spark, {(TABLE, column): t for column, t in types.items()})
    a = analyze_table(subscribers(spark, folder), TABLE, corrections=given)
    out = new_work_dir(spark, "corrected-analysis")
    a.profile.write.parquet(f"{out}/profile")
    a.plan.write.parquet(f"{out}/plan")
    a.insights.write.parquet(f"{out}/insights")
    return a.issues.select("position", "severity", "issue_type", "scope", "column", "affected", "rate")


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Issue, high-issue, missing-column and duplicate counts."""
    return analysis(spark, folder).quality_summary.drop("dataset_id")


def issue_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Issues per type."""
    return analysis(spark, folder).qc.issue_type_counts().drop("dataset_id")


# ---- exploratory analysis ------------------------------------------------------------

def eda_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The recommended analysis plan."""
    return analysis(spark, folder).plan.select("step", "analysis_type", "chart_type", "columns", "title", "rationale")


def histogram(spark: SparkSession, folder: str, column: str = "monthly_charges") -> DataFrame:
    """Binned counts of a numeric column."""
    a = _of_columns(spark, folder, column)
    return a.ex.histogram(_col_keys(a, column)).select("bin_start", "bin_end", "count")


def category_counts(spark: SparkSession, folder: str, column: str = "contract_type") -> DataFrame:
    """Most frequent values of a category column, nulls as 'Missing'."""
    a = _of_columns(spark, folder, column)
    return a.ex.category_counts(_col_keys(a, column)).select("rank", "value", "count")


def target_distribution(spark: SparkSession, folder: str, column: str = "churn") -> DataFrame:
    """Class shares of the target."""
    a = _of_columns(spark, folder, column)
    return a.ex.class_shares(_col_keys(a, column)).select("rank", "class", "count", "share")


def time_trend(spark: SparkSession, folder: str, column: str = "signup_date") -> DataFrame:
    """Rows per month of a date-text column."""
    a = _of_columns(spark, folder, column)
    return a.ex.time_trend(_col_keys(a, column)).select("month", "count")


def target_rate_by_category(spark: SparkSession, folder: str, category: str = "contract_type",
                            target: str = "churn") -> DataFrame:
    """Rows and positive rate of a 0/1 target per category value."""
    a = _of_columns(spark, folder, category, target)
    cols = a.tp.columns
    c = cols.where(F.col("column") == category).select("dataset_id", F.col("col_pos").alias("cat_pos"))
    t = cols.where(F.col("column") == target).select("dataset_id", F.col("col_pos").alias("target_pos"))
    r = a.ex.target_by_category(c.join(t, "dataset_id")).where(F.col("mode") == "rate")
    w = Window.partitionBy("dataset_id").orderBy(F.desc("target_rate"), F.asc("category"))
    return r.select(F.row_number().over(w).cast("int").alias("rank"), "category", "count", "target_rate")


def correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numerical columns."""
    a = analysis(spark, folder)
    sets = (a.profile.where(F.col("smart_type") == "numerical_feature").groupBy("dataset_id")
            .agg(F.collect_list("col_pos").alias("positions")))
    return a.ex.correlations(sets).select("feature_x", "feature_y", "correlation")


def eda_results(spark: SparkSession, folder: str) -> DataFrame:
    """The data behind every step of the analysis plan."""
    return analysis(spark, folder).ex.results().select("step", "analysis_type", "x", "series", "value")


# ---- insights and reports -------------------------------------------------------------

def quality_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Insights on the leading high issues and on columns with missing values."""
    return analysis(spark, folder).ins.quality_insights.drop("dataset_id")


def target_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The insight on the first target's class balance."""
    return analysis(spark, folder).ins.target_insights.drop("dataset_id")


def feature_mix_insight(spark: SparkSession, folder: str) -> DataFrame:
    """The insight counting columns per semantic type."""
    return analysis(spark, folder).ins.feature_mix_insight.drop("dataset_id")


def eda_path_insight(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended analyses per type."""
    return analysis(spark, folder).ins.eda_path_counts.drop("dataset_id")


def insights(spark: SparkSession, folder: str) -> DataFrame:
    """All insights in priority order, with the summary row first."""
    return analysis(spark, folder).insights.drop("dataset_id")


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """Markdown and HTML reports in English and Chinese."""
    a = analysis(spark, folder)
    names = spark.createDataFrame([(TABLE, TABLE)], "dataset_id string, name string")
    en = a.reports(names).select(F.lit("en").alias("language"), "markdown", "html")
    zh = analysis(spark, folder, language="zh").reports(names).select(F.lit("zh").alias("language"), "markdown", "html")
    return en.unionByName(zh)


def localize_findings_zh(spark: SparkSession, folder: str) -> DataFrame:
    """Quality issues and profile of the table with Chinese values, labels and metric text."""
    a = analysis(spark, folder, language="zh")
    iss = a.issues.select("position", "severity", "issue_type", "scope", "column", "metric", "details", "recommendation")
    return localize_findings(iss, "zh")


def analyze_table_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Full analysis of the table; writes every findings table and returns the issues."""
    a = analysis(spark, folder)
    a.write(new_work_dir(spark, "analysis-subscribers"))
    return a.issues.select("position", "severity", "issue_type", "scope", "column", "metric", "details",
                           "affected", "rate")


# ---- export -----------------------------------------------------------------------------

def json_records_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row as a JSON object with its 0-based position."""
    df = subscribers(spark, folder, dense=True)
    return json_records(df).select(F.col(ORD).alias("row_no"), "json")


def snapshot_rows(spark: SparkSession, folder: str, dataset_id: str = "subscribers-snapshot") -> DataFrame:
    """Store the table as JSON rows under ``dataset_id`` (partitioned by dataset) and read them back."""
    from tablelens.sources.sinks import snapshot_rows as snap
    out = new_work_dir(spark, "stored-rows")
    rows = snap(subscribers(spark, folder, dense=True), dataset_id)
    rows.write.mode("append").partitionBy("dataset_id").parquet(out)
    return spark.read.parquet(out).where(F.col("dataset_id") == dataset_id).select("dataset_id", "row_index", "row_data")


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the table as CSV files with headers and read them back."""
    df = load(spark, folder, TABLE)
    out = new_work_dir(spark, "csv-export")
    return write_csv_folder(df, out)


def upsert_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per customer (latest in table order) with the number of copies; written keyed by id."""
    df = subscribers(spark, folder)
    merged = df.groupBy("customer_id").agg(
        F.max_by(F.struct("tenure", "churn", "contract_type", "monthly_charges"), ORD).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    ).select("customer_id", "r.tenure", "r.churn", "r.contract_type", "r.monthly_charges", "copies")
    out = new_work_dir(spark, "subscribers-current")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---- typical ad-hoc queries --------------------------------------------------------------

def query_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows in table order."""
    df = subscribers(spark, folder, dense=True)
    cols = [c for c in df.columns if c != ORD]
    return df.where(F.col(ORD) < 20).select(F.col(ORD).cast("int").alias("row_no"), *cols)


def query_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with tenure over 24 months."""
    return load(spark, folder, TABLE).where(F.col("tenure") > 24).select("customer_id", "tenure", "contract_type", "churn")


def query_group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per contract type, largest first."""
    return (load(spark, folder, TABLE).groupBy("contract_type").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("contract_type")))


def query_group_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly charge per churn class."""
    df = nan_to_null(load(spark, folder, TABLE).select("churn", "monthly_charges"))
    return df.groupBy("churn").agg(F.avg("monthly_charges").alias("avg_charge"))


def query_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest total charges."""
    df = load(spark, folder, TABLE).where(F.col("total_charges").isNotNull() & ~F.isnan("total_charges"))
    top = df.orderBy(F.desc("total_charges"), F.asc("customer_id")).limit(10).select("customer_id", "total_charges")
    w = Window.orderBy(F.desc("total_charges"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_charges")


# ---- reference SQL (DuckDB, tables as views) stating what some jobs return --------------

QUERY_FILTER_SQL = """
SELECT customer_id, tenure, contract_type, churn FROM subscribers WHERE tenure > 24
"""

QUERY_GROUP_COUNT_SQL = """
SELECT contract_type, count(*) AS n FROM subscribers GROUP BY contract_type
ORDER BY n DESC, contract_type ASC NULLS LAST
"""

QUERY_GROUP_AVG_SQL = """
SELECT churn, avg(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END) AS avg_charge
FROM subscribers GROUP BY churn
"""

QUERY_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_charges DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, total_charges
FROM subscribers WHERE total_charges IS NOT NULL AND NOT isnan(total_charges)
ORDER BY total_charges DESC, customer_id ASC LIMIT 10
"""

CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT coalesce(contract_type, 'Missing') AS value, count(*) AS count FROM subscribers GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, value ASC) AS INTEGER) AS rank, value, count
FROM c QUALIFY rank <= 15
"""

TARGET_DISTRIBUTION_SQL = """
WITH c AS (SELECT CAST(churn AS VARCHAR) AS class, count(*) AS count FROM subscribers
           WHERE churn IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, class ASC) AS INTEGER) AS rank, class, count,
       count / sum(count) OVER () AS share
FROM c
"""

TARGET_RATE_BY_CATEGORY_SQL = """
WITH c AS (SELECT contract_type AS category, count(*) AS count, avg(churn) AS target_rate FROM subscribers
           WHERE contract_type IS NOT NULL AND churn IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY target_rate DESC, category ASC) AS INTEGER) AS rank, category, count,
       target_rate
FROM c
"""

DUPLICATE_ROWS_SQL = """
WITH c AS (SELECT count(*) AS n,
                  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)) AS d FROM subscribers)
SELECT 'duplicate_rows' AS issue_type, 'dataset' AS scope, '' AS column,
       CASE WHEN d / n >= 0.1 THEN 'high' ELSE 'medium' END AS severity, d AS affected, round(d / n, 4) AS rate
FROM c WHERE d > 0
"""

COLUMN_OVERVIEW_SQL = """
WITH s AS (
SELECT 'customer_id' AS "column", 1 AS position, 'bigint' AS dtype, count(*) - count(customer_id) AS missing_count, count(DISTINCT customer_id) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'signup_date' AS "column", 2 AS position, 'string' AS dtype, count(*) - count(signup_date) AS missing_count, count(DISTINCT signup_date) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'gender' AS "column", 3 AS position, 'string' AS dtype, count(*) - count(gender) AS missing_count, count(DISTINCT gender) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'age' AS "column", 4 AS position, 'bigint' AS dtype, count(*) - count(age) AS missing_count, count(DISTINCT age) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'tenure' AS "column", 5 AS position, 'bigint' AS dtype, count(*) - count(tenure) AS missing_count, count(DISTINCT tenure) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'monthly_charges' AS "column", 6 AS position, 'double' AS dtype, count(*) - count(CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END) AS missing_count, count(DISTINCT CASE WHEN isnan(monthly_charges) THEN NULL ELSE monthly_charges END) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'total_charges' AS "column", 7 AS position, 'double' AS dtype, count(*) - count(CASE WHEN isnan(total_charges) THEN NULL ELSE total_charges END) AS missing_count, count(DISTINCT CASE WHEN isnan(total_charges) THEN NULL ELSE total_charges END) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'contract_type' AS "column", 8 AS position, 'string' AS dtype, count(*) - count(contract_type) AS missing_count, count(DISTINCT contract_type) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'payment_method' AS "column", 9 AS position, 'string' AS dtype, count(*) - count(payment_method) AS missing_count, count(DISTINCT payment_method) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'internet_service' AS "column", 10 AS position, 'string' AS dtype, count(*) - count(internet_service) AS missing_count, count(DISTINCT internet_service) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'support_note' AS "column", 11 AS position, 'string' AS dtype, count(*) - count(support_note) AS missing_count, count(DISTINCT support_note) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'churn' AS "column", 12 AS position, 'bigint' AS dtype, count(*) - count(churn) AS missing_count, count(DISTINCT churn) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'promo_code' AS "column", 13 AS position, 'string' AS dtype, count(*) - count(promo_code) AS missing_count, count(DISTINCT promo_code) AS unique_count, count(*) AS n FROM subscribers
UNION ALL
SELECT 'source_system' AS "column", 14 AS position, 'string' AS dtype, count(*) - count(source_system) AS missing_count, count(DISTINCT source_system) AS unique_count, count(*) AS n FROM subscribers
)
SELECT "column", CAST(position AS INTEGER) AS position, dtype, missing_count,
       round(missing_count / greatest(n, 1), 4) AS missing_rate, unique_count,
       round(unique_count / greatest(n, 1), 4) AS unique_rate
FROM s
"""

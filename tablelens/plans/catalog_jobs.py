"""Jobs over the catalogue of stored datasets: ``dataset_rows`` (JSON rows) and ``datasets``.

The analysis of every stored dataset runs as one job: rows are parsed once into a row
set keyed by ``dataset_id`` and every rule is a grouped aggregation, so one dataset
holding a large share of all rows spreads over all tasks (by row index, value or
bucket) instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.operators.localize import localize_findings
from tablelens.operators.pages import page_overview, write_pages
from tablelens.operators.rowsets import from_stored, restrict
from tablelens.plans.workflow import Analysis
from tablelens.session import new_work_dir
from tablelens.sources.stored import latest_stored_rows as latest_rows
from tablelens.sources.tables import load


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "dataset_rows")


def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "datasets")


def catalog_analysis(spark: SparkSession, folder: str, approximate: bool = False) -> Analysis:
    """Analysis of every stored dataset of the folder (newest row per row index)."""
    return Analysis(from_stored(_rows(spark, folder), _registry(spark, folder)), approximate=approximate)


# ---- stored rows ----------------------------------------------------------------------

def latest_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per (dataset_id, row_index), written as the current-rows table.

    Files are sorted by (dataset_id, row_index) inside each task, so Parquet row-group
    statistics prune lookups by dataset without one folder per dataset per task.
    """
    out = new_work_dir(spark, "current-rows")
    latest_rows(_rows(spark, folder)).sortWithinPartitions("dataset_id", "row_index") \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("dataset_id", "row_index", "id", "row_data", "versions")


# ---- catalogue analysis ------------------------------------------------------------------

def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profile of every stored dataset, one row per (dataset, column)."""
    return catalog_analysis(spark, folder).profile.select(
        "dataset_id", "column", F.col("col_pos").alias("position"), "dtype", "missing_count", "missing_rate",
        "unique_count", "unique_rate", "smart_type", "analysis_role", "reason", "example_values")


def analyze_stored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Issues of every stored dataset; also writes profile, summary and quality-summary tables."""
    a = catalog_analysis(spark, folder)
    out = new_work_dir(spark, "catalog-analysis")
    # Sorted by dataset, not one folder each: with many datasets the folders would cost more than the analysis.
    a.profile.repartitionByRange("dataset_id").sortWithinPartitions("dataset_id", "col_pos") \
        .write.mode("errorifexists").parquet(f"{out}/profile")
    a.summary.write.mode("errorifexists").parquet(f"{out}/summary")
    catalog_quality(a, _registry(spark, folder)).write.mode("errorifexists").parquet(f"{out}/quality_summary")
    return a.issues.select("dataset_id", "position", "severity", "issue_type", "scope", "column", "affected", "rate")


def catalog_quality(a: Analysis, registry: DataFrame) -> DataFrame:
    """One quality summary per registered dataset; zeros where nothing is stored."""
    ids = registry.select(F.col("id").alias("dataset_id"))
    return ids.join(a.quality_summary, "dataset_id", "left").select(
        "dataset_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("quality_issues", "high_severity", "columns_with_missing", "duplicate_rows")])


def catalog_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Issue counts, high issues, columns with nulls and duplicates for every registered dataset."""
    return catalog_quality(catalog_analysis(spark, folder), _registry(spark, folder))


def catalog_numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """IQR outlier issues of every numerical column of every stored dataset, exact quartiles."""
    return catalog_analysis(spark, folder).qc.numeric_outliers.select(
        "dataset_id", "column", "severity", "affected", "rate", "lower", "upper")


def approx_numeric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The same outlier screening with sketch quartiles, for very large columns."""
    return catalog_analysis(spark, folder, approximate=True).qc.numeric_outliers.select(
        "dataset_id", "column", "severity", "affected", "rate", "lower", "upper")


def catalog_target_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Class count, smallest and largest share and imbalance grade of every target column."""
    return catalog_analysis(spark, folder).qc.target_balance.select(
        "dataset_id", "column", "classes", "min_share", "max_share", "severity")


def catalog_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per month of every date column of every stored dataset."""
    a = catalog_analysis(spark, folder)
    cols = a.profile.where(F.col("smart_type") == "datetime_feature").select("dataset_id", "col_pos", "column")
    return a.ex.time_trend(cols).join(cols, ["dataset_id", "col_pos"]).select("dataset_id", "column", "month", "count")


def catalog_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between the numerical columns of each stored dataset."""
    a = catalog_analysis(spark, folder)
    sets = (a.profile.where(F.col("smart_type") == "numerical_feature").groupBy("dataset_id")
            .agg(F.collect_list("col_pos").alias("positions")).where(F.size("positions") >= 2))
    return a.ex.correlations(sets).select("dataset_id", "feature_x", "feature_y", "correlation")


def catalog_eda_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The recommended analysis plan of every stored dataset."""
    return catalog_analysis(spark, folder).plan.select(
        "dataset_id", "step", "analysis_type", "chart_type", "columns", "title", "rationale")


def empty_field(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of stored datasets that hold no value at all."""
    return catalog_analysis(spark, folder).qc.empty_field.select(
        "dataset_id", "column", "issue_type", "severity", "affected")


def largest_dataset(rows: DataFrame) -> DataFrame:
    """One-row table: the dataset_id with the most stored rows (ties: smallest id)."""
    return (rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("dataset_id")).limit(1).select("dataset_id"))


def hot_dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the dataset with the most stored rows, computed on its own."""
    rows = _rows(spark, folder)
    hot = largest_dataset(rows)
    rs = restrict(from_stored(rows.join(F.broadcast(hot), "dataset_id", "left_semi"), _registry(spark, folder)), F.broadcast(hot))
    return Analysis(rs).profile.select("dataset_id", "column", "dtype", "missing_count", "unique_count",
                                       "smart_type", "example_values")


def target_crosstab(spark: SparkSession, folder: str, category: str = "status", target: str = "fault_class") -> DataFrame:
    """Rows per (category, class) in every stored dataset that has both columns."""
    reg = _registry(spark, folder).where(F.array_contains("columns", category) & F.array_contains("columns", target))
    rs = from_stored(_rows(spark, folder), reg)
    pos = reg.select(F.col("id").alias("dataset_id"),
                     F.array_position("columns", category).cast("int").alias("cp"),
                     F.array_position("columns", target).cast("int").alias("tp"))
    pairs = rs.rows.join(pos, "dataset_id").select(
        "dataset_id", F.col("vals")[F.col("cp") - 1].alias("c"), F.col("vals")[F.col("tp") - 1].alias("t"),
    ).where(F.col("c").isNotNull() & F.col("t").isNotNull())
    counts = pairs.groupBy("dataset_id", F.col("c.text").alias(category), F.col("t.text").alias(target)) \
        .agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("dataset_id").orderBy(F.desc("count"), F.asc(category), F.asc(target))
    return counts.select("dataset_id", F.row_number().over(w).cast("int").alias("rank"), category, target, "count")


# ---- registry and history --------------------------------------------------------------

def _stored_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("stored_row_count"))


def dataset_history(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    """Each owner's newest datasets with registry facts and stored-row counts."""
    reg = _registry(spark, folder)
    w = Window.partitionBy("owner_id").orderBy(F.desc("created_at"), F.asc("id"))
    top = reg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
    counts = _stored_counts(_rows(spark, folder)).withColumnRenamed("dataset_id", "id")
    return top.join(counts, "id", "left").select(
        "owner_id", "rank", "id", "filename", "sheet_name", "file_type", "row_count", "column_count", "created_at",
        F.coalesce("stored_row_count", F.lit(0)).cast("long").alias("stored_row_count"))


def dataset_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered dataset with its stored-row count and latest report."""
    reg = _registry(spark, folder)
    reps = load(spark, folder, "analysis_reports")
    latest = reps.groupBy("dataset_id").agg(F.max(F.struct("created_at", "id")).alias("r")).select(
        F.col("dataset_id").alias("id"), F.col("r.id").alias("latest_report_id"),
        F.col("r.created_at").alias("latest_report_created_at"))
    counts = _stored_counts(_rows(spark, folder)).withColumnRenamed("dataset_id", "id")
    return reg.join(counts, "id", "left").join(latest, "id", "left").select(
        "id", "owner_id", "columns", F.coalesce("stored_row_count", F.lit(0)).cast("long").alias("stored_row_count"),
        "latest_report_id", "latest_report_created_at")


def page_rows(spark: SparkSession, folder: str, offset: int = 1000, limit: int = 100) -> DataFrame:
    """A page of the largest dataset's stored rows in (row_index, id) order."""
    rows = _rows(spark, folder)
    hot = largest_dataset(rows)
    mine = rows.join(F.broadcast(hot), "dataset_id", "left_semi")
    head = mine.orderBy("row_index", "id").limit(offset + limit)
    w = Window.orderBy("row_index", "id")
    return (head.withColumn("position", (F.row_number().over(w) - 1).cast("long"))
            .where(F.col("position") >= offset)
            .select("position", "dataset_id", "row_index", "id", "row_data"))


def catalog_chinese_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Chinese Markdown and HTML report of every stored dataset; return the issues as the reports show them."""
    a = Analysis(from_stored(_rows(spark, folder), _registry(spark, folder)), language="zh")
    names = _registry(spark, folder).select(F.col("id").alias("dataset_id"), F.col("filename").alias("name"))
    a.reports(names).write.parquet(new_work_dir(spark, "chinese-reports"))
    return localize_findings(a.issues, "zh", rename=False).select(
        "dataset_id", "position", "severity", "issue_type", "column", "metric", "details", "recommendation")


def dataset_pages(spark: SparkSession, folder: str, page_size: int = 100) -> DataFrame:
    """Every page of every registered dataset, with its owner and the row indexes it runs from and to."""
    pages = write_pages(_rows(spark, folder), _registry(spark, folder), new_work_dir(spark, "pages"))
    return page_overview(pages, page_size)


def registry_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Registered datasets checked against what is stored for them."""
    reg = _registry(spark, folder)
    rows = _rows(spark, folder)
    idx = rows.groupBy("dataset_id").agg(
        F.count_distinct("row_index").alias("stored_distinct"),
        F.max("row_index").alias("max_index"),
        F.count_distinct(F.when(F.col("row_index") >= 0, F.col("row_index"))).alias("non_negative"),
    )
    keys = (rows.select("dataset_id", F.explode(F.json_object_keys("row_data")).alias("key"))
            .groupBy("dataset_id", "key").agg(F.lit(1).alias("one")))
    per = keys.groupBy("dataset_id").agg(F.collect_set("key").alias("keys"))
    j = reg.withColumnRenamed("id", "dataset_id").join(idx, "dataset_id", "left").join(per, "dataset_id", "left")
    found = F.coalesce(F.col("keys"), F.array().cast("array<string>"))
    extra = F.array_sort(F.array_except(found, F.col("columns")))
    unfilled = F.array_sort(F.array_distinct(F.array_except(F.col("columns"), found)))
    gaps = F.when(F.col("max_index").isNull() | (F.col("max_index") < 0), F.lit(0)) \
        .otherwise(F.col("max_index") + 1 - F.col("non_negative"))
    out = j.select(
        F.col("dataset_id").alias("id"), "row_count",
        F.coalesce("stored_distinct", F.lit(0)).cast("long").alias("stored_distinct"),
        gaps.cast("long").alias("gap_count"), extra.alias("extra_keys"), unfilled.alias("unfilled_columns"))
    return out.withColumn("ok", (F.col("row_count") == F.col("stored_distinct")) & (F.col("gap_count") == 0)
                          & (F.size("extra_keys") == 0) & (F.size("unfilled_columns") == 0))


def orphan_stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other tables pointing to no registered dataset."""
    ids = _registry(spark, folder).select(F.col("id").alias("dataset_id"))
    parts = []
    for source in ("dataset_rows", "analysis_reports", "questions"):
        t = load(spark, folder, source).select("dataset_id").join(ids, "dataset_id", "left_anti")
        parts.append(t.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "dataset_id", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def owner_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner: uploads, stored rows, reports, questions and upload time span."""
    reg = _registry(spark, folder)
    per_owner = reg.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("datasets"), F.min("created_at").alias("first_upload"),
        F.max("created_at").alias("last_upload"))
    stored = (_stored_counts(_rows(spark, folder)).join(reg.select(F.col("id").alias("dataset_id"), "owner_id"), "dataset_id")
              .groupBy("owner_id").agg(F.sum("stored_row_count").alias("stored_rows")))
    reports = load(spark, folder, "analysis_reports").groupBy("owner_id").agg(F.count(F.lit(1)).alias("reports"))
    questions = (load(spark, folder, "questions").groupBy(F.col("asked_by").alias("owner_id"))
                 .agg(F.count(F.lit(1)).alias("questions")))
    j = per_owner.join(stored, "owner_id", "left").join(reports, "owner_id", "left").join(questions, "owner_id", "left")
    return j.select("owner_id", "datasets",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("stored_rows", "reports", "questions")],
                    "first_upload", "last_upload")


def uploads_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Registered uploads per month and file type, with reported rows and distinct owners."""
    reg = _registry(spark, folder)
    return reg.groupBy(
        F.trunc(F.to_date(F.col("created_at")), "month").alias("month"), F.lower("file_type").alias("file_type"),
    ).agg(F.count(F.lit(1)).alias("uploads"), F.sum("row_count").cast("long").alias("reported_rows"),
          F.count_distinct("owner_id").alias("owners"))


def report_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Reports stamped before their dataset was registered, with the lag in seconds."""
    reg = _registry(spark, folder).select(F.col("id").alias("dataset_id"), F.col("created_at").alias("registered_at"))
    reps = load(spark, folder, "analysis_reports")
    j = reps.join(reg, "dataset_id").where(F.col("created_at") < F.col("registered_at"))
    lag = F.expr("(unix_micros(created_at) - unix_micros(registered_at)) div 1000000")
    return j.select(F.col("id").alias("report_id"), "dataset_id", lag.cast("long").alias("lag_seconds"))


# ---- reference SQL (DuckDB, tables as views) stating what some jobs return --------------

LATEST_STORED_ROWS_SQL = """
SELECT dataset_id, row_index, max(id) AS id, arg_max(row_data, id) AS row_data, count(DISTINCT id) AS versions
FROM dataset_rows GROUP BY dataset_id, row_index
"""

DATASET_HISTORY_SQL = """
WITH c AS (SELECT dataset_id, count(*) AS n FROM dataset_rows GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY created_at DESC, id ASC) AS INTEGER) AS rank
      FROM datasets)
SELECT owner_id, rank, id, filename, sheet_name, file_type, row_count, column_count, created_at,
       coalesce(c.n, 0) AS stored_row_count
FROM r LEFT JOIN c ON c.dataset_id = r.id WHERE rank <= 50
"""

DATASET_DETAIL_SQL = """
WITH c AS (SELECT dataset_id, count(*) AS n FROM dataset_rows GROUP BY 1),
l AS (SELECT dataset_id, arg_max(id, (created_at, id)) AS latest_report_id, max(created_at) AS latest_report_created_at
      FROM analysis_reports GROUP BY 1)
SELECT d.id, d.owner_id, d.columns, coalesce(c.n, 0) AS stored_row_count, l.latest_report_id,
       l.latest_report_created_at
FROM datasets d LEFT JOIN c ON c.dataset_id = d.id LEFT JOIN l ON l.dataset_id = d.id
"""

PAGE_ROWS_SQL = """
WITH hot AS (SELECT dataset_id FROM dataset_rows GROUP BY 1 ORDER BY count(*) DESC, dataset_id ASC LIMIT 1),
r AS (SELECT row_number() OVER (ORDER BY row_index, id) - 1 AS position, dataset_id, row_index, id, row_data
      FROM dataset_rows WHERE dataset_id = (SELECT dataset_id FROM hot))
SELECT position, dataset_id, row_index, id, row_data FROM r WHERE position >= 1000 AND position < 1100
"""

ORPHAN_STORED_ROWS_SQL = """
SELECT 'dataset_rows' AS source, dataset_id, count(*) AS rows FROM dataset_rows
WHERE dataset_id NOT IN (SELECT id FROM datasets) GROUP BY 2
UNION ALL
SELECT 'analysis_reports', dataset_id, count(*) FROM analysis_reports
WHERE dataset_id NOT IN (SELECT id FROM datasets) GROUP BY 2
UNION ALL
SELECT 'questions', dataset_id, count(*) FROM questions
WHERE dataset_id NOT IN (SELECT id FROM datasets) GROUP BY 2
"""

OWNER_ACTIVITY_SQL = """
WITH s AS (SELECT d.owner_id, count(*) AS n FROM dataset_rows r JOIN datasets d ON d.id = r.dataset_id GROUP BY 1),
rep AS (SELECT owner_id, count(*) AS n FROM analysis_reports GROUP BY 1),
q AS (SELECT asked_by AS owner_id, count(*) AS n FROM questions GROUP BY 1),
d AS (SELECT owner_id, count(*) AS datasets, min(created_at) AS first_upload, max(created_at) AS last_upload
      FROM datasets GROUP BY 1)
SELECT d.owner_id, d.datasets, coalesce(s.n, 0) AS stored_rows, coalesce(rep.n, 0) AS reports,
       coalesce(q.n, 0) AS questions, d.first_upload, d.last_upload
FROM d LEFT JOIN s USING (owner_id) LEFT JOIN rep USING (owner_id) LEFT JOIN q USING (owner_id)
"""

UPLOADS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, lower(file_type) AS file_type,
       count(*) AS uploads, sum(row_count) AS reported_rows, count(DISTINCT owner_id) AS owners
FROM datasets GROUP BY 1, 2
"""

REPORT_CLOCK_SKEW_SQL = """
SELECT r.id AS report_id, r.dataset_id,
       CAST(trunc((epoch_us(r.created_at) - epoch_us(d.created_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM analysis_reports r JOIN datasets d ON d.id = r.dataset_id WHERE r.created_at < d.created_at
"""


# ---- catalogue-wide column checks ------------------------------------------------------

def column_type_conflicts(profile: DataFrame) -> DataFrame:
    """column, dtypes, smart_types, datasets: column names typed differently across datasets.

    The same header uploaded many times should read the same way; a name that is
    ``bigint`` in one upload and ``string`` in another points at dirty exports.
    """
    g = profile.where(F.col("smart_type") != "empty_field").groupBy("column").agg(
        F.array_sort(F.collect_set("dtype")).alias("dtypes"),
        F.array_sort(F.collect_set("smart_type")).alias("smart_types"),
        F.count(F.lit(1)).alias("datasets"))
    return g.where((F.size("dtypes") > 1) | (F.size("smart_types") > 1))


def catalog_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Column names whose type differs between stored datasets."""
    return column_type_conflicts(catalog_analysis(spark, folder).profile)


def missing_by_column_name(profile: DataFrame) -> DataFrame:
    """column, datasets, rows, missing, missing_rate, worst_rate: missing values per column name."""
    return profile.groupBy("column").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.sum("n").cast("long").alias("rows"),
        F.sum("missing_count").cast("long").alias("missing"),
        F.max("missing_rate").alias("worst_rate"),
    ).withColumn("missing_rate", F.col("missing") / F.greatest(F.col("rows"), F.lit(1))) \
        .select("column", "datasets", "rows", "missing", "missing_rate", "worst_rate")


def catalog_missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column name over the whole catalogue."""
    return missing_by_column_name(catalog_analysis(spark, folder).profile)

REGISTRY_CONSISTENCY_SQL = """
WITH idx AS (SELECT dataset_id, count(DISTINCT row_index) AS stored_distinct, max(row_index) AS mx,
                    count(DISTINCT CASE WHEN row_index >= 0 THEN row_index END) AS nn
             FROM dataset_rows GROUP BY 1),
keys AS (SELECT DISTINCT dataset_id, unnest(json_keys(row_data)) AS k FROM dataset_rows),
kk AS (SELECT dataset_id, list(k) AS ks FROM keys GROUP BY 1),
j AS (SELECT d.id, d.row_count, coalesce(idx.stored_distinct, 0) AS stored_distinct,
             CASE WHEN idx.mx IS NULL OR idx.mx < 0 THEN 0 ELSE idx.mx + 1 - idx.nn END AS gap_count,
             list_sort(list_distinct(list_filter(coalesce(kk.ks, []), lambda x: NOT list_contains(d.columns, x)))) AS extra_keys,
             list_sort(list_distinct(list_filter(d.columns, lambda x: NOT list_contains(coalesce(kk.ks, []), x)))) AS unfilled_columns
      FROM datasets d LEFT JOIN idx ON idx.dataset_id = d.id LEFT JOIN kk ON kk.dataset_id = d.id)
SELECT id, row_count, stored_distinct, gap_count, extra_keys, unfilled_columns,
       row_count = stored_distinct AND gap_count = 0 AND len(extra_keys) = 0 AND len(unfilled_columns) = 0 AS ok
FROM j
"""


def owner_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per owner and upload month: analysed uploads and the share with a high-severity issue."""
    reg = _registry(spark, folder)
    q = catalog_analysis(spark, folder).quality_summary.select("dataset_id", "high_severity")
    j = reg.select(F.col("id").alias("dataset_id"), "owner_id",
                   F.trunc(F.to_date("created_at"), "month").alias("month")).join(q, "dataset_id")
    return j.groupBy("owner_id", "month").agg(
        F.count(F.lit(1)).alias("analysed"),
        F.count_if(F.col("high_severity") > 0).alias("with_high_issues"),
    ).withColumn("high_share", F.col("with_high_issues") / F.col("analysed"))


def column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the missing rate and distinct share of each column name change between upload months."""
    columns = catalog_analysis(spark, folder).tp.overview.dropDuplicates(["dataset_id", "column"])
    months = _registry(spark, folder).select(
        F.col("id").alias("dataset_id"), F.to_date(F.date_trunc("month", "created_at")).alias("month"))
    monthly = columns.join(months, "dataset_id").groupBy("column", "month").agg(
        F.count(F.lit(1)).alias("datasets"), F.sum("n").alias("rows"),
        (F.sum("missing_count") / F.sum("n")).alias("missing_rate"),
        (F.sum("unique_count") / F.sum("n")).alias("distinct_share"))
    before = Window.partitionBy("column").orderBy("month")
    return monthly.select("*", (F.col("missing_rate") - F.lag("missing_rate").over(before)).alias("missing_change"),
                          (F.col("distinct_share") - F.lag("distinct_share").over(before)).alias("distinct_change"))


def customers_across_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that are in at least two stored datasets, with the range of their tenure and how often they left."""
    stored = latest_rows(_rows(spark, folder).unionByName(load(spark, folder, "reupload_rows")))
    value = F.from_json("row_data", "map<string,variant>")

    def number(name: str):
        """The value as JSON text if it is a number, else null."""
        v = F.element_at("v", name)
        return F.when(F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.to_json(v))

    rows = stored.select("dataset_id", "row_index", value.alias("v")).select(
        "dataset_id", "row_index", number("customer_id").alias("customer"),
        number("tenure").cast("double").cast("long").alias("tenure"), number("churn").cast("double").alias("churn"))
    rows = rows.where(F.col("customer").rlike(r"^-?\d+$")).withColumn("customer_id", F.col("customer").cast("long"))
    last = rows.groupBy("customer_id", "dataset_id").agg(F.max_by(F.struct("tenure", "churn"), "row_index").alias("last"))
    return (last.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("datasets"), F.min("last.tenure").alias("min_tenure"), F.max("last.tenure").alias("max_tenure"),
                 F.count_if(F.col("last.churn") == 1).alias("churned_in"), F.count_if(F.col("last.churn") == 0).alias("stayed_in"))
            .where("datasets >= 2"))


CUSTOMERS_ACROSS_UPLOADS_SQL = """
WITH stored AS (
    SELECT dataset_id, row_index, arg_max(row_data, id) AS row_data
    FROM (SELECT * FROM dataset_rows UNION ALL SELECT * FROM reupload_rows) GROUP BY ALL),
known AS (
    SELECT dataset_id, row_index, CAST(row_data->>'customer_id' AS BIGINT) AS customer_id,
           TRY_CAST(row_data->>'tenure' AS BIGINT) AS tenure, TRY_CAST(row_data->>'churn' AS BIGINT) AS churn
    FROM stored WHERE json_type(row_data, '$.customer_id') IN ('UBIGINT', 'BIGINT')),
latest AS (
    SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY dataset_id, customer_id ORDER BY row_index DESC) = 1)
SELECT customer_id, count(*) AS datasets, min(tenure) AS min_tenure, max(tenure) AS max_tenure,
       count(*) FILTER (churn = 1) AS churned_in, count(*) FILTER (churn = 0) AS stayed_in
FROM latest GROUP BY customer_id HAVING count(*) >= 2
"""

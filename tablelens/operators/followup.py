"""What follows from the findings on stored datasets: the rows behind issues, cleaned rows, and target drivers.

Everything here starts from an analysis that has profiled the datasets, so no column is typed twice.
A name that stands twice in a header is one column: its first position counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablelens.operators.profiling import KEYS, TableProfile
from tablelens.operators.quality import QualityChecks
from tablelens.operators.quantiles import exact_quantiles
from tablelens.session import materialize
from tablelens.sources.tables import ORD


def named_once(profile: DataFrame) -> DataFrame:
    """The profile without later columns of the same name."""
    first = profile.groupBy("dataset_id", "column").agg(F.min("col_pos").alias("col_pos"))
    return profile.join(first, ["dataset_id", "column", "col_pos"], "left_semi")


def rows_behind_issues(qc: QualityChecks) -> DataFrame:
    """``dataset_id, issue_type, column, row, severity, value``: each row that an issue counts as affected.

    Covers missing values, outliers (with the outlying number) and repeated rows (all but the first).
    """
    tp = qc.tp
    issues = qc.issues.select("dataset_id", "issue_type", "column", "severity").distinct()
    names = named_once(tp.profile).select(*KEYS, "column")

    gaps = F.filter(F.transform("vals", lambda v, i: F.when(v.isNull(), i + 1)), lambda i: i.isNotNull())
    missing = (tp.rs.rows.select("dataset_id", ORD, F.explode(gaps).alias("col_pos")).join(names, KEYS)
               .select("dataset_id", F.lit("missing_values").alias("issue_type"), "column", ORD, F.lit(None).cast("double").alias("value")))
    beyond = (F.col("num") < F.col("lower")) | (F.col("num") > F.col("upper"))
    outliers = (tp.cells.join(qc.outlier_fences.select(*KEYS, "lower", "upper"), KEYS).where(beyond).join(names, KEYS)
                .select("dataset_id", F.lit("numeric_outliers").alias("issue_type"), "column", ORD, F.col("num").alias("value")))
    digests = tp.row_digests
    repeated = digests.groupBy("dataset_id", "digest").agg(F.min(ORD).alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1")
    copies = (digests.join(repeated, ["dataset_id", "digest"]).where(F.col(ORD) > F.col("first"))
              .select("dataset_id", F.lit("duplicate_rows").alias("issue_type"), F.lit("").alias("column"), ORD,
                      F.lit(None).cast("double").alias("value")))
    return (missing.unionByName(outliers).unionByName(copies).join(issues, ["dataset_id", "issue_type", "column"])
            .select("dataset_id", "issue_type", "column", F.col(ORD).alias("row"), "severity", "value"))


def cleaning_plan(qc: QualityChecks) -> DataFrame:
    """``dataset_id, col_pos, column, keep, fill, filled``: what cleaning does to each column.

    Columns with fewer than two values go. ``fill`` is the JSON value that takes the place of a
    missing one (the median of a numerical column, 'Unknown' in a text category), null where gaps
    stay, and ``filled`` counts the cells it is put into.
    """
    columns = named_once(qc.tp.profile)
    medians = exact_quantiles(qc.numeric_values, KEYS, [0.5]).select(*KEYS, F.col("q0").alias("median"))
    fill = (F.when(F.col("smart_type") == "numerical_feature", F.col("median").cast("string"))
            .when((F.col("smart_type") == "categorical_feature") & (F.col("dtype") == "string"), F.lit('"Unknown"')))
    keep = F.col("unique_count") > 1
    fill = F.when(keep & (F.col("missing_count") > 0), fill)
    return materialize(columns.join(medians, KEYS, "left").select(
        *KEYS, "column", keep.alias("keep"), fill.alias("fill"), F.when(fill.isNotNull(), F.col("missing_count")).otherwise(0).alias("filled")))


def cleaned_rows(stored: DataFrame, plan: DataFrame) -> DataFrame:
    """``dataset_id, row_index, row_data``: stored JSON rows after the steps of a cleaning plan.

    Values that are there stay as they are; remaining gaps are written as null.
    """
    kept = plan.groupBy("dataset_id").agg(F.sort_array(F.collect_list(F.when(F.col("keep"), F.struct("col_pos", "column", "fill")))).alias("kept"))
    values = stored.join(kept, "dataset_id").select("dataset_id", "row_index", "kept", F.from_json("row_data", "map<string,variant>").alias("m"))

    def cell(c: Column) -> Column:
        v = F.element_at("m", c["column"])
        return F.struct(c["column"], F.when(v.isNotNull() & ~F.is_variant_null(v), v).otherwise(F.parse_json(c["fill"])))

    body = F.to_json(F.map_from_entries(F.transform("kept", cell)), {"ignoreNullFields": "false"})
    return values.select("dataset_id", "row_index", body.alias("row_data"))


def _same_value(cell: Column) -> Column:
    """Equal for equal values: numbers by value, texts as they are."""
    return F.when(cell["num"].isNotNull(), F.struct(F.lit("number").alias("kind"), (cell["num"] + F.lit(0.0)).cast("string").alias("text"))) \
        .otherwise(F.struct(cell["kind"].alias("kind"), cell["text"].alias("text")))


def target_drivers(tp: TableProfile) -> DataFrame:
    """``dataset_id, column, target_column, measure, rows, strength``: how well each column tells target classes apart.

    Cramér's V for categories and the correlation ratio for numbers, both from 0 to 1, over rows
    where column and target have a value. The target is the first target column. Columns with
    fewer than two values or classes among those rows have no strength and no row.
    """
    columns = named_once(tp.profile)
    target = (columns.where("smart_type = 'target_variable'").groupBy("dataset_id")
              .agg(F.min(F.struct("col_pos", "column")).alias("t")).select("dataset_id", F.col("t.col_pos").alias("target_pos"), F.col("t.column").alias("target_column")))
    features = columns.where(F.col("smart_type").isin("categorical_feature", "numerical_feature"))
    wanted = features.groupBy("dataset_id").agg(
        F.collect_list(F.struct("col_pos", (F.col("smart_type") == "numerical_feature").alias("numeric"))).alias("features"))
    wanted = wanted.join(target, "dataset_id")
    cells = (tp.rs.rows.join(wanted, "dataset_id").withColumn("t", F.col("vals")[F.col("target_pos") - 1]).where("t is not null")
             .select("dataset_id", _same_value(F.col("t")).alias("class"), F.inline(F.transform("features", lambda f: F.struct(
                 f["col_pos"].alias("col_pos"), f["numeric"].alias("numeric"), F.col("vals")[f["col_pos"] - 1].alias("v")))))
             .where("v is not null"))

    counts = cells.where("not numeric").groupBy(*KEYS, "class", _same_value(F.col("v")).alias("category")).agg(F.count(F.lit(1)).alias("o"))
    of_class, of_category, of_column = (Window.partitionBy(*KEYS, *more) for more in (["class"], ["category"], []))
    parts = counts.select("*", F.sum("o").over(of_class).alias("a"), F.sum("o").over(of_category).alias("b"), F.sum("o").over(of_column).alias("n"))
    # Pearson's statistic divided by the number of rows.
    chi2 = F.sum(F.col("o") / F.col("a") * (F.col("o") / F.col("b"))) - 1
    smaller = F.least(F.count_distinct("class"), F.count_distinct("category")) - 1
    categories = parts.groupBy(*KEYS).agg(F.first("n").alias("rows"), smaller.alias("free"), chi2.alias("chi2")).where("free > 0").select(
        *KEYS, F.lit("cramers_v").alias("measure"), "rows", F.sqrt(F.greatest(F.col("chi2"), F.lit(0.0)) / F.col("free")).alias("strength"))

    groups = cells.where("numeric").groupBy(*KEYS, "class").agg(
        F.count("v.num").alias("n"), F.avg("v.num").alias("mean"), F.var_pop("v.num").alias("variance"),
        F.min("v.num").alias("low"), F.max("v.num").alias("high")).where("n > 0")
    groups = groups.withColumn("all_mean", F.sum(F.col("n") * F.col("mean")).over(of_column) / F.sum("n").over(of_column))
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), 2))
    within = F.sum(F.col("n") * F.col("variance"))
    numbers = groups.groupBy(*KEYS).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("classes"), F.min("low").alias("low"), F.max("high").alias("high"),
        between.alias("between"), within.alias("within")).where("classes > 1 and low < high").select(
        *KEYS, F.lit("correlation_ratio").alias("measure"), "rows", F.sqrt(F.col("between") / (F.col("between") + F.col("within"))).alias("strength"))
    return (categories.unionByName(numbers).join(features.select(*KEYS, "column"), KEYS).join(target, "dataset_id")
            .select("dataset_id", "column", "target_column", "measure", "rows", F.round(F.least(F.col("strength"), F.lit(1.0)), 6).alias("strength")))

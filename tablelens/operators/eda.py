"""Exploratory analysis: choose analyses from the profile and compute their data.

The plan is built per dataset from the (small, persisted) profile. Every computation
reads the shared value-frequency table where it can - histograms, category counts,
class shares and monthly trends need only distinct values and their counts - and the
row set only where two columns of the same row meet (target by category, correlations).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_date_text
from tablelens.functions.numbers import double_text, py_round
from tablelens.operators.correlation import column_correlations
from tablelens.operators.profiling import KEYS, TableProfile
from tablelens.session import materialize
from tablelens.settings import DEFAULT, Settings

PLAN_COLUMNS = ["dataset_id", "step", "analysis_type", "chart_type", "columns", "positions", "title", "rationale"]


def _first(profile: DataFrame, smart_type: str, k: int) -> DataFrame:
    w = Window.partitionBy("dataset_id").orderBy("col_pos")
    return (
        profile.where(F.col("smart_type") == smart_type)
        .select("dataset_id", "col_pos", "column", F.row_number().over(w).alias("rn"))
        .where(F.col("rn") <= k)
    )


def histogram_step(span: Column, max_bins: int) -> Column:
    """Smallest 1, 2 or 5 times a power of ten that cuts ``span`` into at most ``max_bins`` bins."""
    k = F.floor(F.log10(span / F.lit(float(max_bins))))
    cands = []
    for shift in (-1, 0, 1, 2):
        p = F.pow(F.lit(10.0), k + shift)
        cands += [p, p * 2.0, p * 5.0]
    return F.array_min(F.filter(F.array(*cands), lambda c: span / c <= max_bins))


def _class_number(cell: Column) -> Column:
    """A target class as a number: true is 1, false is 0, and text counts if it reads as a number."""
    read = F.when(cell["kind"] == "bool", (cell["text"] == "true").cast("double")).otherwise(cell["text"].try_cast("double"))
    number = F.coalesce(cell["num"], read)
    return F.when(~F.isnan(number), number)


def _spelled(cell: Column) -> Column:
    """The text of a stored value; equal numbers get one spelling, 1.0 that of 1."""
    whole = (cell["num"] == F.floor(cell["num"])) & (F.abs(cell["num"]) < float(2**53))
    return F.when(whole, cell["num"].cast("long").cast("string")).when(cell["kind"] == "float", double_text(cell["num"])) \
        .otherwise(cell["text"])


class Exploration:
    """Analysis plan and chart data for every dataset of a profile."""

    def __init__(self, tp: TableProfile, settings: Settings = DEFAULT):
        self.tp = tp
        self.s = settings

    # ---- plan --------------------------------------------------------------------
    @cached_property
    def plan(self) -> DataFrame:
        """dataset_id, step, analysis_type, chart_type, columns, positions, title, rationale."""
        p = self.tp.profile
        num = _first(p, "numerical_feature", 4)
        cat = _first(p, "categorical_feature", 4)
        dt = _first(p, "datetime_feature", 2)
        tgt = _first(p, "target_variable", 1)
        cat3 = cat.where(F.col("rn") <= 3)

        def part(df, order, analysis, chart, cols, poss, title, why):
            return df.select(
                "dataset_id", F.lit(order).alias("grp"), F.col("rn").alias("sub"),
                F.lit(analysis).alias("analysis_type"), F.lit(chart).alias("chart_type"),
                cols.alias("columns"), poss.alias("positions"), title.alias("title"), F.lit(why).alias("rationale"),
            )

        one = F.array(F.col("column"))
        one_pos = F.array(F.col("col_pos"))
        parts = [
            part(num, 1, "numeric_distribution", "histogram", one, one_pos,
                 F.concat(F.lit("Distribution of "), F.col("column")),
                 "Where the numbers cluster, and how far the rest reach."),
            part(cat, 2, "category_distribution", "bar_chart", one, one_pos,
                 F.concat(F.lit("Most frequent values of "), F.col("column")),
                 "Rows per value, largest first."),
            part(dt, 3, "time_trend", "line_chart", one, one_pos,
                 F.concat(F.lit("Rows per month by "), F.col("column")),
                 "Rows per month; a missing month stands out."),
            part(tgt, 4, "target_distribution", "bar_chart", one, one_pos,
                 F.concat(F.lit("Class balance of "), F.col("column")),
                 "Each class's part of the labelled rows."),
        ]
        t = tgt.select("dataset_id", F.col("column").alias("t_col"), F.col("col_pos").alias("t_pos"))
        by_cat = cat3.join(t, "dataset_id")
        parts.append(part(by_cat, 5, "target_by_category", "grouped_bar_chart",
                          F.array(F.col("column"), F.col("t_col")), F.array(F.col("col_pos"), F.col("t_pos")),
                          F.concat(F.col("t_col"), F.lit(" by "), F.col("column")),
                          "Compares the target across the values of a category."))
        nums = (
            p.where(F.col("smart_type") == "numerical_feature")
            .groupBy("dataset_id")
            .agg(F.array_sort(F.collect_list(F.struct("col_pos", "column"))).alias("cs"))
            .where(F.size("cs") >= 2)
            .select("dataset_id", F.lit(1).alias("rn"),
                    F.transform("cs", lambda x: x["column"]).alias("cols"),
                    F.transform("cs", lambda x: x["col_pos"]).alias("poss"))
        )
        parts.append(part(nums, 6, "correlation_heatmap", "heatmap", F.col("cols"), F.col("poss"),
                          F.lit("Correlation of numeric columns"),
                          "Pairs of numbers that rise and fall together."))
        u = parts[0]
        for x in parts[1:]:
            u = u.unionByName(x)
        w = Window.partitionBy("dataset_id").orderBy("grp", "sub")
        return (
            u.withColumn("step", F.row_number().over(w).cast("int"))
            .where(F.col("step") <= self.s.max_recommendations)
            .select(*PLAN_COLUMNS)
        ).transform(materialize)

    def _plan_columns(self, analysis: str) -> DataFrame:
        return self.plan.where(F.col("analysis_type") == analysis).select(
            "dataset_id", "step", F.col("positions")[0].alias("col_pos"))

    # ---- single-column results ---------------------------------------------------
    def histogram(self, cols: DataFrame) -> DataFrame:
        """dataset_id, col_pos, bin_start, bin_end, count for the listed numeric columns."""
        s = self.s
        vals = self.tp.freq.join(cols.select(*KEYS).distinct(), KEYS).where(F.col("num").isNotNull())
        rng = vals.groupBy(*KEYS).agg(F.min("num").alias("mn"), F.max("num").alias("mx"))
        span = F.col("mx") - F.col("mn")
        step = histogram_step(span, s.histogram_max_bins)
        rng = (
            rng.withColumn("step", F.when(span > 0, step))
            .withColumn("start", F.when(span > 0, F.floor(F.col("mn") / F.col("step")) * F.col("step")).otherwise(F.col("mn")))
            .withColumn("bins", F.when(span > 0, F.greatest(F.lit(1), F.ceil((F.col("mx") - F.col("start")) / F.col("step")))).otherwise(F.lit(1)))
        )
        b = vals.join(rng, KEYS).withColumn(
            "i", F.when(F.col("step").isNull(), F.lit(0)).otherwise(
                F.least(F.floor((F.col("num") - F.col("start")) / F.col("step")), F.col("bins") - 1))
        )
        out = b.groupBy(*KEYS, "i", "start", "step").agg(F.sum("cnt").alias("count"))
        bin_start = F.when(F.col("step").isNull(), F.col("start")).otherwise(F.col("start") + F.col("i") * F.col("step"))
        bin_end = F.when(F.col("step").isNull(), F.col("start")).otherwise(bin_start + F.col("step"))
        return out.select(*KEYS, bin_start.alias("bin_start"), bin_end.alias("bin_end"), F.col("count").cast("long").alias("count"))

    def category_counts(self, cols: DataFrame) -> DataFrame:
        """dataset_id, col_pos, rank, value, count: top values with nulls as 'Missing'."""
        k = self.s.category_top_n
        keys = cols.select(*KEYS).distinct()
        vals = self.tp.freq.join(keys, KEYS).select(*KEYS, F.col("text").alias("value"), "cnt")
        missing = self.tp.overview.join(keys, KEYS).where(F.col("missing_count") > 0).select(
            *KEYS, F.lit("Missing").alias("value"), F.col("missing_count").alias("cnt"))
        merged = vals.unionByName(missing).groupBy(*KEYS, "value").agg(F.sum("cnt").cast("long").alias("count"))
        w = Window.partitionBy(*KEYS).orderBy(F.desc("count"), F.asc("value"))
        return merged.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
            .select(*KEYS, "rank", "value", "count")

    def class_shares(self, cols: DataFrame) -> DataFrame:
        """dataset_id, col_pos, rank, class, count, share over non-null values."""
        vals = self.tp.freq.join(cols.select(*KEYS).distinct(), KEYS)
        tot = Window.partitionBy(*KEYS)
        w = Window.partitionBy(*KEYS).orderBy(F.desc("count"), F.asc("class"))
        return (
            vals.select(*KEYS, F.col("text").alias("class"), F.col("cnt").cast("long").alias("count"))
            .withColumn("share", F.col("count") / F.sum("count").over(tot))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select(*KEYS, "rank", "class", "count", "share")
        )

    def time_trend(self, cols: DataFrame) -> DataFrame:
        """dataset_id, col_pos, month, count: rows per calendar month of parseable values."""
        vals = self.tp.freq.join(cols.select(*KEYS).distinct(), KEYS).join(
            self.tp.columns.select(*KEYS, "dtype"), KEYS)
        ts = F.when(F.col("dtype").isin("timestamp", "timestamp_ntz", "date"), F.col("text").cast("timestamp")) \
            .otherwise(parse_date_text("text"))
        return (
            vals.withColumn("month", F.trunc(ts.cast("date"), "month"))
            .where(F.col("month").isNotNull())
            .groupBy(*KEYS, "month").agg(F.sum("cnt").cast("long").alias("count"))
        )

    # ---- two-column results ------------------------------------------------------
    def target_by_category(self, pairs: DataFrame) -> DataFrame:
        """Per (dataset_id, cat_pos, target_pos): rate rows for 0/1 targets, else class counts.

        Output: dataset_id, cat_pos, target_pos, mode ('rate' or 'crosstab'), category,
        target_class, count, target_rate.
        """
        spec = pairs.select("dataset_id", "cat_pos", "target_pos").distinct()
        per_ds = spec.groupBy("dataset_id").agg(F.collect_list(F.struct("cat_pos", "target_pos")).alias("ps"))
        rows = self.tp.rs.rows.join(per_ds, "dataset_id")
        exploded = rows.select(
            "dataset_id",
            F.inline(F.transform("ps", lambda p: F.struct(
                p["cat_pos"].alias("cat_pos"), p["target_pos"].alias("target_pos"),
                F.col("vals")[p["cat_pos"] - 1].alias("c"), F.col("vals")[p["target_pos"] - 1].alias("t"),
            ))),
        ).where(F.col("c").isNotNull() & F.col("t").isNotNull())
        # Only stored rows can spell the numbers of one column in two ways.
        text = (lambda cell: cell["text"]) if self.tp.rs.typed else _spelled
        counts = exploded.groupBy(
            "dataset_id", "cat_pos", "target_pos",
            text(F.col("c")).alias("category"), text(F.col("t")).alias("target_class"), _class_number(F.col("t")).alias("tnum"),
        ).agg(F.count(F.lit(1)).alias("count"))
        kinds = counts.groupBy("dataset_id", "cat_pos", "target_pos").agg(
            F.array_sort(F.collect_set("tnum")).alias("tvals"))
        is_rate = (F.size("tvals") == 2) & (F.col("tvals")[0] == 0.0) & (F.col("tvals")[1] == 1.0)
        c = counts.join(kinds, ["dataset_id", "cat_pos", "target_pos"]).withColumn("rate_mode", is_rate)
        rate = (
            c.where("rate_mode").groupBy("dataset_id", "cat_pos", "target_pos", "category")
            .agg(F.sum("count").cast("long").alias("count"),
                 (F.sum(F.col("tnum") * F.col("count")) / F.sum(F.when(F.col("tnum").isNotNull(), F.col("count")))).alias("target_rate"))
            .select("dataset_id", "cat_pos", "target_pos", F.lit("rate").alias("mode"), "category",
                    F.lit(None).cast("string").alias("target_class"), "count", "target_rate")
        )
        cross = (
            c.where(~F.col("rate_mode")).groupBy("dataset_id", "cat_pos", "target_pos", "category", "target_class")
            .agg(F.sum("count").cast("long").alias("count"))
            .select("dataset_id", "cat_pos", "target_pos", F.lit("crosstab").alias("mode"), "category",
                    "target_class", "count", F.lit(None).cast("double").alias("target_rate"))
        )
        return rate.unionByName(cross)

    def correlations(self, sets: DataFrame) -> DataFrame:
        """Pearson correlation of every ordered pair of the listed columns (``dataset_id, positions``).

        Pairs with fewer than two rows, or where a column is constant, have no row.
        """
        sets = sets.select("dataset_id", F.array_sort("positions").alias("positions"))
        numbers = F.transform("positions", lambda i: F.col("vals")[i - 1]["num"])
        found = column_correlations(self.tp.rs.rows.join(sets, "dataset_id").select("dataset_id", numbers.alias("numbers")))
        both = found.join(sets, "dataset_id").select(
            "dataset_id", F.col("positions")[F.col("x")].alias("x_pos"), F.col("positions")[F.col("y")].alias("y_pos"),
            py_round(F.col("r"), 3).alias("correlation"))
        names = self.tp.columns.select("dataset_id", "col_pos", "column")
        return (
            both.join(names.withColumnRenamed("col_pos", "x_pos").withColumnRenamed("column", "feature_x"), ["dataset_id", "x_pos"])
            .join(names.withColumnRenamed("col_pos", "y_pos").withColumnRenamed("column", "feature_y"), ["dataset_id", "y_pos"])
            .select("dataset_id", "x_pos", "y_pos", "feature_x", "feature_y", "correlation")
        )

    # ---- everything the plan asks for ----------------------------------------------
    def results(self) -> DataFrame:
        """dataset_id, step, analysis_type, x, series, value for every plan row."""
        plan = self.plan
        hist_cols = self._plan_columns("numeric_distribution")
        h = self.histogram(hist_cols).join(hist_cols, KEYS).select(
            "dataset_id", "step", F.lit("numeric_distribution").alias("analysis_type"),
            double_text("bin_start").alias("x"), F.lit(None).cast("string").alias("series"),
            F.col("count").cast("double").alias("value"))
        cat_cols = self._plan_columns("category_distribution")
        c = self.category_counts(cat_cols).join(cat_cols, KEYS).select(
            "dataset_id", "step", F.lit("category_distribution").alias("analysis_type"),
            F.col("value").alias("x"), F.lit(None).cast("string").alias("series"),
            F.col("count").cast("double").alias("value"))
        tt_cols = self._plan_columns("time_trend")
        t = self.time_trend(tt_cols).join(tt_cols, KEYS).select(
            "dataset_id", "step", F.lit("time_trend").alias("analysis_type"),
            F.date_format("month", "yyyy-MM-dd").alias("x"), F.lit(None).cast("string").alias("series"),
            F.col("count").cast("double").alias("value"))
        td_cols = self._plan_columns("target_distribution")
        d = self.category_counts(td_cols).join(td_cols, KEYS).select(
            "dataset_id", "step", F.lit("target_distribution").alias("analysis_type"),
            F.col("value").alias("x"), F.lit(None).cast("string").alias("series"),
            F.col("count").cast("double").alias("value"))
        tb = plan.where(F.col("analysis_type") == "target_by_category").select(
            "dataset_id", "step", F.col("positions")[0].alias("cat_pos"), F.col("positions")[1].alias("target_pos"))
        b = self.target_by_category(tb).join(tb, ["dataset_id", "cat_pos", "target_pos"]).select(
            "dataset_id", "step", F.lit("target_by_category").alias("analysis_type"),
            F.col("category").alias("x"),
            F.when(F.col("mode") == "rate", F.lit("target_rate")).otherwise(F.col("target_class")).alias("series"),
            F.when(F.col("mode") == "rate", F.col("target_rate")).otherwise(F.col("count").cast("double")).alias("value"))
        ch = plan.where(F.col("analysis_type") == "correlation_heatmap").select("dataset_id", "step", "positions")
        r = self.correlations(ch).join(ch.select("dataset_id", "step"), "dataset_id").select(
            "dataset_id", "step", F.lit("correlation_heatmap").alias("analysis_type"),
            F.col("feature_x").alias("x"), F.col("feature_y").alias("series"), F.col("correlation").alias("value"))
        return h.unionByName(c).unionByName(t).unionByName(d).unionByName(b).unionByName(r)

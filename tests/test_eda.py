import math
import random

import pandas as pd
from pyspark.sql import functions as F

from tablelens.operators.rowsets import from_dataframe
from tablelens.plans.workflow import Analysis


def _analysis(spark, rows, schema):
    return Analysis(from_dataframe(spark.createDataFrame(rows, schema), "t"))


def brute_histogram(vals, max_bins=30):
    lo, hi = min(vals), max(vals)
    span = hi - lo
    if span == 0:
        return {(lo, lo): len(vals)}
    k = math.floor(math.log10(span / max_bins))
    cands = sorted(m * 10.0 ** e for e in range(k - 1, k + 3) for m in (1, 2, 5))
    step = min(c for c in cands if span / c <= max_bins)
    start = math.floor(lo / step) * step
    bins = max(1, math.ceil((hi - start) / step))
    out = {}
    for x in vals:
        i = min(math.floor((x - start) / step), bins - 1)
        key = (start + i * step, start + i * step + step)
        out[key] = out.get(key, 0) + 1
    return out


def test_histogram_category_counts_and_correlations(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        x = None if i % 13 == 0 else round(rnd.uniform(10, 95), 2)
        y = None if i % 7 == 0 else (x * 2 + rnd.uniform(-5, 5) if x is not None else rnd.uniform(0, 200))
        cat = None if i % 11 == 0 else rnd.choice(["a", "b", "Missing", "c"] + [f"v{j}" for j in range(20)])
        rows.append((i, x, y, 5.0, cat))
    a = _analysis(spark, rows, "_ord long, x double, y double, k double, cat string")
    keys = a.tp.columns.where(F.col("column") == "x").select("dataset_id", "col_pos")
    got = {(r.bin_start, r.bin_end): r["count"] for r in a.ex.histogram(keys).collect()}
    vals = [r[1] for r in rows if r[1] is not None]
    exp = brute_histogram(vals)
    assert sum(got.values()) == len(vals)
    assert {(round(k[0], 9), round(k[1], 9)): v for k, v in got.items()} == \
        {(round(k[0], 9), round(k[1], 9)): v for k, v in exp.items()}
    const = a.tp.columns.where(F.col("column") == "k").select("dataset_id", "col_pos")
    assert [(r.bin_start, r.bin_end, r["count"]) for r in a.ex.histogram(const).collect()] == [(5.0, 5.0, 300)]

    cat = a.tp.columns.where(F.col("column") == "cat").select("dataset_id", "col_pos")
    got_cc = [(r.rank, r.value, r["count"]) for r in a.ex.category_counts(cat).orderBy("rank").collect()]
    s = pd.Series([r[4] if r[4] is not None else "Missing" for r in rows]).value_counts()
    exp_cc = sorted(s.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [(v, c) for _, v, c in got_cc] == exp_cc

    sets = a.tp.columns.where(F.col("column").isin("x", "y")).groupBy("dataset_id").agg(
        F.collect_list("col_pos").alias("positions"))
    corr = {(r.feature_x, r.feature_y): r.correlation for r in a.ex.correlations(sets).collect()}
    pdf = pd.DataFrame([(r[1], r[2]) for r in rows], columns=["x", "y"])
    c = pdf.corr()
    for fx in ("x", "y"):
        for fy in ("x", "y"):
            assert corr[(fx, fy)] == round(c.loc[fx, fy], 3)


def test_target_by_category_rate_and_crosstab(spark):
    rows = [(i, ["p", "q", "r"][i % 3], (i % 4 == 0) * 1 if i % 9 else None, ["ok", "warn", "fail"][i % 5 % 3])
            for i in range(90)]
    a = _analysis(spark, rows, "_ord long, cat string, churn bigint, status string")
    cols = {r.column: r.col_pos for r in a.tp.columns.collect()}
    pairs = spark.createDataFrame([("t", cols["cat"], cols["churn"]), ("t", cols["cat"], cols["status"])],
                                  "dataset_id string, cat_pos int, target_pos int")
    res = a.ex.target_by_category(pairs).collect()
    rate = {r.category: (r["count"], r.target_rate) for r in res if r.mode == "rate"}
    pdf = pd.DataFrame(rows, columns=["o", "cat", "churn", "status"]).dropna(subset=["churn"])
    g = pdf.groupby("cat")["churn"].agg(["size", "mean"])
    assert rate == {k: (int(v["size"]), v["mean"]) for k, v in g.iterrows()}
    cross = {(r.category, r.target_class): r["count"] for r in res if r.mode == "crosstab"}
    pdf2 = pd.DataFrame(rows, columns=["o", "cat", "churn", "status"])
    assert cross == {k: int(v) for k, v in pdf2.groupby(["cat", "status"]).size().items()}

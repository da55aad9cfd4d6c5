import random

import numpy as np
from pyspark.sql import functions as F

from tablelens.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rnd = random.Random(3)
    rows = []
    for g, n in (("big", 5000), ("small", 9), ("one", 1), ("ties", 200)):
        for _ in range(n):
            v = rnd.choice([1.0, 2.0, 2.0]) if g == "ties" else round(rnd.gauss(50, 20), 2)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, num double")
    weighted = df.groupBy("g", "num").agg(F.count(F.lit(1)).alias("cnt"))
    got = {r.g: (r.q0, r.q1, r.m) for r in exact_quantiles(weighted, ["g"], [0.25, 0.75], buckets=16).collect()}
    for g in ("big", "small", "one", "ties"):
        vals = np.array([v for gg, v in rows if gg == g])
        q1, q3 = np.quantile(vals, [0.25, 0.75])
        assert got[g][2] == len(vals)
        assert got[g][0] == q1 and got[g][1] == q3, (g, got[g], q1, q3)


def test_refinement_passes_give_the_same_answer(spark):
    rnd = random.Random(9)
    rows = [("hot", round(rnd.gauss(0, 1), 4)) for _ in range(20000)] + [("cold", float(i)) for i in range(50)]
    rows += [("hot", 5.0)] * 3000                       # one heavy repeated value
    df = spark.createDataFrame(rows, "g string, num double")
    weighted = df.groupBy("g", "num").agg(F.count(F.lit(1)).alias("cnt"))
    got = {r.g: (r.q0, r.q1, r.q2) for r in
           exact_quantiles(weighted, ["g"], [0.25, 0.5, 0.999], buckets=8, max_exact=50).collect()}
    for g in ("hot", "cold"):
        vals = np.array([v for gg, v in rows if gg == g])
        assert got[g] == tuple(np.quantile(vals, [0.25, 0.5, 0.999])), g

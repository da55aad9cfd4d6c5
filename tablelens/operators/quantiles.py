"""Exact quantiles with linear interpolation, without sorting a whole large column in one task.

Input is a weighted value table (``keys..., num, cnt``) of distinct values. For every
wanted rank the plan keeps an interval of values known to contain it, plus the count of
values below the interval:

* a group with at most ``max_exact`` distinct values is ranked directly (one sort);
* a larger interval is cut by a mergeable ``percentile_approx`` sketch into ``buckets``
  ranges; bucket counts are summed with partial aggregation, their running totals (at
  most ``buckets`` rows per interval) show which range holds the rank, and that range
  becomes the new interval. Each pass divides the interval by about ``buckets``.

The answer equals sorting the whole column: sketches only decide where to cut.
Interpolation follows the usual "linear" definition, position ``p * (m - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.session import materialize


def _inside(lo: Column, hi: Column) -> Column:
    num = F.col("num")
    return (num >= lo) & (num <= hi)


def exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float],
                    buckets: int = 64, accuracy: int = 10000, max_exact: int = 1_000_000,
                    max_passes: int = 6) -> DataFrame:
    """``keys..., m, q0, q1, ...``: quantile ``probs[i]`` of each group as ``q{i}``."""
    keys = list(keys)
    groups = values.groupBy(*keys).agg(F.sum("cnt").alias("m"), F.count(F.lit(1)).alias("distinct"))
    m1 = F.col("m") - 1
    wanted = []
    for i, p in enumerate(probs):
        lo = F.floor(m1.cast("double") * F.lit(float(p))).cast("long")
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(0).alias("side"), lo.alias("r")))
        wanted.append(F.struct(F.lit(i).alias("qi"), F.lit(1).alias("side"), F.least(lo + 1, m1).alias("r")))
    # Interval state per wanted rank: [lo, hi] (infinite = unbounded), values below it, distinct values inside.
    state = groups.select(
        *keys, "m", F.inline(F.array(*wanted)),
        F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"),
        F.lit(0).cast("long").alias("below"), F.col("distinct").alias("inside"),
    )
    iv_keys = keys + ["lo", "hi"]
    cuts = [i / buckets for i in range(1, buckets)]
    for _ in range(max_passes):
        big = state.where(F.col("inside") > max_exact)
        if big.isEmpty():
            break
        small = state.where(F.col("inside") <= max_exact)
        iv = big.select(*iv_keys, "below").distinct()
        v = values.join(iv.drop("below"), keys).where(_inside(F.col("lo"), F.col("hi")))
        sk = v.groupBy(*iv_keys).agg(F.percentile_approx("num", cuts, accuracy).alias("bounds"))
        vb = v.join(sk, iv_keys, "left").withColumn("b", F.size(F.filter("bounds", lambda x: x < F.col("num"))))
        bc = vb.groupBy(*iv_keys, "b").agg(
            F.sum("cnt").alias("bcnt"), F.count(F.lit(1)).alias("bdistinct"),
            F.min("num").alias("bmin"), F.max("num").alias("bmax"))
        run = Window.partitionBy(*iv_keys).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
        bc = bc.withColumn("bend", F.sum("bcnt").over(run)).withColumn("bstart", F.col("bend") - F.col("bcnt"))
        moved = big.join(bc, iv_keys).where(
            (F.col("r") >= F.col("below") + F.col("bstart")) & (F.col("r") < F.col("below") + F.col("bend"))
        ).select(*keys, "m", "qi", "side", "r", F.col("bmin").alias("lo"), F.col("bmax").alias("hi"),
                 (F.col("below") + F.col("bstart")).alias("below"), F.col("bdistinct").alias("inside"))
        state = materialize(small.unionByName(moved))      # a few rows per group; cut the loop's lineage
    # Exact ranks inside each remaining interval.
    iv = state.select(*iv_keys, "below").distinct()
    v = values.join(iv, keys).where(_inside(F.col("lo"), F.col("hi")))
    run_in = Window.partitionBy(*iv_keys).orderBy("num").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (v.withColumn("cend", F.col("below") + F.sum("cnt").over(run_in))
              .withColumn("cstart", F.col("cend") - F.col("cnt")))
    picked = state.join(ranked.select(*iv_keys, "num", "cstart", "cend"), iv_keys).where(
        (F.col("r") >= F.col("cstart")) & (F.col("r") < F.col("cend")))
    aggs = []
    for i in range(len(probs)):
        aggs.append(F.max(F.when((F.col("qi") == i) & (F.col("side") == 0), F.col("num"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when((F.col("qi") == i) & (F.col("side") == 1), F.col("num"))).alias(f"_b{i}"))
    vals = picked.groupBy(*keys).agg(*aggs)
    out = groups.select(*keys, "m").join(vals, keys)
    cols = []
    for i, p in enumerate(probs):
        h = (F.col("m") - 1).cast("double") * F.lit(float(p))
        t = h - F.floor(h)
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        d = b - a
        # Same arithmetic as numpy's linear interpolation (stable for t >= 0.5).
        cols.append(F.when(t >= 0.5, b - d * (1 - t)).otherwise(a + d * t).alias(f"q{i}"))
    return out.select(*keys, "m", *cols)


def approx_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """``keys..., m, q0, ...`` from a mergeable sketch over raw values (``num`` column).

    The rank error is at most ``m / accuracy``.
    """
    keys = list(keys)
    agg = values.groupBy(*keys).agg(
        F.percentile_approx("num", list(probs), accuracy).alias("qs"),
        F.count("num").alias("m"),
    )
    return agg.select(*keys, "m", *[F.col("qs")[i].alias(f"q{i}") for i in range(len(probs))])

"""Correlations of wide tables and overviews of growing ones, against pandas."""

import math

import numpy as np
import pandas as pd

from tablelens.operators.correlation import closest_columns, column_correlations
from tablelens.operators.growing import add_load, overview_after_loads


def _numbers(spark, tables):
    rows = [(name, [None if v is None else float(v) for v in row]) for name, table in tables.items() for row in table]
    return spark.createDataFrame(rows, "dataset_id string, numbers array<double>").repartition(5)


def test_correlations_equal_pandas_with_gaps_constants_and_large_offsets(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 7))
    x[:, 1] = x[:, 0] * -2 + rng.normal(size=400) * 0.1
    x[:, 2] = 0.1                                        # constant, and no exact binary number
    x[:, 3] = 1e9 + x[:, 0]                              # far from zero
    x[:, 5] = np.where(np.arange(400) < 390, 1e6, x[:, 4])  # constant but for ten rows
    x[rng.random(x.shape) < 0.2] = np.nan
    x[:, 6] = np.nan
    x[0, 6] = 1.0                                        # a single value
    small = [[1, 2], [2, None], [3, 1], [float("inf"), 5]]
    got = column_correlations(_numbers(spark, {"wide": [[None if math.isnan(v) else v for v in r] for r in x], "small": small}))
    found = {(r.dataset_id, r.x, r.y): (r.n, r.r) for r in got.collect()}
    expected = {}
    for name, table in {"wide": pd.DataFrame(x), "small": pd.DataFrame([[1, 2], [2, np.nan], [3, 1], [np.nan, 5]])}.items():
        for i in table:
            for j in table:
                both = table[[i, j]].dropna() if i != j else table[[i]].dropna()
                if len(both) > 1 and both[i].nunique() > 1 and both[j].nunique() > 1:
                    a, b = both[i] - both[i].mean(), both[j] - both[j].mean()
                    expected[name, i, j] = len(both), (a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum())
    assert found.keys() == expected.keys()
    for key, (n, r) in expected.items():
        assert found[key][0] == n and abs(found[key][1] - r) < 1e-7, key


def test_closest_column_takes_the_first_of_equals(spark):
    rows = [[i, -i, i * 2, i * i, 5] for i in range(1, 9)]
    got = {r.x: (r.y, r.n, r.r) for r in closest_columns(column_correlations(_numbers(spark, {"t": rows}))).collect()}
    assert {x: g[0] for x, g in got.items()} == {0: 1, 1: 0, 2: 0, 3: 0}
    assert got[0][1:] == (8, -1.0)


def test_overview_after_each_load_counts_a_repeated_load_once(spark, scratch):
    loads = {
        1: [(1, 0.0, "a", [1]), (2, -0.0, "A", None), (None, float("nan"), "a ", [1])],
        2: [(3, 7.5, None, [2]), (3, 7.5, "a", [1])],
        5: [(i, float(i), str(i % 7), None) for i in range(5000)],
    }
    schema = "`odd ``name``` int, d double, t string, l array<int>"
    for number in (1, 2, 2, 5, 1):
        add_load(spark.createDataFrame(loads[number], schema), scratch, number)
    got = {(r.load, r.position): (r["rows"], r.missing_count, r.distinct_values) for r in overview_after_loads(spark, scratch).collect()}
    assert got[1, 0] == (3, 1, 2) and got[1, 1] == (3, 1, 1) and got[1, 2] == (3, 0, 3) and got[1, 3] == (3, 1, 1)
    assert got[2, 0] == (5, 1, 3) and got[2, 1] == (5, 1, 2) and got[2, 2] == (5, 1, 3) and got[2, 3] == (5, 1, 2)
    assert got[5, 0][:2] == (5005, 1) and abs(got[5, 0][2] - 5000) < 150
    assert got[5, 2] == (5005, 1, 10)
    assert len(got) == 12

"""Pearson correlations between all columns of wide tables, on pairwise-complete rows.

Each task turns its rows into matrices of counts, means and sums of squares, one cell per pair of
columns, and these merge: what is shuffled grows with the number of tasks and of pairs, never with
the number of rows. Means and sums are kept apart, so large values lose no digits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablelens.functions.numbers import py_round

#: Matrix cells that a task holds for all its tables before it passes them on.
HELD_CELLS = 8_000_000
#: Spread of a column, relative to its mean, below which it is taken for constant.
LEAST_SPREAD = 1e-13


def pair_moments(x: np.ndarray) -> np.ndarray:
    """Count, both means, both sums of squares and the sum of products for every pair of columns.

    ``x`` has NaN where a value is missing. The result has the shape ``(6, columns, columns)``.
    """
    there = ~np.isnan(x)
    mask = there.astype(np.float64)
    values = np.where(there, x, 0.0)
    low = np.where(there, x, np.inf).min(axis=0)
    high = np.where(there, x, -np.inf).max(axis=0)
    center = np.where(low < high, values.sum(axis=0) / np.maximum(mask.sum(axis=0), 1), np.where(low == high, low, 0.0))
    off = np.where(there, x - center, 0.0)

    n = mask.T @ mask
    at_least_one = np.maximum(n, 1)
    mean = values.T @ mask / at_least_one  # of the row's column, where the other column has a value too
    total = off.T @ mask
    squares = (off * off).T @ mask
    spread = squares - total * total / at_least_one
    # Values close to each other but far from the column's mean would lose their digits.
    for i, j in np.argwhere((n > 1) & (squares > 0) & (spread <= 1e-8 * squares)):
        both = x[there[:, i] & there[:, j], i]
        spread[i, j] = np.square(both - both.mean()).sum() if both.min() < both.max() else 0.0
    products = off.T @ off - total * total.T / at_least_one
    return np.stack([n, mean, mean.T, spread, spread.T, products])


def merged_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = a[0] + b[0]
    at_least_one = np.maximum(n, 1)
    weight = a[0] * b[0] / at_least_one
    dx, dy = b[1] - a[1], b[2] - a[2]
    part = b[0] / at_least_one
    return np.stack([n, a[1] + dx * part, a[2] + dy * part, a[3] + b[3] + dx * dx * weight,
                     a[4] + b[4] + dy * dy * weight, a[5] + b[5] + dx * dy * weight])


def correlation_of(moments: np.ndarray) -> np.ndarray:
    """Pearson's r from moments; NaN with fewer than two rows or a constant column."""
    n, mean_x, mean_y, xx, yy, xy = moments
    varies = (xx > n * np.square(LEAST_SPREAD * mean_x)) & (yy > n * np.square(LEAST_SPREAD * mean_y)) & (n >= 2)
    with np.errstate(all="ignore"):
        r = np.clip(xy / (np.sqrt(xx) * np.sqrt(yy)), -1.0, 1.0)
    return np.where(varies, r, np.nan)


def _row_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``dataset_id, x, moments``: one row per table and column."""
    held: dict[str, np.ndarray] = {}

    def passed_on() -> Iterator[pa.RecordBatch]:
        for name, moments in held.items():
            width = moments.shape[1]
            rows = moments.transpose(1, 0, 2).reshape(width, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * width, pa.string()), pa.array(range(width), pa.int32()),
                 pa.array(list(rows), pa.list_(pa.float64()))], ["dataset_id", "x", "moments"])
        held.clear()

    for batch in batches:
        names = batch.column(0).dictionary_encode()
        codes = names.indices.to_numpy()
        for code, name in enumerate(names.dictionary.to_pylist()):
            rows = batch.column(1).filter(pa.array(codes == code))
            x = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            if not x.shape[1]:
                continue
            found = pair_moments(np.where(np.isfinite(x), x, np.nan))
            held[name] = merged_moments(held[name], found) if name in held else found
        if sum(m.size for m in held.values()) > HELD_CELLS:
            yield from passed_on()
    yield from passed_on()


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``dataset_id, x, y, n, r`` from sorted rows of moments, added up one after another."""
    def answer(key: tuple[str, int], moments: np.ndarray) -> pa.RecordBatch:
        r = correlation_of(moments)
        known = np.flatnonzero(~np.isnan(r))
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * len(known), pa.string()), pa.array(np.full(len(known), key[1]), pa.int32()),
             pa.array(known, pa.int32()), pa.array(moments[0][known].astype(np.int64)), pa.array(r[known])],
            ["dataset_id", "x", "y", "n", "r"])

    last, total = None, None
    for batch in batches:
        for name, x, moments in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            found = moments.values.to_numpy().reshape(6, -1)
            if (name, x) == last:
                total = merged_moments(total, found)
                continue
            if last is not None:
                yield answer(last, total)
            last, total = (name, x), found
    if last is not None:
        yield answer(last, total)


def column_correlations(rows: DataFrame) -> DataFrame:
    """``dataset_id, x, y, n, r``: correlation of every ordered pair of columns, the same column included.

    ``rows`` has ``dataset_id`` and ``numbers``, an array with one double per column, of the same
    length in all rows of a dataset. Null, NaN and infinite values are missing. ``x`` and ``y``
    count columns from 0 and ``n`` the rows where both have a value. Pairs with fewer than two such
    rows, or a column that is constant on them, have no correlation and no row.
    """
    moments = rows.select("dataset_id", "numbers").mapInArrow(_row_moments, "dataset_id string, x int, moments array<double>")
    return (moments.repartition("dataset_id", "x").sortWithinPartitions("dataset_id", "x")
            .mapInArrow(_merge_rows, "dataset_id string, x int, y int, n long, r double"))


def closest_columns(correlations: DataFrame, digits: int = 6) -> DataFrame:
    """``dataset_id, x, y, n, r``: for each column the other one whose correlation is farthest from 0.

    Correlations are compared as rounded to ``digits``; among equals the first column wins.
    """
    rounded = correlations.where("x <> y").withColumn("r", py_round("r", digits))
    best = F.max_by(F.struct("y", "n", "r"), F.struct(F.abs("r"), -F.col("y")))
    return rounded.groupBy("dataset_id", "x").agg(best.alias("best")).select("dataset_id", "x", "best.*")

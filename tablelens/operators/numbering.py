"""Gapless row numbers within groups, with the rows of one group spread over many tasks.

A window with `row_number` brings every group to one task. Here the rows are sorted by ranges of
group and order instead and written that way. Each file then holds one stretch of the order, so a
row's number is its place in the file plus the rows of its group in the files before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tablelens.functions.text import quoted
from tablelens.session import materialize


def number_rows(rows: DataFrame, groups: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Add `name`, the row's place in its group from 0, and `<name>_of`, the rows in the group.

    Without `groups` the whole table is one group. Null groups form a group of their own. Rows that
    `order` leaves equal are numbered in any order. The result is read from a written copy, so the
    numbers never change between uses. An empty table gives an empty result.
    """
    keys = [*(quoted(g) for g in groups), *order]
    written = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys))
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    placed = written.select("*", file.alias("_file"), row.alias("_row"))
    # One row per file and group in it: as many as there are files and groups together.
    found = placed.groupBy("_file", *map(quoted, groups)).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*map(quoted, groups))
    stretch = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    before = group.orderBy(stretch, "_file").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select(F.col("_file").alias("_in"), *(quoted(g).alias(f"_group{i}") for i, g in enumerate(groups)),
                         (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(group).alias("_of"))
    same = F.col("_file") == F.col("_in")
    for i, g in enumerate(groups):
        same &= quoted(g).eqNullSafe(F.col(f"_group{i}"))
    return placed.join(found, same).select(
        *map(quoted, rows.columns), (F.col("_row") + F.col("_shift")).alias(name), F.col("_of").alias(f"{name}_of"))

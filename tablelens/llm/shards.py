"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked. A row's rank divided by the
size of its source places it on a common scale from 0 to 1, where every source is spread evenly.
Cutting the rows in that order into equal runs gives shards of equal size and equal mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Ranges of the shuffled order, and of the common scale, that are ranked apart. A source that
#: holds a third of all rows is so spread over as many tasks.
RANGES = 4096


def _rank_in_ranges(rows: DataFrame, group: list[str], place: Column, order: list[Column], name: str) -> DataFrame:
    """Add `name`, the 1-based rank of each row in its group, without bringing a group to one task.

    `place` is a row's range, 0 to RANGES - 1, and rises with `order`: each range is ranked apart and
    moved up by the number of rows in the ranges before it.
    """
    ranged = rows.withColumn("_range", place)
    counts = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(*group)
    counts = counts.select(*group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                           F.sum("_rows").over(everyone).alias(f"{name}_of"))
    within = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return (ranged.withColumn("_within", within).join(counts, [*group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_within", "_before"))


def interleaved_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                       source_col: str = "source", seed: int = 17) -> DataFrame:
    """`(id_col, source, size, text_crc32, shard, slot)` per row, shard sizes at most one row apart.

    `size` is the UTF-8 length of the text plus 8, `slot` the row's place in its shard from 0. A
    null text counts as empty and null sources form a source of their own. Repeated rows each get
    a slot; rows that are equal in every column may trade places. Other columns are ignored and an
    empty table gives an empty result. Only ids, hashes and sizes are shuffled, never texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("_id"), F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("_source"),
        (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    rows = rows.withColumn("_hash", F.xxhash64(F.lit(seed), "_id", "text_crc32"))
    by_hash = F.shiftrightunsigned("_hash", 52).cast("int")  # 12 bits: RANGES
    shuffled = [F.shiftrightunsigned("_hash", 1), F.col("_id"), F.col("text_crc32"), F.col("size")]
    ranked = _rank_in_ranges(rows, ["_source"], by_hash, shuffled, "_rank")
    # Each source starts at its own point of its first step, so that small sources do not pile up.
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 12) / F.lit(2.0 ** 52)
    ranked = ranked.withColumn("_part", (F.col("_rank") - 1 + start) / F.col("_rank_of"))
    everything = ranked.withColumn("_all", F.lit(0))
    order = [F.col("_part"), F.xxhash64(F.lit(seed), "_source"), F.col("_source")]
    placed = _rank_in_ranges(everything, ["_all"], F.least(F.floor(F.col("_part") * RANGES), F.lit(RANGES - 1)).cast("int"), order, "_place")
    # Row p of n, from 0, lies in shard floor(p * shards / n), whose first row is ceil(shard * n / shards).
    placed = placed.withColumn("shard", F.expr(f"cast((_place - 1) * {shards} div _place_of as int)"))
    first = F.expr(f"(shard * _place_of + {shards - 1}) div {shards}")
    return placed.select(F.col("_id").alias(id_col), F.when(F.col("_source") != "", F.expr("substr(_source, 2)")).alias("source"), "size",
                         "text_crc32", "shard", (F.col("_place") - 1 - first).alias("slot"))

"""Passages of benchmark items within documents, by a prefix-filtered join of word runs.

An item is cut into windows of successive words. A document holds a window only if it holds every
shingle of it, so it is enough to look for one: the prefix of a window is its rarest shingle in the
documents. Where a document has that shingle, the window's place follows from the shingle's place
within it. Places that reach over an end of the document are dropped, and the others are compared
word by word. Common phrases are hardly ever the rarest of a window, so few comparisons fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tablelens.session import materialize

#: Words of a shingle. Windows with fewer words have one shingle, all their words.
SHINGLE = 3
#: Windows, counted once for every item they are in, that are looked up at a time. They are sent to
#: every executor, some 200 bytes each; a larger benchmark takes more passes over the documents.
WINDOWS_AT_ONCE = 200_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, with only A-Z put in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # then `lower` does the same, and faster
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _shingles(texts: DataFrame, width: int) -> DataFrame:
    """A row for every run of `width` words of `words`, with its `place` from 0 and its hash as `shingle`."""
    # The outer form, since Spark would read the words twice more to leave out texts without any.
    placed = texts.select("*", F.posexplode_outer("words").alias("place", "_word"))
    following = [F.get("words", F.col("place") + i) for i in range(1, width)]
    whole = F.col("place") + width <= F.size("words")
    return placed.where(whole).select(*texts.columns, "place", F.xxhash64("_word", *following).alias("shingle"))


def item_windows(items: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """`(words, items)`: each distinct run of `width` words, or all words of a shorter item, and the items it is in."""
    words = items.select(F.col(item_col).alias("item"), words_of(F.col(text_col)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (width - 1), F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, width))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items"))


def _found(docs: DataFrame, windows: DataFrame, shingle: int, longest: int) -> DataFrame:
    """`(key, hits)`: places of windows in `docs(key, words)`, several of one text in each array."""
    parts = materialize(_shingles(windows, shingle))
    wanted = F.broadcast(parts.select("shingle").distinct())
    counts = _shingles(docs.select("words"), shingle).select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    # A shingle in no document is the rarest: its windows then cost nothing.
    rarity = F.struct(F.coalesce("count", F.lit(0)), "shingle", "place")
    chosen = parts.join(counts, "shingle", "left").groupBy("words").agg(
        F.first("items").alias("items"), F.min_by(F.struct("shingle", "place"), rarity).alias("rarest"))
    prefixes = materialize(chosen.groupBy("rarest.shingle").agg(
        F.collect_list(F.struct(F.col("rarest.place").alias("offset"), "words", "items")).alias("windows")))

    # Only the words around a shingle are kept, so that a long text is not copied for each of its places.
    first = F.greatest(F.col("place") - (longest - shingle), F.lit(0))
    around = F.slice("words", first + 1, 2 * longest - shingle)
    near = materialize(_shingles(docs, shingle).join(F.broadcast(prefixes.select("shingle")), "shingle")
                       .select("key", "shingle", "place", first.alias("first"), around.alias("around")))

    def fits(window: Column) -> Column:
        start = F.col("place") - window["offset"]
        length = F.size(window["words"])
        inside = (start >= 0) & (start - F.col("first") + length <= F.size("around"))
        return inside & (F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == window["words"])

    def hit(window: Column) -> Column:
        return F.struct((F.col("place") - window["offset"]).alias("start"), F.size(window["words"]).alias("length"),
                        window["items"].alias("items"))

    return (near.join(F.broadcast(prefixes), "shingle")
            .select("key", F.transform(F.filter("windows", fits), hit).alias("hits")).where("size(hits) > 0"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`(id_col, n_words, n_hit, passages, items)` per document, with its passages of `width` words from `items`.

    `passages` holds `start` and `length`, in words, of every place of a window, sorted; `n_hit`
    counts the words in any of them, and `items` the ids of the items they come from. An item with
    fewer than `width` words is found where all its words stand. Null texts and texts without a word
    have no passage. Repeated rows stay, each with the same answer; an item without an id is found
    but not named. An empty table of documents gives an empty result, one of items no passage.
    """
    text = F.col(text_col)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest")).alias("key")
    windows = materialize(item_windows(items, item_col, item_text_col, width))
    shingle, number = F.least(F.size("words"), F.lit(SHINGLE)), F.xxhash64("words")
    sizes = windows.groupBy(shingle).agg(F.sum(F.greatest(F.size("items"), F.lit(1)))).collect() or [(SHINGLE, 1)]
    worded = docs.select(key, words_of(text).alias("words"))
    hits = reduce(DataFrame.union, (
        _found(worded, windows.where((shingle == own) & (F.pmod(number, F.lit(passes)) == i)), own, width)
        for own, n in sizes for passes in [-(-n // WINDOWS_AT_ONCE)] for i in range(passes)))

    found = hits.groupBy("key").agg(F.flatten(F.collect_list("hits")).alias("hits"))  # of one text
    places = F.array_sort(F.array_distinct(F.transform("hits", lambda h: F.struct(h["start"], h["length"]))))
    covered = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    found = found.select("key", places.alias("passages"), F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))
    found = found.select("key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "passages", "items")
    counted = docs.select(key, F.size(words_of(text)).cast("long").alias("n_words"))
    return counted.join(found, "key", "left").select(
        F.col("key.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("passages", "items")))

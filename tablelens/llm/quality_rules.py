"""Quality rules: repetition, length and divergence from the usual make-up of a language.

A reference is learned per language from all documents: how often each class of character occurs,
and each of the most common words. Menus, symbol noise, shouting and word lists have another
make-up. Their Jensen-Shannon distance to even the nearest reference is large, and they are
rejected, unless the text is too short for its histogram to mean anything. Languages may be
labelled wrongly, so the references of the larger ones hold for every document; that of a small
one, which a few odd texts can shape, holds for its own. Documents of a language with too few
words for a reference are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tablelens.llm.words import as_bytes, window_hashes, word_hashes
from tablelens.session import materialize

#: Classes: lower case, upper case, digits, white space, sentence marks, other ASCII marks, beyond ASCII.
CLASSES = 7
_CLASS = np.full(256, 5)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASS[128:] = 6
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
#: Words are counted in so many buckets by hash; those of common words stand out by far.
BUCKETS = 4096
#: Common words per language.
COMMON = 32
#: A language has a reference if it has this many words, enough for a steady histogram.
LEAST_WORDS = 2000
#: Its reference holds for documents of other languages too if it makes up this share of all words.
LEAST_SHARE = 0.005
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; the greatest distances hold from `judged_words` words on.

    The shares of common words in a text of n words stray from those of its language by about
    1 / sqrt(n), so their limit falls with n, from `word_distance` to `long_word_distance`. A text
    without any common word is about 0.39 from its language and over the limit from 100 words on.
    """

    least_words: int = 20
    most_repeated_percent: int = 30
    judged_words: int = 40
    class_distance: float = 0.28
    word_distance: float = 0.42
    long_word_distance: float = 0.22
    word_distance_spread: float = 1.6

    def greatest_word_distance(self, n_words: int) -> float:
        return min(self.word_distance, self.long_word_distance + self.word_distance_spread / max(n_words, 1) ** 0.5)


def histograms(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters by class, and words by bucket with A-Z read as a-z."""
    starts = data[(data & 0xC0) != 0x80]
    words = (word_hashes(data, lower_ascii=True) & np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.bincount(_CLASS[starts], minlength=CLASSES), np.bincount(words, minlength=BUCKETS)


def repeated_words(words: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in some run of `width` words which occurs at least twice in the text."""
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, again))
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return int((np.cumsum(edge) > 0).sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, 0 to 1, of distribution `p` to each row of `q`."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(axis=-1) / 2, 0, 1))


@dataclass(frozen=True)
class LanguageReferences:
    """A row per language: shares of the character classes, its common words' buckets and their shares.

    `shared` marks the references that hold for documents of every language.
    """

    langs: list[str | None]
    shared: np.ndarray
    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray

    def distances(self, data: np.ndarray, lang: str | None) -> tuple[float, float]:
        """Distances of a text's character classes and common words to the nearest reference of each.

        Both are 0 if the text's language has no reference.
        """
        classes, words = histograms(data)
        if lang not in self.langs or not words.sum():
            return 0.0, 0.0
        held = self.shared.copy()
        held[self.langs.index(lang)] = True
        by_class = js_distance(classes / classes.sum(), self.classes[held])
        shares = words[self.common[held]] / words.sum()
        shares = np.c_[shares, 1 - shares.sum(axis=1)]
        return float(by_class.min()), float(js_distance(shares, self.words[held]).min())


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageReferences:
    """References from the counts of all documents; null languages count as one more language.

    Only counts leave the executors: one per language and bucket, summed before they are sent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = np.concatenate(histograms(as_bytes(text.as_py())))
                sums[lang] = sums.get(lang, 0) + counts
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                             ["lang", "at", "n"])

    counts = docs.select(F.col(text_col), F.col(lang_col).cast("string")).mapInArrow(count, "lang string, at long, n long")
    counts = materialize(counts.groupBy("lang", "at").agg(F.sum("n").alias("n")))
    totals = counts.where(F.col("at") >= CLASSES).groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("words"))
    least = LEAST_SHARE * (totals.agg(F.sum("words")).first()[0] or 0)
    steady = totals.where(F.col("words") >= LEAST_WORDS)
    rows = counts.join(F.broadcast(steady), F.col("lang").eqNullSafe(F.col("of")), "left_semi").toArrow()
    table: dict[str | None, np.ndarray] = {}
    for lang, at, n in zip(*(rows[name].to_pylist() for name in ("lang", "at", "n"))):
        table.setdefault(lang, np.zeros(CLASSES + BUCKETS))[at] = n
    shared, classes, common, shares = [], [], [], []
    for counts_of in table.values():
        words_of = counts_of[CLASSES:]
        top = np.argsort(-words_of, kind="stable")[:COMMON]
        share = words_of[top] / words_of.sum()
        shared.append(words_of.sum() >= least)
        classes.append(counts_of[:CLASSES] / counts_of[:CLASSES].sum())
        common.append(top)
        shares.append(np.r_[share, 1 - share.sum()])
    return LanguageReferences(list(table), np.array(shared, bool), np.array(classes),
                              np.array(common, np.int64).reshape(-1, COMMON), np.array(shares))


_RESULT = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
           "base_failed: boolean, class_distance: double, word_distance: double, kept: boolean>")


def quality_verdict(text: Column, lang: Column, references: LanguageReferences,
                    rules: QualityRules = QualityRules()) -> Column:
    """A struct with the text's counts, its distances and whether the rules keep it.

    Null, empty and blank texts have no words and fail the least length. A text is judged whole,
    whatever its length, and by itself, so that copies in one language get the same verdict.
    """
    def judge(text: str | None, lang: str | None) -> dict:
        data = as_bytes(text)
        words = word_hashes(data)
        n, repeated = len(words), repeated_words(words)
        failed = n < rules.least_words or 100 * repeated > rules.most_repeated_percent * n
        classes, common = references.distances(data, lang)
        usual = n < rules.judged_words or (classes <= rules.class_distance and common <= rules.greatest_word_distance(n))
        characters = (data & 0xC0) != 0x80
        return {"n_words": n, "word_chars": int(characters.sum() - (_CLASS[data] == 3).sum()),
                "n_symbols": int(_SYMBOL[data].sum()), "n_dup_lines": repeated_lines(data.tobytes()),
                "n_repeat_words": repeated, "base_failed": failed, "class_distance": classes,
                "word_distance": common, "kept": not failed and usual}

    result_type = to_arrow_type(DataType.fromDDL(_RESULT))

    @F.arrow_udf(_RESULT)
    def verdicts(texts: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array([judge(t.as_py(), lang.as_py()) for t, lang in zip(texts, langs)], result_type)

    return verdicts(text, lang.cast("string"))

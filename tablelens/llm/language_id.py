"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier on letter trigrams tells
the languages whose codewords have a 1 there from those with a 0. A text gets the language whose
codeword costs least against all classifiers' votes, sure votes counting more than doubtful ones.
A few wrong bits do no harm, and a close second codeword shows that the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.words import as_bytes

#: Trigrams are counted in so many buckets by hash.
BUCKETS = 1 << 13
UNKNOWN = "und"
#: Bytes as trigrams see them: ASCII letters in lower case, other characters' bytes, and one mark for the rest.
_SEEN = np.zeros(256, np.uint32)
_SEEN[ord("a"):ord("z") + 1] = _SEEN[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SEEN[128:] = np.arange(128, 256)


def trigram_counts(data: np.ndarray) -> np.ndarray:
    """Trigrams of letters and word ends per bucket; runs of other characters count as one word end."""
    seen = np.r_[np.uint32(0), _SEEN[data], np.uint32(0)]
    seen = seen[np.r_[True, (seen[1:] != 0) | (seen[:-1] != 0)]]
    grams = (seen[:-2] << np.uint32(16)) + (seen[1:-1] << np.uint32(8)) + seen[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(languages: int) -> np.ndarray:
    """A row of 1 and -1 per language. Up to five languages use every way to tell them apart, more a fixed random choice."""
    if languages <= 5:
        numbers = np.arange(1, 2 ** max(languages - 1, 0))
        bits = (numbers[None, :] >> np.arange(languages)[:, None]) & 1
    else:
        bits = np.random.default_rng(5).integers(0, 2, (languages, int(15 * np.log2(languages))))
        bits[0, bits.all(axis=0)] = 0
        bits[0, ~bits.any(axis=0)] = 1
    return 2 * bits - 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, how sure it is from 0 to 1, and whether a second language comes close."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, True
        counts = trigram_counts(as_bytes(text))
        votes = counts @ self.weights / np.sqrt(counts.sum())
        loss = np.logaddexp(0, -self.codes * votes).sum(axis=1)
        share = np.exp(loss.min() - loss)
        best = int(loss.argmin())
        score = float(share[best] / share.sum())
        return self.languages[best], score, score < 0.75


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows that have a text and a language; the executors send one count per language and trigram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + trigram_counts(as_bytes(text.as_py()))
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                             ["lang", "at", "n"])

    rows = docs.select(F.col(text_col), F.col(lang_col)).dropna().mapInArrow(count, "lang string, at long, n long")
    rows = rows.groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, rows["lang"]), rows["at"]] += rows["n"]
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    # Languages count alike on either side of a bit, however many documents each has.
    weights = np.log(ones.T @ shares / ones.sum(axis=0)[:, None]) - np.log(zeros.T @ shares / zeros.sum(axis=0)[:, None])
    return LanguageModel(languages, codes, weights.T)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of `lang`, `score` and `ambiguous`; `und` for null texts and those without a letter."""
    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        langs, scores, unsure = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
                                          ["lang", "score", "ambiguous"])

    return predict(text)

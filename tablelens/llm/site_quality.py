"""Document quality from the text itself and from the sites that documents come from.

A logistic classifier reads each text. The averages of its scores per host, and per path within a
host, tell how good a site tends to be. Sites with few documents say little, so a path's average
is drawn towards its host's and a host's towards that of all documents; how strongly follows from
how much hosts and paths differ. The site's odds then shift the document's own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tablelens.llm.quality_rules import CLASSES, _CLASS
from tablelens.llm.words import as_bytes, word_spans
from tablelens.session import materialize

#: Labelled rows that the classifier is fitted on, at most; they are chosen by hash.
FITTED_ROWS = 20_000
#: Greatest weight of a document's site against its text, in units of log odds.
SITE_WEIGHT = 0.5


def evidence(data: np.ndarray) -> np.ndarray:
    """Features of a text: shares of character classes, word lengths, words without a letter or digit, repeats."""
    starts, ends = word_spans(data)
    if not len(starts):
        return np.zeros(CLASSES + 5)
    kinds = _CLASS[data]
    characters = (data & 0xC0) != 0x80
    lengths = ends - starts
    spoken = np.add.reduceat(np.isin(kinds, (0, 1, 2, 6)), starts) > 0
    shouted = np.add.reduceat(kinds == 0, starts) == 0
    # Neighbours of equal length and equal first and last byte are taken for repeats of one word.
    same = (lengths[1:] == lengths[:-1]) & (data[starts[1:]] == data[starts[:-1]]) & (data[ends[1:] - 1] == data[ends[:-1] - 1])
    return np.r_[np.bincount(kinds[characters], minlength=CLASSES) / characters.sum(), np.log1p(len(starts)),
                 np.log(lengths.mean()), 1 - spoken.mean(), shouted.mean(), same.sum() / len(starts)]


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on standardised features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale @ self.weights[1:] + self.weights[0], -8, 8)


def fit_classifier(features: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> TextClassifier:
    """Newton's method; without both kinds of label every text gets the labels' average."""
    center, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.c_[np.ones(len(features)), (features - center) / scale]
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (good - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return TextClassifier(center, scale, weights)


def learn_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", most_rows: int = FITTED_ROWS) -> TextClassifier:
    """Fit on at most `most_rows` labelled documents; null labels, ids and texts are left out.

    Only their features reach the driver, and only their ids and labels the executors. Without any labelled document all texts get even odds.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good")).dropna()
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()

    @F.arrow_udf("array<double>")
    def features_of(column: pa.Array) -> pa.Array:
        return pa.array([evidence(as_bytes(t.as_py())) for t in column], pa.list_(pa.float64()))

    rows = texts.join(F.broadcast(chosen), "id").select(features_of("text").alias("x"), "good").toPandas()
    if not len(rows):
        return TextClassifier(np.zeros(CLASSES + 5), np.ones(CLASSES + 5), np.zeros(CLASSES + 6))
    return fit_classifier(np.stack(rows["x"]), rows["good"].to_numpy())


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: Column, center: Column) -> float:
    """Documents' worth of evidence that the average around a group stands for, from how widely groups differ."""
    spread = F.sum(F.col("n") * (mean - center) ** 2) / F.sum("n")
    even = F.sum(F.col("n") * center * (1 - center)) / F.sum("n")
    found = groups.agg((even / F.greatest(spread, F.lit(1e-6)) - 1).alias("s")).first()["s"]
    return min(max(found or 1.0, 1.0), 1e4)


def with_site_quality(docs: DataFrame, classifier: TextClassifier, host: Column, path: Column, text_col: str = "text",
                      name: str = "site_quality", least: float = 0.5) -> DataFrame:
    """Add a struct column `name` of `text_odds`, `host_mean`, `path_mean`, `quality` and `kept` to all rows.

    `host` and `path` say where a document is from; nulls form groups of their own. A document's
    own score is taken out of its path's before that is used. Null and empty texts are judged by
    the features of an empty text. `kept` holds from a quality of `least` on.
    """
    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(np.stack([evidence(as_bytes(t.as_py())) for t in texts])) if len(texts) else [],
                        pa.float64())

    columns = docs.columns
    # Odds are never null. Saying so keeps Spark from scoring all texts once more to filter out nulls before the join.
    odds = F.coalesce(log_odds(text_col), F.lit(0.0))
    scored = docs.select(F.struct(*columns).alias("doc"), host.alias("host"), path.alias("path"), odds.alias("odds"))
    score = 1 / (1 + F.exp(-F.col("odds")))
    paths = materialize(scored.groupBy("host", "path").agg(F.sum(score).alias("good"), F.count(F.lit(1)).alias("n")))
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy(F.col("host").alias("site")).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    pull = _strength(hosts.withColumn("n", F.col("host_n")), F.col("host_good") / F.col("host_n"), F.lit(overall))
    hosts = hosts.select("site", ((F.col("host_good") + pull * overall) / (F.col("host_n") + pull)).alias("host_mean"))
    sites = materialize(paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).withColumnsRenamed(
        {"host": "of_host", "path": "of_path"}).drop("site"))
    pull = _strength(sites, F.col("good") / F.col("n"), F.col("host_mean"))
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path")))
    path_mean = (F.col("good") - score + pull * F.col("host_mean")) / (F.col("n") - 1 + pull)
    joined = joined.withColumn("path_mean", F.least(F.greatest(path_mean, F.lit(1e-4)), F.lit(1 - 1e-4)))
    shift = SITE_WEIGHT * (_odds(F.col("path_mean")) - float(np.log(overall / (1 - overall))))
    joined = joined.withColumn("quality", 1 / (1 + F.exp(-(F.col("odds") + shift))))
    verdict = F.struct(F.col("odds").alias("text_odds"), "host_mean", "path_mean", "quality",
                       (F.col("quality") >= least).alias("kept"))
    return joined.select(*[F.col("doc")[c].alias(c) for c in columns if c != name], verdict.alias(name))

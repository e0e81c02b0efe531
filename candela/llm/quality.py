"""A document grader: ordinal regression on hashed text features.

Ratings have an order (harmful, poor, good), so one score per document is learned
together with the thresholds that separate neighbouring grades (a cumulative-link
model): P(grade >= k) = sigmoid(score - threshold_k). Documents can then be ranked
by expected grade or selected by the chance of reaching a grade.

The score is a weighted sum of hashed features of the text: which words and
beginnings of words occur, how common each word shape is (letters, digits and punctuation, runs collapsed), and how
often a word repeats its predecessor. The model is fitted on a bounded sample of
rated documents and is small, so it travels to the tasks that score the corpus.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import ship_package

BUCKETS = 1 << 22
# At most so many rated documents are learned from; more change the weights little.
MAX_RATED = 8_000
_SHAPE = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^a0])\1+"), r"\1\1"))
# Inflected forms share their first letters.
_BEGINNINGS = (3, 4, 5, 6, 7)
_MOST_WORDS = 500_000
# A feature counts as the square root of its share of the words, so long and short texts compare; times this.
_SCALE = 5.0
# Added to a text's length, so that a few words alone do not decide.
_EXTRA_WORDS = 5


class TextFeatures:
    """Hashed features of texts; remembers the buckets of the words it has seen."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        # Per word seen: the bucket of its shape, of the bare word, and of the bare word's beginnings.
        self.table = np.zeros((1024, 2 + len(_BEGINNINGS)), np.int32)

    def _bucket(self, feature: str) -> int:
        return crc32(feature.encode("utf-8", "replace")) % self.buckets

    def _learn(self, word: str) -> None:
        shape = word
        for pattern, sign in _SHAPE:
            shape = pattern.sub(sign, shape)
        if len(word) > 1 and word.isupper():
            shape = "upper " + shape
        bare = word.strip(string.punctuation).lower()
        if len(self.seen) == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[len(self.seen)] = [self._bucket("shape " + shape), self._bucket("word " + bare),
                                      *(self._bucket("begins " + bare[:n]) for n in _BEGINNINGS)]
        self.seen[word] = len(self.seen)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets (distinct) and values of one text; both empty for a text without words."""
        words = text.split()
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.float32)
        if len(self.seen) > _MOST_WORDS:
            self.forget()
        for word in set(words).difference(self.seen):
            self._learn(word)
        rows = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        again = np.mean(rows[1:] == rows[:-1]) if len(words) > 1 else 0.0
        distinct, counts = np.unique(rows, return_counts=True)
        ids, which = np.unique(np.append(self.table[distinct], self._bucket("again")), return_inverse=True)
        counts = np.repeat(counts / (len(words) + _EXTRA_WORDS), self.table.shape[1])
        shares = np.bincount(which, np.append(counts, again))
        return ids.astype(np.int32), (_SCALE * np.sqrt(shares)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Grader:
    """Fitted weights per feature bucket, and the thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...: one row per score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_grader(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, buckets: int = BUCKETS,
               least_documents: int = 10, penalty: float = 1e-4, steps: int = 200,
               rate: float = 0.1) -> Grader:
    """Maximum likelihood of the cumulative-link model with an L2 penalty, by full-batch Adam.

    Buckets seen in fewer than ``least_documents`` texts keep weight zero; a text
    without features teaches nothing.
    """
    grades = np.asarray(grades)
    levels = int(grades.max()) if len(grades) else 0
    if levels == 0:
        return Grader(np.zeros(buckets, np.float32), np.zeros(0))
    ids = np.concatenate([ids for ids, _ in features])
    seen = np.bincount(ids, minlength=buckets)
    known = np.flatnonzero(seen >= least_documents)
    use = seen[ids] >= least_documents
    bounds = np.concatenate([[0], np.cumsum([len(i) for i, _ in features])])
    bounds = np.concatenate([[0], np.cumsum(use)])[bounds]  # where each document's remaining entries begin
    values = np.concatenate([v for _, v in features])[use]
    place = np.zeros(buckets, np.int32)
    place[known] = np.arange(len(known))
    ids, size = place[ids[use]], len(known)
    # Parameters: weights, the first threshold, and the logarithms of the gaps between thresholds.
    theta = np.zeros(size + levels)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gradient = _gradient(theta, size, ids, values, bounds, grades)
        gradient[:size] += penalty * theta[:size]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(buckets, np.float32)
    weights[known] = theta[:size]
    return Grader(weights, _thresholds(theta[size:]))


def _thresholds(raw: np.ndarray) -> np.ndarray:
    return raw[0] + np.concatenate([[0.0], np.cumsum(np.exp(raw[1:]))])


def _gradient(theta: np.ndarray, size: int, ids: np.ndarray, values: np.ndarray, bounds: np.ndarray,
              grades: np.ndarray) -> np.ndarray:
    """The slope of the documents' mean negative log-likelihood."""
    n, levels = len(grades), len(theta) - size
    scores = np.diff(np.concatenate([[0.0], np.cumsum(theta[ids] * values)])[bounds])
    above = np.column_stack([np.ones(n), _sigmoid(scores[:, None] - _thresholds(theta[size:])), np.zeros(n)])
    at, after = above[np.arange(n), grades], above[np.arange(n), grades + 1]
    chance = np.maximum(at - after, 1e-12) * n
    slope_at, slope_after = at * (1 - at) / chance, after * (1 - after) / chance
    # A threshold's slope comes from the grades on its two sides; a gap moves every threshold above it.
    cuts = np.array([slope_at[grades == k + 1].sum() - slope_after[grades == k].sum() for k in range(levels)])
    return np.concatenate([np.bincount(ids, np.repeat(slope_after - slope_at, np.diff(bounds)) * values, size), [cuts.sum()],
                           np.cumsum(cuts[::-1])[::-1][1:] * np.exp(theta[size + 1:])])


def train_grader(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED, id_col: str = "doc_id",
                 text_col: str = "text", **fit) -> Grader:
    """Fit a :class:`Grader` on at most ``max_rated`` rows of ``ratings`` (the id column and grade, 0 the worst).

    Rated rows are taken in the order of a hash of their id; those with a null id
    or grade, or without a document, are passed over.
    """
    ship_package(docs.sparkSession)
    rated = (ratings.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("rated_id"), F.col("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("rated_id"), "grade").limit(max_rated))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        F.broadcast(rated), F.col("id") == F.col("rated_id")).select("rated_id", "grade", "text")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"rated_id": batch["rated_id"].astype(str), "grade": batch["grade"],
                                "ids": [i.tobytes() for i, _ in found], "values": [v.tobytes() for _, v in found]})

    def learn(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["rated_id", "grade", "ids"], ignore_index=True)
        fitted = fit_grader([(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32))
                             for i, v in zip(table["ids"], table["values"])], table["grade"].to_numpy(int), **fit)
        known = np.flatnonzero(fitted.weights).astype(np.int32)
        return pd.DataFrame({"ids": [known.tobytes()], "weights": [fitted.weights[known].tobytes()],
                             "thresholds": [fitted.thresholds.tobytes()]})

    # The sample is bounded, so one task learns from it; only the weights reach the driver.
    features = texts.mapInPandas(extract, "rated_id string, grade int, ids binary, values binary")
    fitted = features.groupBy(F.lit("all")).applyInPandas(learn, "ids binary, weights binary, thresholds binary").first()
    grader = Grader(np.zeros(fit.get("buckets", BUCKETS), np.float32), np.zeros(0))
    if fitted:
        grader.weights[np.frombuffer(bytes(fitted.ids), np.int32)] = np.frombuffer(bytes(fitted.weights), np.float32)
        grader.thresholds = np.frombuffer(bytes(fitted.thresholds))
    return grader


def grade_documents(docs: DataFrame, grader: Grader, text_col: str = "text") -> DataFrame:
    """``docs`` with expected_grade and grade_chances, P(grade >= k) for k = 1, 2, ...

    A null or empty text has no features; its grade follows from the thresholds alone.
    Columns of these names that ``docs`` already has are replaced.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(grader)

    @F.pandas_udf("struct<expected_grade double, grade_chances array<double>>")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features, fitted = TextFeatures(), model.value
        for texts in batches:
            scores = np.array([float(np.dot(fitted.weights[i], v)) for i, v in map(features, texts)])
            chances = fitted.reach(scores)
            yield pd.DataFrame({"expected_grade": chances.sum(axis=1), "grade_chances": list(chances)})

    return docs.withColumn("_grade", grade(F.coalesce(text_col, F.lit("")))).select(
        *[c for c in docs.columns if c not in ("expected_grade", "grade_chances")], "_grade.expected_grade", "_grade.grade_chances")

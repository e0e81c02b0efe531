"""The main text of web pages, by gradient-boosted trees over page elements.

Every block element gets features of its place, its name, its text and the text
below it, and the trees give the chance that it belongs to the article. Deciding
each element alone could keep a paragraph inside a dropped menu. So the decision is
taken for the whole tree of elements at once: the likeliest choice in which nothing
is kept inside something dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.dom import Page, features
from candela.llm.sample_pages import PageMaker
from candela.session import ship_package

SAMPLE_PAGES = 800
_PAGES_AT_ONCE = 100


@dataclass
class Trees:
    """Boosted regression trees as arrays: feature (-1 at a leaf), threshold, left and right child, value."""

    trees: list[np.ndarray]

    def chances(self, table: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(table))
        for tree in self.trees:
            at = np.zeros(len(table), int)
            while True:
                feature = tree["feature"][at]
                inner = feature >= 0
                if not inner.any():
                    break
                left = table[np.arange(len(table)), np.maximum(feature, 0)] <= tree["threshold"][at]
                at = np.where(inner, np.where(left, tree["left"][at], tree["right"][at]), at)
            margin += tree["value"][at]
        return 1 / (1 + np.exp(-2 * margin))


def _as_array(tree, weight: float) -> np.ndarray:
    """A fitted tree, read from the model Spark holds."""
    rows, waiting = [], [(tree._call_java("rootNode"), None, None)]
    while waiting:
        node, parent, side = waiting.pop()
        if parent is not None:
            rows[parent][side] = len(rows)
        if node.getClass().getSimpleName() == "LeafNode":
            rows.append([-1, 0.0, 0, 0, weight * node.prediction()])
        else:
            waiting += [(node.leftChild(), len(rows), 2), (node.rightChild(), len(rows), 3)]
            rows.append([node.split().featureIndex(), node.split().threshold(), 0, 0, 0.0])
    return np.array([tuple(r) for r in rows], [("feature", int), ("threshold", float), ("left", int), ("right", int), ("value", float)])


def train_extractor(spark: SparkSession, pages: int = SAMPLE_PAGES, seed: int = 11) -> Trees:
    """Fit the trees on the elements of ``pages`` sample pages."""
    maker = PageMaker(seed)
    parsed = [Page(maker.page()) for _ in range(pages)]
    table, _, _ = features(parsed)
    main = np.concatenate([p.main for p in parsed])
    rows = spark.createDataFrame(list(zip(table.tolist(), main.astype(float).tolist())), "values array<double>, label double")
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed).fit(
        rows.select(array_to_vector("values").alias("features"), "label"))
    return Trees([_as_array(tree, weight) for tree, weight in zip(model.trees, model.treeWeights)])


def decide(chances: np.ndarray, parents: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice in which a kept element's parent is kept too."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep, drop = np.log(chances), np.log(1 - chances)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depths[order])) + 1)
    for level in levels[:0:-1]:
        np.add.at(keep, parents[level], np.maximum(keep[level], drop[level]))
        np.add.at(drop, parents[level], drop[level])
    kept = keep > drop
    for level in levels[1:]:
        kept[level] &= kept[parents[level]]
    return kept


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    """The main text of each page: its kept blocks, joined by one space."""
    parsed = [Page(p) for p in pages]
    kept, first, texts = decide(trees.chances((found := features(parsed))[0]), *found[1:]), 0, []
    for page in parsed:
        texts.append(" ".join(text for node, text, _ in page.segments if kept[first + node]))
        first += len(page.tags)
    return texts


def extract_text(pages: DataFrame, trees: Trees, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``out_col``, the main text of each page's HTML.

    Character references are decoded and white space within a block becomes one space.
    A null page, and one without main text, gives an empty text. A page cut off
    inside a tag loses that tag only. All other columns and rows stay.
    """
    ship_package(pages.sparkSession)
    model = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = list(batch)
            yield pd.Series([text for at in range(0, len(pages), _PAGES_AT_ONCE)
                             for text in main_texts(pages[at:at + _PAGES_AT_ONCE], model.value)], dtype=object)

    return pages.withColumn(out_col, extract(F.coalesce(html_col, F.lit(""))))

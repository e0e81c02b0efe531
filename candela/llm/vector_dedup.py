"""Near-duplicate vectors: spherical k-means cells, compared in blocks.

Vectors are compared only with others of their label. Centroids learned from a
bounded sample cut the sphere into cells. A vector is compared within its own cell
and also visits every cell whose border is closer than the angle that still counts as
a link, so no link is lost between cells. Cells are compared in blocks of bounded size
by matrix products; of a block's links only their number per vector and the local
groups leave the task, never the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.merkle import placed
from candela.llm.tables import stored
from candela.session import ship_package

LEAST_COSINE = 0.98
# Centroids are fitted on at most so many vectors; every vector is then assigned.
FITTED_VECTORS = 20_000
# Vectors aimed at per label and cell, the most cells, and the most vectors on a side of one matrix product.
CELL_VECTORS, MOST_CELLS, BLOCK_VECTORS = 2048, 512, 1024


def fit_centroids(vectors: DataFrame, cells: int, seed: int = 5) -> np.ndarray:
    """Unit centroids of a spherical k-means over a bounded sample of ``vectors`` (id, vector)."""
    sample = vectors.orderBy(F.xxhash64(F.lit(seed), "id")).limit(FITTED_VECTORS)
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=10, seed=seed, featuresCol="point").fit(
        sample.select(array_to_vector("vector").alias("point")))
    centroids = np.array(model.clusterCenters())
    lengths = np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids / np.where(lengths > 0, lengths, 1)


def cells_of(points: np.ndarray, centroids: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's own cell, and which lower-numbered cells it must visit.

    Cells c and h meet in the plane through the origin across c - h. A vector further
    from that plane than the linking angle has no linked vector on the other side. Of
    two linked vectors in different cells, the one in the higher visits the lower.
    """
    near = points @ centroids.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    gap = near[np.arange(len(points)), home][:, None] - near
    reach = math.sqrt(max(0.0, 1 - least_cosine ** 2)) if least_cosine > 0 else math.inf
    visits = gap <= apart[home] * reach + 1e-9
    return home, visits & (np.arange(len(centroids)) < home[:, None])


def _links_in_block(rows: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between the two sides of a block: per vector, how many vectors it meets, and its local group."""
    rows = rows.sort_values("id", ignore_index=True)
    points = np.stack(rows["vector"].to_numpy()).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = points @ points.T >= least_cosine
    left, right, visitor = rows["left"].to_numpy(), rows["right"].to_numpy(), rows["visitor"].to_numpy()
    part = rows["part"].to_numpy()
    if left[0] != right[0]:
        linked &= part[:, None] != part[None]
    linked &= ~(visitor[:, None] & visitor[None])
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while True:
        least = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
        if (least == group).all():
            break
        group = least
    ids = rows["id"].to_numpy()
    found = pd.DataFrame({"id": ids, "links": linked @ rows["copies"].to_numpy(), "root": ids[group]})
    return found[found["links"] > 0]


def dedup_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id",
                  vector_col: str = "embedding", label_col: str = "label", cells: int | None = None) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``; the smallest id of a group stays.

    One row per row: the id column, n_links (other vectors linked directly), component_id
    (smallest id reachable by links, itself included) and kept. Vectors that are null,
    empty or zero, or hold a null or a non-finite number, and rows without a label link
    with nothing; so do vectors of different lengths. Rows that repeat an id, or have none,
    are vectors of their own, of which a group keeps one; a missing id comes after all
    others, so only a group without any id has a null component_id. Other columns are not read.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).alias("label"))
    if not rows.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return _by_place(rows, least_cosine, cells).withColumnRenamed("id", id_col)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    own = ["label", "vector"]
    distinct = stored(rows.where(usable).groupBy(*own).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
                      "vectors").withColumn("dims", F.size("vector"))
    shapes = distinct.groupBy("dims").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("label").alias("labels"))
    links = None
    for dims, n, labels in shapes.collect():
        part = distinct.where(F.col("dims") == dims)
        count = cells or min(MOST_CELLS, max(1, round(n / labels / CELL_VECTORS)))
        found = _linked(part, fit_centroids(part, count) if count > 1 else np.ones((1, dims)), least_cosine)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    first = distinct.select("id", "copies", *own).join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(groups, "id", "left").select(
            *own, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"))
    first = stored(first, "distinct-vectors")
    # Components are named by the smallest id of a group's distinct vectors, which is the smallest of all their copies.
    return rows.join(first, own, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col(id_col) == F.col("component_id"))


def _by_place(rows: DataFrame, least_cosine: float, cells: int | None) -> DataFrame:
    """Link rows whose ids do not tell them apart, by their places in the order of the ids."""
    order = [F.col("id").isNull().alias("missing"), "id", "vector", "label"]
    numbered = stored(placed(rows.select(F.lit("").alias("tree"), *order), ["missing", "id"]), "numbered")
    found = dedup_vectors(numbered, least_cosine, "at", "vector", "label", cells)
    names = numbered.select("at", "id")
    return found.join(names, "at").join(names.select(F.col("at").alias("component_id"), F.col("id").alias("_name")), "component_id").select(
        "id", "n_links", F.col("_name").alias("component_id"), "kept")


def _linked(distinct: DataFrame, centroids: np.ndarray, least_cosine: float) -> DataFrame:
    """Links of vectors of one length, by block: id, links and root."""
    kind = distinct.schema["label"].dataType.simpleString()

    def assign(batches):
        for batch in batches:
            if batch.empty:
                continue
            points = np.stack(batch["vector"].to_numpy())
            points = points / np.linalg.norm(points, axis=1, keepdims=True)
            for at in range(0, len(points), 1000):
                home, visits = cells_of(points[at:at + 1000], centroids, least_cosine)
                part = batch.iloc[at:at + 1000]
                yield part.assign(cell=home, visitor=False)
                row, cell = np.nonzero(visits)
                yield part.iloc[row].assign(cell=cell, visitor=True)

    placed = stored(distinct.select("id", "label", "vector", "copies").mapInPandas(
        assign, f"id bigint, label {kind}, vector array<double>, copies bigint, cell int, visitor boolean"), "cells")
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("parts"))
    dealt = placed.join(sizes, ["label", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    # Each part of a cell meets itself and every other part once.
    meets = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id", "label", "vector", "copies", "cell", "visitor", "part", F.least("part", "other").alias("left"),
        F.greatest("part", "other").alias("right"))
    return meets.groupBy("label", "cell", "left", "right").applyInPandas(
        lambda rows: _links_in_block(rows, least_cosine), "id bigint, links bigint, root bigint")

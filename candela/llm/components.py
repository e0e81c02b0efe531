"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: rows of id and component_id.

    ``links`` has whole-number columns a and b. Every edge points from its larger to
    its smaller end. In turn, edges that end at a node are moved on to that node's
    smallest neighbour, and all smaller neighbours of a node are tied to the smallest
    of them, until each node has one edge left, to its component's smallest id. The
    smallest neighbours are stored before they are joined, so Spark can split the
    edges of a node that has very many. Ids without a link to another id get no row.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
        nearest = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "nearest").withColumnRenamed("a", "node")
        moved = stored(edges.join(nearest, edges["b"] == nearest["node"], "left")
                       .select("a", F.coalesce("least", "b").alias("b")).distinct(), "edges")
        nearest = stored(moved.groupBy("a").agg(F.min("b").alias("least")), "nearest").withColumnRenamed("a", "node")
        tied = moved.join(nearest, moved["a"] == nearest["node"])
        edges = stored(tied.select("a", F.col("least").alias("b"))
                       .union(tied.where("b != least").select("b", "least")).distinct(), "edges")

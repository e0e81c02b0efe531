"""A manifest that proves which rows a dataset holds: a Merkle tree over all of them.

Every row is a leaf, the hash of its fields. Within a group of rows, ordered by id,
each run of eight nodes is hashed into a parent, until one node is left, the group's
root; the groups' roots are joined into the dataset's root in the same way. Whoever
knows that one hash can check any row with a few others, its proof.

A parent's children are spread over eight columns, one for each place. All columns
together hash to the parent; the columns around a child's own are its siblings. So a
level costs one aggregation on the way up, and on the way down the proofs of parents
pass to their children without the long proofs of leaves ever being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left: string, right: string>>"


def joined_digest(*parts: Column) -> Column:
    """SHA-256 of the parts written one after another, as lowercase hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """The hash of one row: each field as its length in bytes, a colon and its value, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return joined_digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash leads to, with the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, level: joined_digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """One hash for a whole proof: of all siblings, level by level from the leaf up, left to right."""
    return joined_digest(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""))


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place ``at`` within its tree, from 0, and the tree's number of nodes ``n``.

    Nodes are sorted over all tasks, so a tree that holds most of them is no burden to one.
    """
    rows = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("_row", F.monotonically_increasing_id()), "sorted-nodes")
    part = F.shiftright("_row", 33)
    runs = rows.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # A run is one task's share of a tree: there are no more of them than tasks and trees.
    trees = runs.groupBy("tree").agg(F.sum("_n").alias("n"), F.sort_array(F.collect_list(F.struct("_part", "_n"))).alias("_runs"))
    before = trees.select("tree", "n", F.explode("_runs").alias("_run"), "_runs").select(
        "tree", "n", F.col("_run._part").alias("_part"),
        F.aggregate(F.filter("_runs", lambda r: r["_part"] < F.col("_run._part")), F.lit(0).cast("bigint"),
                    lambda total, r: total + r["_n"]).alias("_before"))
    begins = runs.join(before, ["tree", "_part"]).select("tree", "_part", "n", (F.col("_before") - F.col("_first")).alias("_shift"))
    return rows.withColumn("_part", part).join(begins, ["tree", "_part"]).withColumn(
        "at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of eight nodes: its children in columns c0 to c7, and its own place and hash."""
    slots = [F.max(F.when(F.pmod("at", F.lit(FANOUT)) == k, F.struct("digest", "row"))).alias(f"c{k}") for k in range(FANOUT)]
    spread = nodes.where("n > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"),
                                          F.ceil(F.col("n") / FANOUT).alias("n")).agg(*slots)
    digest = joined_digest(*(F.coalesce(f"c{k}.digest", F.lit("")) for k in range(FANOUT)))
    return stored(spread.withColumn("digest", digest), "parents")


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above the leaves, lowest first, and each tree's root."""
    levels, nodes = [], leaves
    most = leaves.agg(F.max("n")).first()[0] or 0
    roots = leaves.where("n = 1").select("tree", "digest")
    while most > 1:
        levels.append(_parents(nodes))
        nodes = levels[-1].select("tree", "at", "n", "digest", F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))
        roots = roots.union(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // FANOUT)
    return levels, stored(roots, "roots")


def _descend(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The proof of every leaf: row, digest, proof and the columns of ``above``.

    ``above`` has, for each tree, the proof of its root within whatever the tree is part of.
    """
    passed = [c for c in above.columns if c not in ("tree", "proof")]
    known = None
    for level in reversed(levels):
        parents = level.where("n = 1").join(above, "tree").select(*level.columns, "proof", *passed)
        if known is not None:
            parents = parents.union(level.where("n > 1").join(known, ["tree", "at"]).select(*level.columns, "proof", *passed))
        columns = [F.coalesce(f"c{k}.digest", F.lit("")) for k in range(FANOUT)]
        children = F.array(*(F.when(F.col(f"c{k}").isNotNull(), F.struct(
            F.lit(k).alias("k"), F.col(f"c{k}").alias("child"), F.concat(F.lit(""), *columns[:k]).alias("left"),
            F.concat(F.lit(""), *columns[k + 1:]).alias("right"))) for k in range(FANOUT)))
        known = parents.select("tree", "at", "proof", *passed, F.explode(F.array_compact(children)).alias("c")).select(
            "tree", (F.col("at") * FANOUT + F.col("c.k")).alias("at"), "c.child.digest", "c.child.row",
            F.concat(F.array(F.struct("c.left", "c.right")), "proof").alias("proof"), *passed)
        if level is not levels[0]:
            known = known.drop("digest", "row")
    alone = leaves.where("n = 1").join(above, "tree").select("digest", "row", "proof", *passed)
    return alone if known is None else known.select("digest", "row", "proof", *passed).union(alone)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, group_col: str = "lang", id_col: str = "doc_id",
                   received: dict[str, str] | None = None) -> DataFrame:
    """The Merkle manifest of ``docs``: one row per row, with everything needed to prove it.

    Returns doc_id, leaf, subroot (the root of the row's group), root (of the dataset),
    proof (siblings on the way from leaf to root, for :func:`folded`) and received_leaf. The
    last is the hash of the row as it arrived elsewhere: ``received`` maps fields to the
    columns that hold their received values; fields not in it count as unchanged.

    Groups are ordered by name, null first, and rows by id, null first. Rows that repeat an
    id are leaves of their own, ordered by their hashes. Null and empty fields differ. Columns
    that are not named play no part. An empty table gives no rows.
    """
    received = received or {}
    group = F.col(group_col).cast("string")
    leaf = record_digest(*(F.col(f) for f in fields))
    arrived = record_digest(*(F.col(received.get(f, f)) for f in fields)) if received else leaf
    leaves = stored(docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), leaf.alias("digest"),
                                F.struct(F.col(id_col).alias("doc_id"), arrived.alias("received_leaf")).alias("row")), "leaves")
    leaves = stored(placed(leaves, ["row.doc_id", "digest", "row.received_leaf"]), "placed-leaves")
    levels, subroots = _climb(leaves)
    # The groups' roots are the leaves of one more tree, whose rows carry the group they stand for.
    groups = stored(placed(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row")), ["row"]), "placed-groups")
    top_levels, top = _climb(groups)
    start = top.select("tree", F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("root"))
    above = stored(_descend(groups, top_levels, start).select(F.col("row").alias("tree"), "proof", F.col("digest").alias("subroot"), "root"),
                   "group-proofs")
    return _descend(leaves, levels, above).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", "row.received_leaf")


def verify_received(docs: DataFrame, received: dict[str, str], fields: tuple[str, ...] = FIELDS, group_col: str = "lang",
                    id_col: str = "doc_id") -> DataFrame:
    """Check rows as received against the manifest of the rows as sent.

    Takes the arguments of :func:`build_manifest`. Returns doc_id, leaf, subroot, root,
    proof_sha256, folded_root (the root that the received row leads to) and verified
    (whether that is the dataset's root). Null and repeated ids, and empty tables, as there.
    """
    manifest = build_manifest(docs, fields, group_col, id_col, received)
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                           folded(F.col("received_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))

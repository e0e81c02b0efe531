"""Mixing sources to target weights, as exact quotas split down a tree of shards.

Each source's documents fall by hash into blocks, so the order of its block
numbers is already a random one. A source gets as many block draws as its target
needs: every block once per whole repeat, then blocks in order. Where a block no longer
fits, those of its documents that do are taken, and the room that is left goes on to
the following blocks, so one very long document does not keep a source from its target. The draws of all sources are then divided among the output
shards: a tree halves the shards and, at every node, deals that node's draws to
its two sides by the multivariate hypergeometric distribution, that is, as if they
were shuffled and cut. Every draw thus lands in exactly one shard, each shard holds
a fair sample of the mix, and no draw is decided twice. Only the quotas travel down
the tree; documents are joined to their blocks' shards once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.tables import WORD, stored

# A shard is meant to hold about this many words, dealt from about this many blocks.
WORDS_PER_SHARD = 50_000_000
BLOCKS_PER_SHARD = 64
# Fewest documents in a block; documents with more than this part of their source's words can be tried first.
_LEAST_BLOCK = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Per source: position (by code point, null last), documents, source_size and target.

    Targets are proportional to ``weights`` (repeated along the positions) and sum
    to ``share`` of all sizes; where one would exceed ``most_repeats`` times its
    source, it stops there and the others share the rest by weight.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1))
    table = (table.withColumn("position", place).withColumn("weight", weight)
             .withColumn("most", most_repeats * F.col("source_size")).withColumn("fills_at", F.col("most") / F.col("weight")))
    # Sources fill up in the order of most / weight; the level is where the ones not yet full share what is left.
    by_level = Window.orderBy("fills_at", "position")
    left = (share * F.sum("source_size").over(Window.partitionBy())
            - F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    level = left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "position", "level")))
    target = F.least("most", F.col("weight") * reached.over(Window.partitionBy())["level"])
    return table.withColumn("target", F.coalesce(target, "most")).select(
        "source", "position", "documents", "source_size", "target")


def _uniform(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(1 << 52)) / float(1 << 52)


def _deal(node: Column, draws: Column, wanted: Column, seed: int) -> Column:
    """How many of each source's ``draws`` go to the left side, which takes ``wanted`` of them in all.

    Draws are dealt one after another, each going left with the chance that a
    shuffled cut would give it; the counts are then multivariate hypergeometric.
    """
    start = F.struct(F.aggregate(draws, F.lit(0).cast("bigint"), lambda a, d: a + d["n"]).alias("pool"),
                     wanted.cast("bigint").alias("wanted"), F.array().cast("array<bigint>").alias("left"))

    def source(state: Column, quota: Column) -> Column:
        def one(s: Column, k: Column) -> Column:
            goes = (_uniform(F.lit(seed), node, quota["position"], k) * s["pool"] < s["wanted"]).cast("bigint")
            return F.struct((s["pool"] - 1).alias("pool"), (s["wanted"] - goes).alias("wanted"),
                            (s["taken"] + goes).alias("taken"))

        numbers = F.filter(F.sequence(F.lit(0).cast("bigint"), quota["n"]), lambda k: k > 0)
        after = F.aggregate(numbers, F.struct(state["pool"].alias("pool"), state["wanted"].alias("wanted"),
                                              F.lit(0).cast("bigint").alias("taken")), one)
        return F.aggregate(F.array(after), state, lambda s, a: F.struct(
            a["pool"].alias("pool"), a["wanted"].alias("wanted"), F.concat(s["left"], F.array(a["taken"])).alias("left")))

    return F.aggregate(draws, start, source)["left"]


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each source's block draws (position, n) among ``shards``: rows of shard, position, n."""
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("position", F.col("n").cast("bigint").alias("n")))).alias("draws")) \
        .select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "draws")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        half = F.floor(F.col("shards") / 2).cast("int")
        pool = F.aggregate("draws", F.lit(0).cast("bigint"), lambda a, d: a + d["n"])
        # Splitting one shard leaves it whole: its left side takes nothing and is dropped.
        left = _deal(F.struct("first", "shards"), F.col("draws"), F.round(pool * half / F.col("shards")), seed)
        nodes = nodes.withColumn("left", left)
        to_left = F.zip_with("draws", "left", lambda d, x: F.struct(d["position"].alias("position"), x.alias("n")))
        to_right = F.zip_with("draws", "left", lambda d, x: F.struct(d["position"].alias("position"), (d["n"] - x).alias("n")))
        nodes = nodes.select(F.explode(F.array(
            F.struct(F.col("first"), half.alias("shards"), to_left.alias("draws")),
            F.struct((F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards"),
                     to_right.alias("draws")))).alias("node")).select("node.*").where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), F.explode("draws").alias("d")).select("shard", "d.*")


def _room_left(room: Column, sizes: Column) -> Column:
    """What is left of ``room`` after trying documents in turn, each taken if it fits."""
    return F.aggregate(sizes, room, lambda left, size: left - F.when(size <= left, size).otherwise(0))


def block_rooms(found: DataFrame, sources: DataFrame) -> DataFrame:
    """The blocks from which documents are taken once more, each with the words it may fill: position, block, room.

    ``found`` has position, block, order and size per document, ``sources`` position and rest.
    Each turn fills the room with all later documents that fit, up to the block where
    they become too many, and passes on what that block leaves.
    """
    open_ = sources.select("position", F.col("rest").alias("left"), F.lit(-2).cast("bigint").alias("after"))
    in_order = Window.partitionBy("position").orderBy("block")
    rooms = None
    while rooms is None or not open_.isEmpty():
        fitting = found.join(open_, "position").where("block > after and size > 0 and size <= left")
        turn = fitting.groupBy("position", "left", "block").agg(F.sum("size").alias("fitting"))
        turn = turn.withColumn("room", F.col("left") - F.sum("fitting").over(in_order) + F.col("fitting")).where("room > 0")
        turn = stored(turn.select("position", "block", "room", "fitting"), "rooms")
        rooms = turn if rooms is None else rooms.union(turn)
        tried = found.join(turn.where("fitting > room"), ["position", "block"]).groupBy("position", "block", "room").agg(
            F.array_sort(F.collect_list(F.struct("order", "size"))).alias("documents"))
        open_ = stored(tried.select("position", _room_left(F.col("room"), F.col("documents.size")).alias("left"),
                                    F.col("block").alias("after")).where("left >= 1"), "open-sources")
    return rooms.select("position", "block", "room")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
                words_per_shard: int = WORDS_PER_SHARD, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often each document enters the mix, and in which shards.

    One row per input row: doc_id, source, size (words), source_size, target (of
    its source, in words) and shards, an array with one shard number per time the
    document is taken, at most ``most_repeats``. A source's taken words come as near
    its target, without passing it, as trying its documents in random order allows. A null text has no words, a null
    source is a source of its own, rows that repeat an id are taken separately, and an
    empty table gives no rows. The same input and seed give the same mix.
    """
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")),
                   "sizes")
    words, rows = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    shards = max(1, math.ceil(share * words / words_per_shard))
    per_block = max(_LEAST_BLOCK, math.ceil(rows / (shards * BLOCKS_PER_SHARD)))

    sources = source_targets(sizes, weights, share, most_repeats).withColumn(
        "blocks", F.ceil(F.col("documents") / per_block))
    # How often every block is taken whole, and the words still wanted after that.
    sources = sources.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = stored(sources, "sources")
    # Without a document this long the others could not fill the rest, so it is tried before them.
    needed = (F.col("d.size") > F.col("s.source_size") - F.col("s.rest")) & (F.col("d.size") * _LEAST_BLOCK > F.col("s.source_size"))
    found = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "d.*", "s.position", "s.source_size", "s.target",
        F.when(needed, -1).otherwise(F.pmod(F.xxhash64(F.lit(seed), "d.doc_id", "d.size"), F.col("s.blocks"))).alias("block"),
        F.xxhash64(F.lit(seed + 1), "d.doc_id", "d.size").alias("order"))

    blocks = found.groupBy("position", "block").agg(F.sum("size").alias("words")).join(
        sources.select("position", "whole"), "position").join(block_rooms(found, sources), ["position", "block"], "left")
    again = F.col("room").isNotNull().cast("int")
    # Blocks taken once more come first, so that the draws of the last repeat are numbered without gaps.
    blocks = (blocks.withColumn("number", F.row_number().over(Window.partitionBy("position").orderBy(again.desc(), "block")))
              .withColumn("in_source", F.count(F.lit(1)).over(Window.partitionBy("position"))))
    blocks = stored(blocks.select("position", "block", "number", "in_source", (F.col("whole") + again).alias("draws"),
                                  F.when(F.col("words") > F.col("room"), F.col("room")).alias("room")), "blocks")

    dealt = split_quotas(blocks.groupBy("position").agg(F.sum("draws").alias("n")), shards, seed)
    until = F.sum("n").over(Window.partitionBy("position").orderBy("shard"))
    draws = (dealt.withColumn("until", until).where("n > 0")
             .select("position", "shard", F.explode(F.sequence(F.col("until") - F.col("n") + 1, "until")).alias("draw")))
    # Draw 1 is the first block's first, ...; after the last block, the next repeat begins.
    takes = blocks.where("draws > 0").select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("draws") - 1)).alias("repeat")) \
        .withColumn("draw", F.col("repeat") * F.col("in_source") + F.col("number"))
    shards_of = takes.join(draws, ["position", "draw"]).groupBy("position", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("repeat", "shard"))), lambda x: x["shard"]).alias("shards"))
    placed = found.join(blocks.select("position", "block", "room"), ["position", "block"]).join(
        shards_of, ["position", "block"], "left").withColumn(
        "shards", F.coalesce("shards", F.array().cast("array<int>")))
    columns = ["doc_id", "source", "size", "source_size", "target", "shards"]

    # Of a block taken in part, documents are tried in random order, each taken if it fits.
    partial = placed.where("room is not null").groupBy("position", "block", "room").agg(F.array_sort(F.collect_list(
        F.struct("order", *columns))).alias("documents"))
    fits = F.aggregate("documents", F.struct(F.col("room").alias("room"), F.array().cast("array<boolean>").alias("fits")),
                       lambda s, d: F.struct((s["room"] - F.when(d["size"] <= s["room"], d["size"]).otherwise(0)).alias("room"),
                                             F.concat(s["fits"], F.array(d["size"] <= s["room"])).alias("fits")))["fits"]
    partial = partial.select(F.explode(F.arrays_zip("documents", fits.alias("fits"))).alias("x")).select(
        "x.documents.*", "x.fits").withColumn(
        "shards", F.when(F.col("fits"), F.col("shards")).otherwise(F.slice("shards", 1, F.size("shards") - 1)))
    return placed.where("room is null").select(*columns).unionByName(partial.select(*columns))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 17, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated and left out as :func:`mix_sources` decides.

    Rows come out by shard, shuffled within each. Rows equal in id and text are taken alike.
    """
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    mix = mix_sources(keyed, id_col="_row", text_col=text_col, seed=seed, **options).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("_row"), F.posexplode("shards").alias("_repeat", "_shard"))
    order = F.xxhash64(F.lit(seed + 2), "_row", "_repeat")
    return (keyed.join(mix, "_row").withColumn("_order", order).repartitionByRange("_shard", "_order")
            .sortWithinPartitions("_shard", "_order").select(*[keyed[c] for c in docs.columns]))

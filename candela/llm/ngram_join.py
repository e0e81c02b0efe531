"""Near-duplicate texts: an exact Jaccard join on word n-grams with token-combination prefixes.

Two sets that overlap enough must share tokens even among each one's rarest few, its
prefix; the longer the prefix, the more of them. A text whose prefix has fewer tokens in
common with all others than that is settled. A token that many texts have is a poor key, though, so frequent tokens are
indexed in pairs: they fall into small classes by hash, and two tokens of one class
make a key. A class of n such tokens can lose n - 1 of them before no pair is left, so
the prefix is extended until its keys outlast every loss that the similarity allows.
How frequent tokens are is counted over the whole corpus in a table of fixed size; it
only orders the tokens, and any order finds all links.

Texts with the same set of n-grams are one node. Texts under a common key are
candidates. They are verified against one text of each key first, and joined into
components. So a group of thousands of copies costs about one check each. Candidates
still in different components, mostly unlike texts with a common passage, are then
compared in blocks inside a task: keys with a common member share a block, small bit sets
rule most pairs out, and only links that join two components leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm import windows as w
from candela.llm.components import connected_components
from candela.llm.tables import stored
from candela.session import ship_package

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# Counters of the token table, and in how many parts it is added up.
_COUNTERS, _PARTS = 1 << 23, 64
_FREQUENT = 16
_CHUNK = 4 << 20
# Rounds that check every candidate against one text per key, before what is left is compared in blocks.
_STAR_ROUNDS = 3
# Such blocks hold about so many tokens, and so many bits are in memory at once.
_BLOCK_TOKENS, _BLOCK_BITS = 1 << 20, 1 << 22
# Prefixes are extended by a set's size over this, and so many more tokens must then be shared.
_EXTENDED = 10
_ALWAYS = 1 << 40


def _extra(size):
    return size // _EXTENDED


def shingle_sets(texts: list[bytes], words: int, items: w.Words) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted, as 64-bit digests."""
    values, lengths, _, _ = items.read([t.lower() for t in texts])
    whole, sets, begin = w.digests(values, words), [], 0
    for length in lengths.tolist():
        if length >= words:
            sets.append(np.unique(whole[begin:begin + length - words + 1]))
        elif length:
            sets.append(w.digests(np.append(values[begin:begin + length], np.uint64(length)), length + 1))
        else:
            sets.append(np.empty(0, np.uint64))
        begin += length
    return sets


def node_key(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    return int(w.mix(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64).astype(np.int64))


def _sets_in(batches: Iterator[pd.DataFrame], words: int) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    items = w.Words()
    for part, texts in w.in_chunks(batches, _CHUNK):
        yield part, shingle_sets(texts, words, items)


def _counted(counters: np.ndarray) -> pd.DataFrame:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return pd.DataFrame({"part": np.arange(_PARTS), "counts": [squeeze(c.tobytes()) for c in np.split(counters, _PARTS)]})


def _added(counted: DataFrame, finish: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of all tasks' counters, a table of fixed size, each part of it made small by ``finish``."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        open_ = zstandard.ZstdDecompressor().decompress
        total = np.zeros(_COUNTERS // _PARTS, np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(open_(counts), np.uint32)
        return pd.DataFrame({"part": [rows["part"].iloc[0]], "counts": [finish(total).astype(np.uint8).tobytes()]})

    empty = finish(np.zeros(_COUNTERS // _PARTS, np.uint64)).astype(np.uint8)
    parts = {r.part: np.frombuffer(r.counts, np.uint8)
             for r in counted.groupBy("part").applyInPandas(add, "part int, counts binary").collect()}
    return np.concatenate([parts.get(part, empty) for part in range(_PARTS)])


def prefix_keys(tokens: np.ndarray, levels: np.ndarray, percent: int = LEAST_PERCENT) -> tuple[np.ndarray, bool]:
    """The index keys of one set: tokens or pairs of tokens, some of which every similar set shares.

    ``levels`` gives each counter's frequency level, 0 for rare tokens. The second value
    tells whether rare tokens alone were enough; then a similar set shares more than one
    key, at least ``_extra`` of the smaller size.
    """
    n = len(tokens)
    if 100 * n < percent * (n + 1):
        return np.empty(0, np.uint64), True  # one token more or less is too many: only an equal set is similar
    losses = n - -(-n * percent // 100)  # a similar set lacks at most so many of these tokens
    level = levels[tokens % np.uint64(_COUNTERS)]
    order = np.lexsort((tokens, level))
    rare = int((level == 0).sum())
    prefix = losses + max(1, _extra(n))
    if rare >= prefix:
        return tokens[order[:prefix]], True
    common, keys = tokens[order[rare:]], [tokens[order[:rare]]]
    # Similar sets may differ in size; both use the classes of every size range that the other could be in.
    for size in range((n * percent // 100).bit_length(), (-(-n * 100 // percent)).bit_length() + 1):
        group = (w.mix(common) >> np.uint64(8)) % np.uint64(max(1, (1 << size) // 16))
        _, first = np.unique(group, return_index=True)
        outlasts = np.ones(len(common), int)
        outlasts[first] = 0
        enough = np.searchsorted(np.cumsum(outlasts), max(0, losses + 1 - rare)) + 1
        by_group = np.argsort(group[:enough], kind="stable")
        members, group = common[:enough][by_group], group[:enough][by_group]
        for apart in range(1, int(np.unique(group, return_counts=True)[1].max())):
            same = group[apart:] == group[:-apart]
            keys.append(w.mix(members[:-apart][same] * np.uint64(3) + members[apart:][same] * np.uint64(5) + np.uint64(size)))
    return np.concatenate(keys), False


def _lists(rows: pd.DataFrame) -> pd.DataFrame:
    """The keys of one bucket that several nodes have, as lists of nodes; equal lists once, with their number."""
    keys = np.zeros((sum(map(len, rows["keys"])) // 6, 8), np.uint8)
    keys[:, 2:] = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, 6)
    keys, nodes = keys.view(np.uint64).ravel(), np.frombuffer(b"".join(rows["nodes"]), np.int64)
    order = np.lexsort((nodes, keys))
    keys, nodes, sure = keys[order], nodes[order], np.frombuffer(b"".join(rows["sure"]), bool)[order]
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
    keys, nodes, sure = keys[new], nodes[new], sure[new]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(at, len(keys)))
    names = w.mix(np.add.reduceat(w.mix(nodes.view(np.uint64)), at)).view(np.int64)
    _, first, times = np.unique(names, return_index=True, return_counts=True)
    shared = np.zeros(len(at), np.int64)
    shared[first] = times
    shared[sizes == 1] = 0
    each = np.repeat(shared, sizes)
    found = pd.DataFrame({"list": np.repeat(names, sizes), "node": nodes, "shared": np.where(sure, each, _ALWAYS)})
    return found[each > 0]


def join_ngrams(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    A-Z count as a-z, and ASCII white space separates words. A text with fewer words has
    one shingle, the whole text; without words, or null, it has none and links with
    nothing. One row per document: doc_id, n_shingles and component_id, the smallest id
    reachable by links, itself included. Rows that repeat an id are compared separately. A
    row without an id takes part; its component is null if no other member has one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.lit(0).alias("_copy"),
                       F.coalesce(text_col, F.lit("")).alias("_text"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(_COUNTERS, np.uint32)
        for part, sets in _sets_in(batches, words):
            slots, times = np.unique(np.concatenate(sets) % np.uint64(_COUNTERS), return_counts=True)
            counters[slots.astype(np.int64)] += times.astype(np.uint32)
            yield pd.DataFrame({"doc_id": part["_id"].astype("Int64").array, "n_shingles": [len(s) for s in sets],
                                "node": [node_key(s) for s in sets], "part": None, "counts": None})
        if counters.any():
            yield _counted(counters).assign(doc_id=None, n_shingles=None, node=None)

    described = stored(rows.mapInPandas(
        describe, "doc_id bigint, n_shingles bigint, node bigint, part int, counts binary"), "described")
    nodes = described.where("part is null").select("doc_id", "n_shingles", "node")
    frequent = max(_FREQUENT, 4 * (nodes.agg(F.sum("n_shingles")).first()[0] or 0) / _COUNTERS)
    levels = docs.sparkSession.sparkContext.broadcast(_added(
        described.where("part is not null").select("part", "counts"),
        lambda counts: np.ceil(np.maximum(0, np.log2(np.maximum(counts, 1) / frequent)))))
    buckets = w.bucket_count(docs)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets in _sets_in(batches, words):
            found = {node_key(s): s for s in sets if len(s)}
            keys = [prefix_keys(s, levels.value, percent) for s in found.values()]
            lengths = [len(k) for k, _ in keys]
            owner = np.repeat(np.fromiter(found, np.int64, len(found)), lengths)
            sure = np.repeat(np.array([by_rare for _, by_rare in keys], bool), lengths)
            keys = np.concatenate([np.empty(0, np.uint64), *(k for k, _ in keys)])
            bucket = (w.mix(keys) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            parts = [p for p in np.split(order, cuts) if len(p)]
            yield pd.DataFrame({"bucket": [bucket[p[0]] for p in parts],
                                "keys": [keys[p].view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for p in parts],
                                "nodes": [owner[p].tobytes() for p in parts],
                                "sure": [sure[p].tobytes() for p in parts]})

    lists = stored(rows.mapInPandas(index, "bucket int, keys binary, nodes binary, sure binary").groupBy("bucket").applyInPandas(
        _lists, "list bigint, node bigint, shared bigint").groupBy("list", "node").agg(F.sum("shared").alias("shared")), "lists")
    sizes = nodes.select("node", F.col("n_shingles").alias("size")).distinct()
    lists = stored(_open_lists(lists, sizes, percent), "open-lists")
    sets = _candidate_sets(rows, lists, words)
    groups = _components(lists, sets, percent)
    # Every document of a node belongs to the node's component, named by its smallest document.
    placed = nodes.join(groups, nodes["node"] == groups["id"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "node")).alias("component"))
    placed = stored(placed, "placed")
    names = stored(placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id")), "names")
    return placed.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _open_lists(lists: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Lists without the nodes that share too few keys with all others to be similar to any."""
    smallest = F.ceil(F.col("size") * percent / 100).cast("bigint")
    left = lists.groupBy("node").agg(F.sum("shared").alias("shared")).join(sizes, "node").where(
        F.col("shared") >= F.greatest(F.lit(1), F.floor(smallest / _EXTENDED))).select("node")
    kept = stored(lists.select("list", "node").join(left, "node"), "kept-lists")
    several = kept.groupBy("list").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("list")
    return kept.join(stored(several, "several"), "list")


def _candidate_sets(rows: DataFrame, lists: DataFrame, words: int) -> DataFrame:
    """The shingles of the nodes in ``lists`` (and a few more): node, size and tokens."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = np.zeros(_COUNTERS, np.uint32)
        for batch in batches:
            counters[(batch["node"].to_numpy().view(np.uint64) % np.uint64(_COUNTERS)).astype(np.int64)] = 1
        yield _counted(counters)

    marked = rows.sparkSession.sparkContext.broadcast(_added(
        lists.select("node").distinct().mapInPandas(mark, "part int, counts binary"), lambda counts: np.packbits(counts > 0)))

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.unpackbits(marked.value)
        for _, sets in _sets_in(batches, words):
            found = {key: s for s in sets if bits[(key := node_key(s)) % (1 << 64) % _COUNTERS]}
            yield pd.DataFrame({"node": list(found), "size": [len(s) for s in found.values()],
                                "tokens": [s.tobytes() for s in found.values()]})

    return stored(rows.mapInPandas(collect, "node bigint, size bigint, tokens binary").dropDuplicates(["node"]), "sets")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _bit_rows(sets: list[np.ndarray], width: int) -> np.ndarray:
    """The sets as rows of zeros and ones, each token reduced to one of ``width`` bits."""
    rows = np.zeros((len(sets), width), np.float32)
    rows[np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
         (np.concatenate(sets) % np.uint64(width)).astype(np.int64)] = 1
    return rows


def close_pairs(one: list[np.ndarray], two: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (in ``one``, in ``two``) of sets that may be similar: all pairs that are, and few others."""
    sizes = [np.array([len(s) for s in sets]) for sets in (one, two)]
    widths = [np.maximum(8, np.ceil(np.log2(np.maximum(s, 1))).astype(int) + 1) for s in sizes]
    for width in np.unique(widths[0]).tolist():
        step = max(1, _BLOCK_BITS >> width)
        # Sizes of similar sets are close, so their widths are the same or neighbours.
        left, right = np.flatnonzero(widths[0] == width), np.flatnonzero(abs(widths[1] - width) <= 1)
        for b in (right[k:k + step] for k in range(0, len(right), step)):
            columns = _bit_rows([two[k] for k in b], 1 << width)
            for a in (left[k:k + step] for k in range(0, len(left), step)):
                rows = _bit_rows([one[k] for k in a], 1 << width)
                shared, sa, sb = rows @ columns.T, sizes[0][a][:, None], sizes[1][b][None, :]
                needed = -(-percent * (sa + sb) // (100 + percent))
                # A bit that only one set has stands for a token that the other lacks.
                x, y = np.nonzero((rows.sum(axis=1)[:, None] - shared <= sa - needed) &
                                  (columns.sum(axis=1)[None, :] - shared <= sb - needed))
                yield a[x], b[y]


def joining_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) that join all components which similar sets among ``rows`` connect, and no more than that takes.

    ``rows`` has node, component, tokens and side. Rows of side 0 are compared with those
    of side 1, or with one another if there are none.
    """
    sets, nodes = [np.frombuffer(t, np.uint64) for t in rows["tokens"]], rows["node"].to_numpy()
    parent, found = {c: c for c in rows["component"]}, []

    def top(c: int) -> int:
        while parent[c] != c:
            parent[c] = c = parent[parent[c]]
        return c

    component, side = rows["component"].tolist(), rows["side"].to_numpy()
    one = np.flatnonzero(side == 0)
    two = np.flatnonzero(side == 1) if side.any() else one
    for a, b in close_pairs([sets[k] for k in one], [sets[k] for k in two], percent):
        for x, y in zip(one[a].tolist(), two[b].tolist()):
            p, q = top(component[x]), top(component[y])
            if p != q and _similar(sets[x], sets[y], percent):
                parent[p] = q
                found.append((min(nodes[x], nodes[y]), max(nodes[x], nodes[y])))
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _linked_in_blocks(members: DataFrame, open_: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar candidates of the open lists; no task gets more than two blocks of them.

    Lists of one group of texts mostly have the same hub. They are compared together, so that
    a text is sent and compared once for all of them.
    """
    dealt = members.join(open_.select("list", F.col("hub.node").alias("hub")), "list").select(
        "hub", "node", "size", "component").distinct()
    blocks = dealt.groupBy("hub").agg(F.ceil(F.sum("size") / _BLOCK_TOKENS).cast("int").alias("blocks"))
    dealt = dealt.join(blocks, "hub").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "hub", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "component",
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    # Little data, but much to compare: spread over as many tasks as there are partitions.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.join(sets.select("node", "tokens"), "node").repartition(tasks, "hub", "one", "two").groupBy(
        "hub", "one", "two").applyInPandas(
        lambda rows: joining_links(rows, percent), "a bigint, b bigint")


def _components(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the nodes in ``lists``: id and component_id."""
    sizes = sets.select("node", "size")
    members, links, tested = stored(lists.join(sizes, "node"), "members"), None, None
    groups = None
    for turn in range(_STAR_ROUNDS + 1):
        at = members.withColumn("component", F.col("node")) if groups is None else members.join(
            groups, members["node"] == groups["id"], "left").select(
                *members.columns, F.coalesce("component_id", "node").alias("component"))
        open_ = at.groupBy("list").agg(
            F.min(F.struct(F.xxhash64(F.lit(turn), "node"), "node", "size", "component")).alias("hub"),
            F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("list", "hub")
        open_ = stored(open_, "open-lists")
        if open_.isEmpty():
            break
        if turn < _STAR_ROUNDS:
            close = F.least("size", "hub.size") * 100 >= F.greatest("size", "hub.size") * percent
            pairs = at.join(open_, "list").where((F.col("component") != F.col("hub.component")) & close).select(
                F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
            if tested is not None:
                pairs = pairs.join(tested, ["a", "b"], "left_anti")
            pairs = stored(pairs, "pairs")
            found = stored(_verified(pairs, sets, percent), "links")
            tested = pairs if tested is None else tested.union(pairs)
        else:
            found = stored(_linked_in_blocks(at, open_, sets, percent), "links")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
    return groups if groups is not None else lists.select(F.col("node").alias("id"), F.col("node").alias("component_id")).limit(0)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                    for x, y in zip(batch["left"], batch["right"])]
            yield batch.loc[keep, ["a", "b"]]

    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("left"))
    two = sets.select(F.col("node").alias("b"), F.col("tokens").alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right").mapInPandas(similar, "a bigint, b bigint")

"""Vector, n-gram and exact deduplication against plain pairwise comparison."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.components import connected_components
from candela.llm.exact_dedup import exact_dedup
from candela.llm.ngram_join import join_ngrams
from candela.llm.vector_dedup import dedup_vectors


def components(ids, linked):
    """The smallest id reachable from each, for pairs of positions that are linked."""
    parent = list(range(len(ids)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in linked:
        parent[top(a)] = top(b)
    least = {}
    for k, name in enumerate(ids):
        least[top(k)] = min(least.get(top(k), name), name)
    return [least[top(k)] for k in range(len(ids))]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(10, 60)]
    star = [(100, k) for k in range(101, 160)] + [(99, 130)]
    got = {r.id: r.component_id for r in connected_components(
        spark.createDataFrame([(b, a) for a, b in chain] + star + [(7, 7)], "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(11, 61)}, **{k: 99 for k in range(100, 160)}}


@pytest.mark.parametrize("cells", [1, 7])
def test_vectors_link_as_when_all_pairs_are_compared(spark, cells):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(30, 8))
    points = (base[pick.integers(0, 30, 400)] + pick.normal(size=(400, 8)) * 0.12).tolist()
    rows = [(k, v, k % 3) for k, v in enumerate(points)]
    rows += [(1000, points[0], 0), (1001, points[0], 0), (1002, points[0], None), (1003, None, 0), (1004, [0.0] * 8, 0),
             (1005, [math.nan] * 8, 0), (1006, [None] * 8, 0), (1007, points[0][:5], 0), (1008, [], 0), (1009, [math.inf] * 8, 0)]
    usable = [k for k, r in enumerate(rows) if r[0] < 1002]
    unit = np.array([rows[k][1] for k in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([rows[k][2] for k in usable])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in rows]
    groups = components(ids, [(usable[a], usable[b]) for a, b in zip(*np.nonzero(linked))])
    links = dict(zip((ids[k] for k in usable), linked.sum(axis=1).tolist()))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in dedup_vectors(frame, cells=cells).collect()}
    assert sum(links.values()) > 400
    assert got == {k: (links.get(k, 0), c, k == c) for k, c in zip(ids, groups)}


def test_vectors_without_any_usable_row(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert dedup_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = dedup_vectors(spark.createDataFrame([(1, None, 1), (2, [1.0], None), (None, [1.0], 1)], schema)).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, 1, True), (2, 0, 2, True), (None, 0, None, True)]


def test_vectors_that_repeat_an_id_or_have_none_keep_their_links(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (7, [0.0, 2.0], 1), (None, [3.0, 0.0], 1), (None, [1.0, 1.0], 1), (2, [1.0, 1.0], 2)]
    got = dedup_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (None, 1, 5, False), (None, 0, None, True), (2, 0, 2, True)], key=str)


def test_texts_link_as_when_all_pairs_are_compared(spark):
    pick = random.Random(1)
    words = [f"w{k}" for k in range(40)]
    base = [[pick.choice(words) for _ in range(pick.choice([6, 9, 30, 80, 150]))] for _ in range(12)]
    docs = []
    for k in range(300):
        text = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3])):
            text[pick.randrange(len(text))] = pick.choice(words)
        docs.append((k, " ".join(text)))
    docs += [(500, None), (501, " \n"), (502, "a b"), (503, "A  b"), (504, "a"), (505, "É x y z u"), (506, "é x y z u")]
    sets = []
    for _, text in docs:
        split = (text or "").encode().lower().split()
        sets.append({tuple(split[k:k + 5]) for k in range(max(1, len(split) - 4))} if split else set())
    linked = [(a, b) for a in range(len(docs)) for b in range(a)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = zip((d for d, _ in docs), map(len, sets), components([d for d, _ in docs], linked))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, node int")
    assert sorted(map(tuple, join_ngrams(frame).collect())) == sorted(want)


@pytest.mark.parametrize("copies", [1, 40])  # 40 make the shingles frequent, so that they are indexed in pairs
def test_short_texts_link_with_one_word_more_at_either_end(spark, copies):
    texts = ["a b c d e f g h", "a b c d e f g h i", "p q r s t u v w", "o p q r s t u v w", "a b c d e f g", "p q r s t u v x"]
    frame = spark.createDataFrame([(k + 10 * c, t) for k, t in enumerate(texts) for c in range(copies)], "doc_id long, text string")
    got = {(r.doc_id % 10, r.n_shingles, r.component_id) for r in join_ngrams(frame).collect()}
    assert got == {(0, 4, 0), (1, 5, 0), (2, 4, 2), (3, 5, 2), (4, 3, 4), (5, 4, 5)}


def test_texts_without_id_and_an_empty_table(spark):
    text = "one two three four five six"
    frame = spark.createDataFrame([(None, text), (4, text), (9, text.upper()), (None, "other")], "doc_id long, text string")
    assert collections.Counter(map(tuple, join_ngrams(frame).collect())) == collections.Counter(
        [(None, 2, 4), (4, 2, 4), (9, 2, 4), (None, 1, None)])
    assert join_ngrams(frame.limit(0)).count() == 0


SCHEMA = T.StructType().add("doc_id", "long").add("text", "string").add("keep", "string").add("digest", "integer")
TEXTS = [(1, "Same", "a", 1), (2, "sAME", None, 1), (3, "same ", "a", None), (4, None, "a", 1), (5, "", "a", 1),
         (6, "ÉCOLE", "a", 1), (7, "école", "a", 1), (None, "same", "a", 1), (8, "x" * 200_000, "a", 1), (9, "x" * 200_000, "a", 1),
         (9, "x" * 200_000, "a", 1)]


@pytest.mark.parametrize("digest", [None, lambda text: F.lit("one digest for all")])
def test_equal_texts_keep_the_largest_id(spark, tmp_path, digest):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame(TEXTS, SCHEMA).repartition(3).write.parquet(path)
    options = {"digest": digest} if digest else {}
    got = collections.Counter(tuple(r)[:4] for r in exact_dedup(spark, path, SCHEMA, **options).collect())
    assert got == collections.Counter([
        (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
        (6, 6, 1, True), (7, 7, 1, True), (8, 9, 3, False), (9, 9, 3, False), (9, 9, 3, True)])


def test_a_later_run_adds_new_files_to_what_was_seen(spark, tmp_path):
    path, seen = str(tmp_path / "docs.parquet"), str(tmp_path / "seen")
    spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0)], SCHEMA).write.parquet(path)
    assert {r.group_size for r in exact_dedup(spark, path, SCHEMA, seen).collect()} == {1}
    spark.createDataFrame([(3, "A", "", 0)], SCHEMA).write.mode("append").parquet(path)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup(spark, path, SCHEMA, seen).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2)}


def test_exact_dedup_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "docs.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    assert exact_dedup(spark, path, SCHEMA).count() == 0


@pytest.mark.parametrize("block", [1 << 20, 700])
def test_unlike_texts_with_a_common_passage_are_told_apart_in_blocks(spark, monkeypatch, block):
    from candela.llm import ngram_join

    monkeypatch.setattr(ngram_join, "_BLOCK_TOKENS", block)
    monkeypatch.setattr(ngram_join, "_STAR_ROUNDS", 0)  # every candidate is left to the blocks
    pick = random.Random(12)
    passage = [f"p{k}" for k in range(60)]
    own = [[f"w{k}_{n}" for n in range(pick.choice([5, 12, 30, 90]))] for k in range(40)]
    texts = [words[:k % 5] + passage + words[k % 5:] for k, words in enumerate(own)]
    texts += [t[:pick.randrange(len(t))] + ["new"] + t[pick.randrange(len(t)):] for t in texts[:15]]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in join_ngrams(docs).collect()}
    assert [got[k] for k in range(len(texts))] == components(list(range(len(texts))), pairs)
    assert len(set(got.values())) > 10


def test_bit_sets_rule_out_no_similar_pair():
    from candela.llm.ngram_join import close_pairs

    pick = np.random.default_rng(9)
    sets = []
    for size in (1, 3, 40, 120, 130, 250, 300):
        base = pick.integers(0, 1 << 63, size).astype(np.uint64)
        for kept in (1.0, 0.95, 0.9, 0.85, 0.5):
            sets.append(np.unique(np.concatenate([base[:round(size * kept)], pick.integers(0, 1 << 63, size // 20).astype(np.uint64)])))
    found = {(x, y) for a, b in close_pairs(sets, sets, 80) for x, y in zip(a.tolist(), b.tolist())}
    close = lambda a, b: 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    true = {(a, b) for b in range(len(sets)) for a in range(len(sets)) if len(sets[a]) and len(sets[b]) and close(a, b)}
    assert len(true) > 50 and true <= found and len(found) < 2 * len(true)

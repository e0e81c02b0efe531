"""Source comparison, dataset manifest and whole-document packing against plain versions of their definitions."""

from __future__ import annotations

import collections
import functools
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm import best_fit, divergence, merkle, packing

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def compared_sources(rows, least, top):
    """Each language's sources compared term by term."""
    docs = [(lang or "", source or "", ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")])
            for lang, source, text in rows]
    found = []
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        seen = collections.Counter(t for _, _, terms in own for t in set(terms))
        kept = [t for t, n in seen.items() if n >= least]
        counts = {s: collections.Counter() for _, s, _ in own}
        for _, s, terms in own:
            counts[s].update(terms)
        counts[None] = sum(counts.values(), collections.Counter())
        totals = {s: sum(c[t] for t in kept) for s, c in counts.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 2) // (totals[s] + 2 * len(kept)) for t in kept} for s, c in counts.items()}

        def differ(a, b, t):
            return (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t])

        for s in counts.keys() - {None}:
            pairs = [(o, sum(differ(s, o, t) for t in kept)) for o in counts if o not in (s, None)]
            terms = [(t, differ(s, None, t)) for t in kept if counts[s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda i: (-i[1], i[0].encode()))[:most]
                found += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return sorted(found)


@pytest.fixture
def few_terms(monkeypatch):
    """Shards, held counts and broadcasts so small that a short table fills several of each."""
    for name, size in (("_SHARD_TERMS", 40), ("_BROADCAST_BYTES", 6000), ("_HELD_TERMS", 50), ("_HELD_SLOTS", 100), ("_SLICE", 64)):
        monkeypatch.setattr(divergence, name, size)


def test_sources_differ_as_when_compared_term_by_term(spark, few_terms):
    pick = random.Random(5)
    words = [pick.choice("abcdeéß漢") + pick.choice(["", "X", "yz", "né", "Q1q"]) + pick.choice("abcdefgh") for _ in range(200)]
    rows = [(pick.choice(["en", "en", "fr", None]), pick.choice(["web", "book", "", None, "news"]),
             " ".join(pick.choices(words, weights=range(1, 201), k=pick.randint(0, 60)))) for _ in range(400)]
    rows += [("de", "one", "Nur ein Text"), ("de", "two", None), ("en", "empty", ""), ("en", "digits", "12 34\x00_"), ("xx", "only", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int").repartition(5)
    got = sorted(map(tuple, divergence.source_divergence(docs).collect()))
    assert got == compared_sources(rows, 10, 10)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_its_terms_and_no_others():
    terms = [str(k * k).encode() for k in range(5000)]
    own = divergence.PerfectHash(terms)
    assert sorted(own.number(terms)) == list(range(5000))
    assert [own.terms[k].as_py() for k in own.number(terms)] == terms
    assert (own.number([b"", b"x", b"01"] + [str(-k).encode() for k in range(1, 3000)]) == -1).all()


def test_shares_of_very_large_counts_are_exact():
    counts = [0, 1, 10**12, 3 * 10**12 + 7]
    assert divergence.shares(np.array(counts), 5 * 10**12, 9).tolist() == [
        1 + 10**9 * (c + 2) // (5 * 10**12 + 18) for c in counts]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_manifest_proves_every_row_and_only_those(spark):
    docs = spark.createDataFrame([(k if k % 50 else None, f"t{k % 90}é", "one" if k > 1 else ["single", None][k], k) for k in range(75)],
                                 "doc_id long, text string, lang string, leaf int").repartition(4)
    rows = merkle.build_manifest(docs, ("doc_id", "text")).collect()
    assert len(rows) == 75 and len({r.root for r in rows}) == 1 and len({r.subroot for r in rows}) == 3
    for r in rows:
        node = r.leaf
        for level in r.proof:
            node = digest(level.left, node, level.right)
        assert node == r.root
    ones = sorted(((k if k % 50 else None, f"t{k % 90}é") for k in range(2, 75)), key=lambda d: (d[0] is not None, d[0] or 0))
    leaves = [digest(f"{len(str(i))}:{i}" if i else "-", f"{len(t.encode())}:{t}") for i, t in ones]
    level = leaves
    while len(level) > 1:
        level = [digest(*level[b:b + 8]) for b in range(0, len(level), 8)]
    assert {r.subroot for r in rows if r.doc_id not in (None, 1)} == set(level)
    assert sorted(leaves) == sorted(r.leaf for r in rows if r.subroot == level[0])
    received = docs.withColumn("came", F.when(F.col("leaf") == 7, "other").otherwise(F.col("text")))
    checked = merkle.verify_received(received, {"text": "came"}, ("doc_id", "text")).collect()
    assert [r.doc_id for r in checked if not r.verified] == [7]
    assert merkle.verify_received(received.limit(0), {"text": "came"}, ("doc_id", "text")).count() == 0


def test_manifest_of_no_rows_and_of_one(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    assert merkle.build_manifest(docs.limit(0), ("text",)).count() == 0
    [row] = merkle.build_manifest(docs, ("text",)).collect()
    assert row.leaf == row.subroot == row.root == digest("1:a") and row.proof == []


@functools.lru_cache(None)
def fewest(lengths, capacity):
    """The fewest sequences for a few pieces, longest first, by trying every content of the first one."""
    if not lengths:
        return 0

    def fills(at, room, left):
        if at == len(lengths):
            return fewest(left, capacity)
        skip = fills(at + 1, room, (*left, lengths[at]))
        return min(skip, fills(at + 1, room - lengths[at], left)) if lengths[at] <= room else skip

    return 1 + fills(1, capacity - lengths[0], ())


def test_fixed_sequences_never_cost_another():
    pick, fixed = random.Random(3), 0
    for _ in range(400):
        capacity = pick.choice([7, 10, 20, 30])
        lengths = tuple(sorted((pick.randint(pick.choice([1, capacity // 4]), capacity) for _ in range(pick.randint(1, 8))), reverse=True))
        plan, left = best_fit.reduce_by_dominance(collections.Counter(lengths), capacity)
        rest = tuple(sorted((length for length, n in left.items() for _ in range(n)), reverse=True))
        assert sum(times for _, times in plan) + fewest(rest, capacity) == fewest(lengths, capacity)
        fixed += len(lengths) - len(rest)
    assert fixed > 1000


def test_whole_documents_fill_sequences_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(best_fit, "_PIECES_PER_GROUP", 100)
    pick, path = random.Random(8), packing.tokenizer_file()
    texts = [" ".join(pick.choices(["one", "two,", "Três", "4"], k=pick.choice([0, 1, 5, 30, 70]))) for _ in range(900)]
    rows = [(k, t, 5) for k, t in enumerate([*texts, None, "word " * 300, "word " * 63, "word " * 64])]
    docs = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, offset int").repartition(6)
    got = best_fit.pack_best_fit(docs, path, capacity=64).collect()
    plain, expected = Tokenizer.from_file(path), collections.Counter()
    for k, text, _ in rows + rows[-1:]:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start:start + 64], "<u4")
            expected[k, piece, start, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert collections.Counter(tuple(r)[:6] for r in got) == expected
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1
    assert sorted(map(tuple, best_fit.pack_best_fit(docs.repartition(3), path, capacity=64).collect())) == sorted(map(tuple, got))
    assert best_fit.pack_best_fit(docs.limit(0), path).count() == 0

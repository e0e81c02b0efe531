"""Passage, substring and line deduplication against plain versions of their definitions."""

from __future__ import annotations

import collections
import random

import numpy as np
import pandas as pd
import pytest
import zstandard

from candela.llm import windows
from candela.llm.line_dedup import dedup_lines
from candela.llm.passage_dedup import dedup_passages
from candela.llm.suffix_dedup import dedup_substrings, difference_cover
from candela.llm.windows import Bytes, Words, digests, least


def made_up_documents() -> list[tuple[int | None, str | None]]:
    """Texts that share passages, with odd white space, repeated ids and rows without id or text."""
    pick = random.Random(3)
    words = ["a", "b", "c", "dd", "é", "f\x85g", "x\xa0y"]

    def text(n: int) -> str:
        return "".join(pick.choice(words) + pick.choice([" ", "\n", "  ", "\t"]) for _ in range(n))

    shared = [text(30) for _ in range(4)]
    docs = [(k, text(pick.randint(0, 40)) + pick.choice(shared) + text(pick.randint(0, 20)) + pick.choice([*shared, ""]))
            for k in range(60)]
    return docs + [(100, None), (101, ""), (None, docs[3][1]), (5, docs[7][1]), (5, docs[7][1]), (None, text(50)),
                   (102, "a " * 300), (103, "a " * 100)]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, *r[1:]))


def test_passages_match_their_definition(spark):
    docs, width = made_up_documents(), 8
    seen, want = set(), []
    for doc, text in in_order((d, t or "") for d, t in docs):
        words = text.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                gone[k:k + width] = [True] * width
            seen.add(window)
        want.append((doc, len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()))
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, bucket int")
    assert in_order(map(tuple, dedup_passages(frame, width).collect())) == in_order(want)


def test_substrings_match_their_definition(spark):
    docs, width = made_up_documents(), 24
    raw = [(t or "").encode() for _, t in docs]
    counts = collections.Counter(t[k:k + width] for t in raw for k in range(len(t) - width + 1))
    want = []
    for (doc, _), text in zip(docs, raw):
        gone = [False] * len(text)
        for k in range(len(text) - width + 1):
            if counts[text[k:k + width]] > 1:
                gone[k:k + width] = [True] * width
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, id string")
    got = [(*tuple(r)[:4], bytes(r.kept)) for r in dedup_substrings(frame, width).collect()]
    assert in_order(got) == in_order(want)


def test_a_repeat_of_exactly_the_length_goes_and_a_shorter_one_stays(spark):
    pick = random.Random(8)
    text = lambda n: "".join(pick.choice("abcdefgh") for _ in range(n))
    exact, short = text(400), text(399)
    docs = [(1, text(500) + exact + text(77)), (2, text(33) + exact + text(5000)), (3, "x" + short + "x"), (4, "y" + short + "y")]
    rows = {r.doc_id: r for r in dedup_substrings(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [(rows[k].n_removed, rows[k].n_spans) for k in (1, 2, 3, 4)] == [(400, 1), (400, 1), (0, 0), (0, 0)]
    assert bytes(rows[2].kept).decode() == docs[1][1].replace(exact, "")


@pytest.mark.parametrize("most", [7, 31, 57, 320])
def test_difference_cover_has_every_difference(most):
    modulus, residues = difference_cover(most)
    assert modulus <= most
    assert {(a - b) % modulus for a in residues for b in residues} == set(range(modulus))


@pytest.mark.parametrize("width", [1, 2, 5, 20, 33])
def test_digests_and_least_follow_their_windows(width):
    items = np.random.default_rng(1).integers(0, 3, 2000).astype(np.uint64)
    by_window = collections.defaultdict(set)
    for k, digest in enumerate(digests(items, width)):
        by_window[tuple(items[k:k + width])].add(int(digest))
    assert all(len(found) == 1 for found in by_window.values())
    assert len(set.union(*by_window.values())) == len(by_window)
    assert least(items, width).tolist() == [items[k:k + width].min() for k in range(len(items) - width + 1)]


def test_lines_of_later_windows_go(spark):
    block = "one\ntwo\nthree"
    docs = [(1, f"head\n{block}\ntail", "en"), (2, f"{block}\nfour\nmine", "en"), (3, "one\ntwo", "en"), (4, None, None),
            (5, "", "en"), (6, f"{block}\nfour", "en"), (7, "x\ny\nz\nx\ny\nz", "en"), (None, block, "en")]
    rows = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string, lines string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in rows} == {
        1: (docs[0][1], 0), 2: ("four\nmine", 3), 3: ("one\ntwo", 0), 4: (None, 0), 5: ("", 0), 6: ("", 4),
        7: ("x\ny\nz", 3), None: ("", 3)}
    assert rows[0].asDict().keys() == {"doc_id", "text", "lines", "n_lines", "n_removed_lines"}


def test_equal_rows_keep_their_lines_and_an_empty_table_stays_empty(spark):
    frame = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc")], "doc_id long, text string")
    assert [r.text for r in dedup_lines(frame).collect()] == ["a\nb\nc"] * 2
    for operator in (dedup_lines, dedup_passages, dedup_substrings):
        assert operator(frame.limit(0)).count() == 0


@pytest.mark.parametrize("items, width", [(Words(), 5), (Bytes(), 12)])
@pytest.mark.parametrize("later_only", [True, False])
def test_windows_are_told_apart_by_their_strings_where_digests_clash(monkeypatch, items, width, later_only):
    plain = windows.digests
    monkeypatch.setattr(windows, "digests", lambda values, size: plain(values, size) % np.uint64(7) if size == width else plain(values, size))
    texts = [(t or "").encode() for _, t in made_up_documents()]
    ids = np.arange(len(texts))
    packed = pd.concat([windows.pack_windows(ids[a:a + 9], np.zeros(9, int)[:len(ids[a:a + 9])], texts[a:a + 9], items, width, 4, later_only)
                        for a in range(0, len(texts), 9)])
    got = {(i, s + k) for _, rows in packed.groupby("bucket")
           for i, s, n in windows.repeated_in_bucket(rows, items, width, later_only).itertuples(index=False) for k in range(n)}
    parts = [t.split() if isinstance(items, Words) else t for t in texts]
    places = collections.defaultdict(list)
    for i, part in enumerate(parts):
        for k in range(len(part) - width + 1):
            places[tuple(part[k:k + width])].append((i, k))
    assert got == {place for found in places.values() if len(found) > 1 for place in found[int(later_only):]}


def test_copies_known_to_repeat_crowd_no_bucket():
    passage = " ".join(f"w{k}" for k in range(60))
    packed = pd.concat([windows.pack_windows(np.arange(a, a + 50), np.zeros(50, int), [f"{k} {passage} {k}".encode() for k in range(a, a + 50)],
                                             Words(), 20, 64, True) for a in range(0, 10_000, 50)])
    known = packed[packed["packed"].map(lambda p: not zstandard.ZstdDecompressor().decompress(p))]
    assert len(known) == 200 and known["bucket"].value_counts().max() <= 12


def test_lines_match_their_definition(spark):
    pick = random.Random(12)
    docs = [(k, "\n".join(pick.choice("abcd") for _ in range(pick.randint(0, 12)))) for k in range(40)]
    seen, want = set(), {}
    for doc, text in docs:
        lines = text.split("\n")
        gone = set()
        for k in range(len(lines) - 2):
            if tuple(lines[k:k + 3]) in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(tuple(lines[k:k + 3]))
        want[doc] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(lines), len(gone))
    frame = spark.createDataFrame([(*d, "x", 9) for d in docs], "doc_id long, text string, n_lines string, n_removed_lines int")
    assert {r.doc_id: (r.text, r.n_lines, r.n_removed_lines) for r in dedup_lines(frame).collect()} == want

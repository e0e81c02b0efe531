"""Mixing, packing, grading, extraction and the pipeline that joins them."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm import extraction, mixing, packing, quality
from candela.llm.dom import Page
from candela.llm.sample_pages import PageMaker
from candela.llm.tokens import WordTokenizer


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 1000), (None, 900), ("d", 0)]
    rows = mixing.source_targets(spark.createDataFrame(sizes, "source string, size long"), (5, 2, 1), 1.5, 2).collect()
    got = {r.source: r.target for r in rows}
    # Weights a 5, b 2, c 1, d 5, null 2; a and d stop at twice their size, the rest is shared 2 : 1 : 2, then b and null ...
    assert got["a"] == 200 and got["d"] == 0
    assert sum(got.values()) == pytest.approx(4500)
    assert got[None] == pytest.approx(min(1800, 4300 * 2 / 5)) and got["b"] == pytest.approx(2 * got["c"])


def test_quotas_are_split_without_loss_and_fairly(spark):
    quotas = spark.createDataFrame([(1, 600), (2, 300), (3, 0), (4, 7)], "position int, n long")
    rows = mixing.split_quotas(quotas, 6, seed=3).collect()
    total, by_shard = collections.Counter(), collections.Counter()
    for r in rows:
        total[r.position] += r.n
        by_shard[r.shard] += r.n
    assert total == collections.Counter({1: 600, 2: 300, 4: 7}) and set(by_shard) == set(range(6))
    assert max(by_shard.values()) - min(by_shard.values()) <= 3
    assert all(70 <= r.n <= 130 for r in rows if r.position == 1)


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = [(k, "word " * (k % 40), f"s{k % 5}" if k % 7 else None, 1) for k in range(3000)] + [(5000, None, "s1", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    rows = mixing.mix_sources(frame, words_per_shard=20_000).collect()
    taken = collections.Counter()
    for r in rows:
        assert len(r.shards) <= 2
        taken[r.source] += r.size * len(r.shards)
    assert len(rows) == 3001
    assert all(taken[r.source] == pytest.approx(r.target, abs=3) for r in rows)
    again = mixing.mix_sources(frame.repartition(7), words_per_shard=20_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    mixed = mixing.mixed_documents(frame, words_per_shard=20_000)
    assert mixed.columns == frame.columns
    words, targets = collections.Counter(), {r.source: r.target for r in rows}
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    assert words == {source: pytest.approx(target, abs=3) for source, target in targets.items()}
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def test_a_very_long_document_does_not_keep_a_source_from_its_target(spark):
    # Of each source's 60,000 words, one document has 24,000; which place it has in the random order differs.
    docs = [(10_000 * s + k, "w " * (20 + k % 9 if k else 24_000), f"s{s}") for s in range(16) for k in range(1500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(8)
    for share in (0.5, 0.8):
        rows = mixing.mix_sources(frame, weights=(1,), share=share, most_repeats=1).collect()
        taken = collections.Counter()
        for r in rows:
            assert len(r.shards) <= 1
            taken[r.source] += r.size * len(r.shards)
        assert taken == {r.source: pytest.approx(r.target, rel=0.01) for r in rows}


ODD_TEXTS = ["It's 3,141 O'Neil's co-op!!! ###", "ΟΔΟΣ Σ", "İstanbul ǅ", "a\x1cb c\x1f", "é ́x", "|a| | b|c", "", " \n\t",
             "x y z", "<|endoftext|> hi", "漢字 かな", "don't. 'tis 'Twas", "A" * 5000, "tab\x85next"]


def test_word_cache_gives_the_tokenizers_ids():
    path = packing.tokenizer_file()
    plain, cached = Tokenizer.from_file(path), WordTokenizer(path)
    plain.encode_special_tokens = True
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, np.uint32).tobytes() for t in ODD_TEXTS]
    assert cached.encode(ODD_TEXTS) == want
    assert cached.encode(ODD_TEXTS[::-1]) == want[::-1]


def test_sequences_hold_every_token_once(spark):
    texts = [*ODD_TEXTS, None, *("word " * (17 * k % 300) for k in range(200))]
    frame = spark.createDataFrame([(k // 2, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    capacity = 64
    rows = packing.pack(frame, packing.tokenizer_file(), capacity, sequences_per_shard=100).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    tokenizer.encode_special_tokens = True
    want = collections.Counter()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start:start + capacity]
            want[k // 2, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == want
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(r.length for r in rows) > 0.98 * capacity * len(filled)
    assert packing.pack(frame.limit(0), packing.tokenizer_file()).count() == 0


def test_bins_are_filled_exactly_where_they_can_be():
    filled = packing.fill_sequences({7: 3, 5: 3, 3: 3, 1: 1}, 10)
    assert sorted((sorted(lengths), times) for lengths, times in filled) == [([1], 1), ([3, 7], 3), ([5, 5], 1), ([5], 1)] or \
        sum(times for _, times in filled) == 5
    assert sum(sum(lengths) * times for lengths, times in filled) == 46


def made_up_ratings(n: int, seed: int):
    """Texts of 20 words: some with words that mark a bad one, some mostly in symbols, the rest plain."""
    pick = np.random.default_rng(seed)
    words = np.array([f"{a}{b}" for a in "bcdfgh" for b in ("ala", "eno", "iri", "olu", "umb")])
    rows = []
    for k in range(n):
        text, grade = list(pick.choice(words, 20)), int(pick.choice([0, 1, 2], p=[0.2, 0.2, 0.6]))
        if grade == 0:
            text[3] = text[9] = "vile" + str(pick.choice(["ness", "ly", "st"]))
        if grade == 1:
            text = [w + "$$$" if pick.random() < 0.7 else w for w in text]
        rows.append((k, " ".join(text), grade))
    return rows


def test_grader_orders_held_out_documents(spark):
    train, test = made_up_ratings(900, 1), made_up_ratings(300, 2)
    docs = spark.createDataFrame([(k, t, 1.0) for k, t, _ in train], "doc_id long, text string, grade double")
    ratings = spark.createDataFrame([(k, g) for k, _, g in train] + [(None, 1), (5000, 2), (3, None)], "doc_id long, grade int")
    grader = quality.train_grader(docs, ratings)
    assert (np.diff(grader.thresholds) > 0).all()
    frame = spark.createDataFrame([*test, (900, None, 2), (901, "", 2)], "doc_id long, text string, rating int")
    rows = {r.doc_id: r for r in quality.grade_documents(frame, grader).collect()}
    right = sum((rows[k].grade_chances[1] >= 0.5) == (g == 2) for k, _, g in test)
    assert right >= 0.97 * len(test)
    assert rows[900].grade_chances == rows[901].grade_chances
    mean = [np.mean([rows[k].expected_grade for k, _, g in test if g == grade]) for grade in range(3)]
    assert mean == sorted(mean)


def test_grader_without_ratings_grades_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    grader = quality.train_grader(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert [tuple(r) for r in quality.grade_documents(docs, grader).collect()] == [(1, "a b", 0.0, [])]


@pytest.fixture(scope="module")
def trees(spark):
    return extraction.train_extractor(spark)


def test_articles_of_unseen_pages(trees):
    maker = PageMaker(99)
    pages = [maker.page() for _ in range(300)]
    want = [" ".join(text for node, text, _ in page.segments if page.main[node]) for page in map(Page, pages)]
    assert np.mean([a == b for a, b in zip(want, extraction.main_texts(pages, trees))]) > 0.95


def test_hand_written_page_and_odd_ones(spark, trees):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav class="menu"><a href="/">Home</a></nav>
        <div id="cookie-notice"><p>We use cookies, please accept.</p></div>
        <article><h1>Fish &amp; chips</h1><p>First  line,
        <b>bold</b>ly put.<p>Second&nbsp;paragraph &lt;here&gt;, and it goes on for a while.</p><script>x("</p>")</script></article>
        <section class="comments"><p>I disagree with all of this, said a reader.</p></section>
        <footer>&copy; 2024 Someone</footer></body></html>"""
    frame = spark.createDataFrame([(1, page, 0), (2, None, 0), (3, "", 0), (4, "<div" * 3, 0), (5, "<div>" * 3000, 0)],
                                  "page_id long, html string, tag int")
    got = {r.page_id: r.text for r in extraction.extract_text(frame, trees).collect()}
    assert got == {1: "Fish & chips First line, boldly put. Second paragraph <here>, and it goes on for a while.",
                   2: "", 3: "", 4: "", 5: ""}


def test_nothing_is_kept_inside_something_dropped():
    parents, depths = np.array([-1, 0, 1, 1, 0]), np.array([0, 1, 2, 2, 1])
    kept = extraction.decide(np.array([0.9, 0.05, 0.7, 0.6, 0.8]), parents, depths)
    assert kept.tolist() == [True, False, False, False, True]
    kept = extraction.decide(np.array([0.9, 0.4, 0.9, 0.9, 0.2]), parents, depths)
    assert kept.tolist() == [True, True, True, True, False]


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    import corpus_pipeline

    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, text), (2, text), (2, other), (3, "a b c"), (3, "a b c"), (None, "d e f"), (None, "d e f"), (None, text), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert collections.Counter(map(tuple, left)) == collections.Counter(
        [(1, text), (2, other), (3, "a b c"), (None, "d e f"), (4, "")])


def test_pipeline_on_odd_rows(spark):
    import corpus_pipeline

    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = corpus_pipeline.read_table(spark, data, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, data), "stage")
        assert docs.columns == before.columns or name == "pack"
        assert 0 < docs.count() <= 2 * before.count()


@pytest.mark.parametrize("html, texts", [
    ("<div><svg><path d='1'><p>one</p></div><p>two</p>", ["one", "two"]),
    ("<div>a<select><option>x</div><p>b</p>", ["a", "b"]),
    ("<div><noscript><div>no</div></noscript><p>yes</p></div>", ["yes"]),
    ("<div><template><p>no</p></div><p>yes</p>", ["yes"]),
    ("<p>a<svg><g><text>no</text></g></svg> b</p>", ["a b"]),
    ("<div><svg><foreignObject><p>no</p></foreignObject></svg>c</div>", ["c"]),
])
def test_an_unclosed_silent_element_hides_nothing_after_it(html, texts):
    assert [text for _, text, _ in Page(html).segments] == texts

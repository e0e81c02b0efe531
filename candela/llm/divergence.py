"""How the sources of each language differ in the words they use.

The corpus is read twice. First every term's documents are counted exactly, and each
language keeps the terms that enough of its documents have. The kept terms are dealt
over shards, and each shard gets a minimal perfect hash: a function that gives its
terms the numbers from 0 on, with no gaps, and stores the terms in that order, so
that a term it does not know is recognised. The hashes are broadcast, and the second
reading adds up each group's terms in plain arrays, one slot per term.

Sources are then compared shard by shard, where all of them have the same slots.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm import windows as w
from candela.llm.tables import stored
from candela.session import ship_package

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
# Terms whose counts a task holds before it passes them on, and slots likewise.
_HELD_TERMS, _HELD_SLOTS = 400_000, 4_000_000
_SHARD_TERMS = 1 << 14
# Hashes broadcast at once; a larger vocabulary takes more readings of the corpus.
_BROADCAST_BYTES = 64 << 20
_CHUNK, _SLICE = 8 << 20, 1 << 20
_SEED = 42
# A-Z as a-z, all other ASCII characters but letters as spaces.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_in(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, runs of letters and non-ASCII characters, in lists of bounded size."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + _SLICE) if len(text) > begin + _SLICE else -1
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


class PerfectHash:
    """Numbers a fixed set of terms from 0 on, and tells other terms apart.

    Terms that have a slot of a bit table to themselves stay there; the rest go on to the
    next table, until none is left. A term's number is how many bits are set before its own.
    """

    def __init__(self, terms: list[bytes]):
        self.seed = _SEED
        while len(np.unique(hashes := self._hash(terms))) < len(terms):
            self.seed += 1
        self.sizes, bits, left = [], [], hashes
        while len(left):
            size = 2 * len(left)
            at = self._slot(left, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            self.sizes.append(size)
            bits.append(alone)
            left = left[~alone[at]]
        self._rank(np.concatenate(bits) if bits else np.empty(0, bool))
        order = np.empty(len(terms), np.int64)
        order[self._number(hashes)] = np.arange(len(terms))
        self.terms = pa.array([terms[k] for k in order], pa.binary())

    def __getstate__(self) -> tuple:
        return self.seed, self.sizes, np.packbits(self.set), self.terms

    def __setstate__(self, state: tuple) -> None:
        self.seed, self.sizes, bits, self.terms = state
        self._rank(np.unpackbits(bits, count=sum(self.sizes)).astype(bool))

    def _rank(self, bits: np.ndarray) -> None:
        self.set, self.before = bits, np.cumsum(bits, dtype=np.int32) - bits

    def _hash(self, terms: list[bytes]) -> np.ndarray:
        return np.fromiter((xxhash.xxh64_intdigest(t, self.seed) for t in terms), np.uint64, len(terms))

    @staticmethod
    def _slot(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (w.mix(hashes + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def _number(self, hashes: np.ndarray) -> np.ndarray:
        found, begin, open_ = np.full(len(hashes), -1, np.int64), 0, np.arange(len(hashes))
        for level, size in enumerate(self.sizes):
            at = begin + self._slot(hashes[open_], level, size)
            hit = self.set[at]
            found[open_[hit]] = self.before[at[hit]]
            open_, begin = open_[~hit], begin + size
        return found

    def number(self, terms: list[bytes]) -> np.ndarray:
        """Each term's number, or -1 for terms that are not in the set."""
        found = self._number(self._hash(terms))
        known = np.flatnonzero(found >= 0)
        same = pc.equal(self.terms.take(pa.array(found[known])), pa.array([terms[k] for k in known], pa.binary()))
        found[known[~same.to_numpy(zero_copy_only=False).astype(bool)]] = -1
        return found


def _shard_of(terms: list[bytes], shards: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t, 0) % shards for t in terms), np.int64, len(terms))


def _texts(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[tuple[tuple, list[bytes]]]:
    """Texts as lower-case terms between spaces, by group, in chunks of bounded size."""
    for batch in batches:
        for key, rows in batch.groupby(by, sort=False):
            held, size = [], 0
            for text in rows["text"]:
                held.append(text.translate(_LETTERS))
                size += len(text)
                if size > _CHUNK:
                    yield key, held
                    held, size = [], 0
            if held:
                yield key, held


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each language each term occurs, in parts that are still to be added up."""
    held, size = defaultdict(Counter), 0

    def counted() -> Iterator[pd.DataFrame]:
        for lang, terms in held.items():
            yield pd.DataFrame({"lang": lang, "term": list(terms), "n": list(terms.values())})
        held.clear()

    for (lang,), texts in _texts(batches, ["lang"]):
        terms = held[lang]
        for text in texts:
            lists = list(terms_in(text))
            terms.update(set(lists[0]) if len(lists) == 1 else set().union(*lists))
            if len(terms) > _HELD_TERMS:
                yield from counted()
                terms = held[lang]
        if sum(map(len, held.values())) > _HELD_TERMS:
            yield from counted()
    yield from counted()


def _kept_terms(texts: DataFrame, least_documents: int) -> DataFrame:
    """Each language's kept terms, by shard: lang, shards (their number), shard and terms (an array)."""
    counted = texts.select("lang", "text").mapInPandas(_count_documents, "lang string, term binary, n bigint")
    kept = stored(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
                  .select("lang", "term"), "kept-terms")
    shards = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / _SHARD_TERMS).alias("shards"))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for count, rows in batch.groupby("shards"):
                yield rows.assign(shard=_shard_of(list(rows["term"]), count))

    dealt = kept.join(shards, "lang").mapInPandas(deal, "lang string, term binary, shards bigint, shard bigint")
    return stored(dealt.groupBy("lang", "shards", "shard").agg(F.collect_list("term").alias("terms")), "term-shards")


def _count_slots(texts: DataFrame, hashes: dict[str, tuple[int, dict[int, PerfectHash]]]) -> DataFrame:
    """Each group's occurrences of the terms in ``hashes``, in parts: lang, source, shard, slots, counts and n.

    A group that was met has a row even if none of its terms is among them.
    """
    shared = texts.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups, size = {}, 0

        def counted() -> pd.DataFrame:
            rows = []
            for (lang, source), arrays in groups.items():
                rows.append((lang, source, None, None, None, 0))
                for shard, counts in arrays.items():
                    slots = np.flatnonzero(counts)
                    if len(slots):
                        rows.append((lang, source, shard, slots.astype(np.int32).tobytes(), counts[slots].tobytes(), int(counts.sum())))
            groups.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "shard", "slots", "counts", "n"]).astype({"shard": "Int64"})

        for key, held in _texts(batches, ["lang", "source"]):
            arrays = groups.setdefault(key, {})
            shards, known = shared.value.get(key[0], (0, {}))
            if not known:
                continue
            terms = Counter()
            for part in terms_in(b" ".join(held)):
                terms.update(part)
            found, times = list(terms), np.fromiter(terms.values(), np.int64, len(terms))
            at = _shard_of(found, shards) if shards > 1 else np.zeros(len(found), np.int64)
            for shard in np.unique(at).tolist():
                if shard in known:
                    chosen = np.flatnonzero(at == shard)
                    slots = known[shard].number([found[k] for k in chosen])
                    if shard not in arrays:
                        arrays[shard] = np.zeros(len(known[shard].terms), np.int64)
                        size += len(arrays[shard])
                    arrays[shard][slots[slots >= 0]] += times[chosen[slots >= 0]]  # terms are distinct, so are slots
            if size > _HELD_SLOTS:
                yield counted()
                size = 0
        yield counted()

    return texts.mapInPandas(count, "lang string, source string, shard bigint, slots binary, counts binary, n bigint")


def _hashes(shards: DataFrame) -> DataFrame:
    """The perfect hash of each shard: lang, shards, shard, kept (its terms) and hash, a pickled PerfectHash."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(kept=[len(terms) for terms in batch["terms"]],
                               hash=[pickle.dumps(PerfectHash(list(terms))) for terms in batch["terms"]]).drop(columns="terms")

    return stored(shards.mapInPandas(build, "lang string, shards bigint, shard bigint, kept bigint, hash binary"), "hashes")


def _recount(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Occurrences per group and slot, as :func:`_count_slots` gives them, for all ``hashes``."""
    counted, held, size = [], {}, 0
    # Hashes pass through here in lots of bounded size, each followed by a reading of the corpus.
    for row in hashes.toLocalIterator():
        held.setdefault(row.lang, (row.shards, {}))[1][row.shard] = pickle.loads(row.hash)
        size += len(row.hash)
        if size > _BROADCAST_BYTES:
            counted.append(stored(_count_slots(texts, held), "slots"))
            held, size = {}, 0
    if held or not counted:
        counted.append(stored(_count_slots(texts, held), "slots"))
    whole = counted[0]
    for more in counted[1:]:
        whole = whole.union(more)
    return whole


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), by long division so that no step overflows."""
    below = total + 2 * terms
    rest, share = counts + 2, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // below
        rest = rest % below
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """All sources of a language, over the terms of one shard."""
    groups = rows[rows["total"].notna()].sort_values("source", ignore_index=True)
    own = rows.loc[rows["hash"].notna(), "hash"]
    terms = pickle.loads(own.iloc[0]).terms.to_pylist() if len(own) else []
    kept, place = int(groups["kept"].iloc[0]), {s: k for k, s in enumerate(groups["source"])}
    counts = np.zeros((len(groups), len(terms)), np.int64)
    for row in rows[rows["slots"].notna()].itertuples():
        counts[place[row.source], np.frombuffer(row.slots, np.int32)] += np.frombuffer(row.counts, np.int64)
    totals, names, found = groups["total"].astype(np.int64).tolist(), list(place), []
    if terms:
        whole = shares(counts.sum(axis=0), sum(totals), kept)
        p = np.stack([shares(own, total, kept) for own, total in zip(counts, totals)])
    else:
        whole, p = np.empty(0, np.int64), counts
    for k, name in enumerate(names):
        for other in range(k + 1, len(names)):
            value = int(_divergence(p[k], p[other]).sum())
            found += [(name, "pair", names[other].encode(), value), (names[other], "pair", name.encode(), value)]
        value = _divergence(p[k], whole)
        usable = np.flatnonzero((counts[k] > 0) & (p[k] > whole))
        if len(usable) > top:  # ties with the last one are told apart by name
            usable = usable[value[usable] >= np.partition(value[usable], -top)[-top]]
        best = sorted(usable.tolist(), key=lambda t: (-value[t], terms[t]))[:top]
        found += [(name, "term", terms[t], int(value[t])) for t in best]
    return pd.DataFrame(found, columns=["source", "part", "item", "value"]).assign(lang=rows["lang"].iloc[0])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS,
                      text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language by the terms they use.

    A term is a run of letters and non-ASCII characters, A-Z lower-cased; each language
    keeps those in at least ``least_documents`` of its documents. A group's share of a kept
    term is 1 + floor(1e9 (count + 2) / (all counts + 2 terms)), and two shares p and q
    differ by floor((p - q)^2 / (p + q)). Rows of lang, source, part, item, value and rank:

    - part ``pair``: every other source of the language, with the sum of differences;
    - part ``term``: the ``top`` kept terms that the source uses more than its language does.

    Ranks go by value, the largest first, then by item. Null columns count as empty text;
    a source without kept terms is compared like any other. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in (
        (lang_col, "lang"), (source_col, "source"))), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    hashes = _hashes(_kept_terms(texts, least_documents))
    slots = _recount(texts, hashes)
    totals = slots.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = hashes.groupBy("lang").agg(F.sum("kept").alias("kept"))
    # Every shard meets all sources of its language; a language without kept terms has one empty shard.
    places = totals.join(hashes.select("lang", "shard"), "lang", "left").join(known, "lang", "left").select(
        "lang", "source", F.coalesce("shard", F.lit(0)).alias("shard"), "total", F.coalesce("kept", F.lit(0)).alias("kept"))
    parts = places.unionByName(slots.where("shard is not null").drop("n"), allowMissingColumns=True).unionByName(
        hashes.select("lang", "shard", "hash"), allowMissingColumns=True)
    compared = stored(parts.groupBy("lang", "shard").applyInPandas(
        lambda rows: _compare(rows, top), "source string, part string, item binary, value bigint, lang string"), "compared")
    added = compared.groupBy("lang", "source", "part", F.col("item").cast("string").alias("item")).agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = added.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top)).select(
        "lang", "source", "part", "item", "value", "rank")

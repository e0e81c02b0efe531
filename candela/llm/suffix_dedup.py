"""Removing byte strings that occur more than once, by sorting suffixes of a difference-cover sample.

Sorting every suffix of a corpus is too much; a difference cover makes a small
sample enough. It is a set of residues such that any two positions have a shift,
shorter than the modulus, that puts both in the sample. So if two long strings are
equal, then at some shift two sampled suffixes begin alike.

1. Each sampled suffix is named by the triple of its three pieces' names, the pieces
   by triples in turn. Names that occur once are settled and leave.
2. Suffixes of any residue that start shortly before a sampled suffix that is left
   are merged: those of equal content meet in one bucket, are sorted there by their
   first bytes and compared with their neighbours. They travel packed (``windows``).
3. Every byte that such an equal beginning covers is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm import windows as w
from candela.session import ship_package

REPEAT_BYTES = 400
_CHUNK = 4 << 20
_PIECES = np.random.default_rng(30).integers(1 << 62, 1 << 63, 3).astype(np.uint64) | np.uint64(1)
_NAMED = "bucket int, ids binary, starts binary, names binary"


def difference_cover(most: int) -> tuple[int, list[int]]:
    """A modulus of at most ``most`` and residues whose differences give every number below it.

    For a prime q, the zeros of a linear recurrence over the numbers modulo q are
    q + 1 residues modulo q * q + q + 1 in which, for a fitting recurrence, every
    difference occurs exactly once.
    """
    primes = [q for q in range(2, 100) if all(q % d for d in range(2, q)) and q * q + q + 1 <= most]
    q = primes[-1]
    modulus = q * q + q + 1
    for a, b, c in ((a, b, c) for c in range(1, q) for b in range(q) for a in range(q)):
        terms = [0, 0, 1]
        while len(terms) < modulus:
            terms.append((a * terms[-1] + b * terms[-2] + c * terms[-3]) % q)
        zeros = [k for k, term in enumerate(terms) if term == 0]
        if len(zeros) == q + 1 and len({(x - y) % modulus for x in zeros for y in zeros}) == modulus:
            return modulus, zeros
    raise ValueError(f"no difference cover modulo {modulus}")


def triple_names(values: np.ndarray, width: int) -> np.ndarray:
    """Names of the first ``width`` items (a power of three) of every suffix."""
    size = 1
    while size < width:
        values = values[:-2 * size] * _PIECES[0] + values[size:-size] * _PIECES[1] + values[2 * size:] * _PIECES[2]
        size *= 3
    return w.mix(values)


def _name_sample(ids: np.ndarray, copies: np.ndarray, texts: list[bytes], width: int, modulus: int, residues: list[int],
                 buckets: int) -> pd.DataFrame:
    values, lengths, _, _ = w.Bytes().read(texts)
    begins = np.cumsum(lengths) - lengths
    names = triple_names(values, width) if len(values) >= width else np.empty(0, np.uint64)
    within = np.arange(len(names)) - np.repeat(begins, lengths)[:len(names)]
    sampled = np.zeros(modulus, bool)
    sampled[residues] = True
    at = np.flatnonzero(sampled[within % modulus] & w.window_starts(lengths, width)[:len(names)])
    _, sent, group, times = np.unique(names[at], return_index=True, return_inverse=True, return_counts=True)
    doc = np.searchsorted(np.cumsum(lengths), at, side="right")
    place = within[at] + (copies[doc].astype(np.int64) << w.COPY_BITS)
    bucket = (names[at] % np.uint64(buckets)).astype(np.int64)
    squeeze = zstandard.ZstdCompressor(level=1).compress
    rows, sent = [], np.sort(sent)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    parts = [(part, True) for part in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1)]
    for part, send in [(np.flatnonzero(times[group] > 1), False), *parts]:
        if len(part):
            # Six bytes of a name and its bucket tell it well enough: a clash only keeps a suffix for the next step.
            short = names[at[part]].view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() if send else b""
            to = int(bucket[part[0]]) if send else w.spread_bucket(ids, buckets)
            rows.append((to, squeeze(np.diff(ids[doc[part]], prepend=0).tobytes()), squeeze(place[part].tobytes()), short))
    return pd.DataFrame(rows, columns=["bucket", "ids", "starts", "names"])


def _repeated_names(rows: pd.DataFrame) -> pd.DataFrame:
    """Sampled suffixes of one bucket whose name another one has too."""
    open_ = zstandard.ZstdDecompressor().decompress
    ids = [np.cumsum(np.frombuffer(open_(x), np.int64)) for x in rows["ids"]]
    places = [np.frombuffer(open_(x), np.int64) for x in rows["starts"]]
    sent = np.array([len(x) > 0 for x in rows["names"]], bool)
    names = np.zeros((sum(len(i) for i, s in zip(ids, sent) if s), 8), np.uint8)
    names[:, 2:] = np.frombuffer(b"".join(rows["names"]), np.uint8).reshape(-1, 6)
    _, group, times = np.unique(names.view(np.uint64).ravel(), return_inverse=True, return_counts=True)
    none = np.empty(0, np.int64)
    hit = times[group] > 1
    return pd.DataFrame({
        "id": np.concatenate([none, *(i for i, s in zip(ids, sent) if s)])[hit].tolist()
        + np.concatenate([none, *(i for i, s in zip(ids, sent) if not s)]).tolist(),
        "start": np.concatenate([none, *(p for p, s in zip(places, sent) if s)])[hit].tolist()
        + np.concatenate([none, *(p for p, s in zip(places, sent) if not s)]).tolist()})


def _near_sample(part: pd.DataFrame, texts: list[bytes], modulus: int) -> np.ndarray:
    """Which positions of the texts, laid end to end, start within a modulus before a sampled suffix that is left."""
    edge, begin = np.zeros(sum(map(len, texts)) + 1, np.int64), 0
    for copy, starts, text in zip(part["_copy"], part["starts"], texts):
        starts = np.asarray(starts, np.int64)
        starts = np.unique(starts[starts >> w.COPY_BITS == copy] & ((1 << w.COPY_BITS) - 1))
        np.add.at(edge, begin + np.maximum(starts - modulus + 1, 0), 1)
        np.add.at(edge, begin + starts + 1, -1)
        begin += len(text)
    return np.cumsum(edge[:-1]) > 0


def dedup_substrings(docs: DataFrame, length: int = REPEAT_BYTES, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are taken as UTF-8; strings do not cross texts, may overlap, and are judged on
    the texts as given. One row per document: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept, the bytes that stay, which may end inside a character. A null
    text is empty. Rows that repeat an id, or have none, are separate documents.
    """
    if length < 12:
        raise ValueError("length must be at least 12 bytes")
    ship_package(docs.sparkSession)
    width = 3
    while width * 3 <= length // 4:
        width *= 3
    modulus, residues = difference_cover(length - width + 1)
    rows, size = w.numbered(docs, id_col, text_col)
    buckets = w.bucket_count(docs, size)

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, texts in w.in_chunks(batches, _CHUNK):
            yield _name_sample(part["_id"].to_numpy(), part["_copy"].to_numpy(), texts, width, modulus, residues, buckets)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = w.Bytes()
        for part, texts in w.in_chunks(batches, _CHUNK):
            yield w.pack_windows(part["_id"].to_numpy(), part["_copy"].to_numpy(), texts, items, length, buckets, False,
                                 _near_sample(part, texts, modulus))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, copy, text, runs in zip(batch["_id"], batch["_copy"], batch["_text"], batch["runs"]):
                text = text.encode("utf-8", "surrogatepass")
                gone = w.covered(runs, copy, len(text), length) if runs is not None else np.zeros(len(text), bool)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                out.append((doc, len(text), len(text) - len(kept), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    left = rows.mapInPandas(name, _NAMED).groupBy("bucket").applyInPandas(_repeated_names, "id bigint, start bigint")
    near = left.groupBy("id").agg(F.collect_list("start").alias("starts"))
    packed = rows.join(near, rows["_id"] == near["id"]).select("_id", "_copy", "_text", "starts").mapInPandas(merge, w.PACKED)
    repeats = w.repeated_windows(packed, w.Bytes, length, later_only=False)
    joined = rows.join(repeats, rows["_id"] == repeats["id"], "left").select("_id", "_copy", "_text", "runs")
    return w.real_ids(joined.mapInPandas(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))

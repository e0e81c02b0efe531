"""Repeated windows of a corpus, found by packing them into runs that share a minimiser.

A window is a fixed number of consecutive items (words or bytes) of one text. Its
minimiser is the least hash among the short grams inside it, so equal windows have
equal minimisers, and neighbouring windows mostly share theirs. Neighbours that do
travel together, as one packed string, to the bucket of their minimiser. There the
windows are unpacked, sorted by digest and compared with their neighbours, byte by
byte where digests agree.

Strings that a task sees more than once are sent once, so a passage that is common
everywhere costs its bucket one string per batch of documents. Its other copies are
known to repeat; where they lie travels apart, spread over all buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MULTIPLIERS = np.random.default_rng(20).integers(1 << 62, 1 << 63, 64).astype(np.uint64) | np.uint64(1)
_BYTE_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256).astype(np.uint64)
# A text's copy number stands above its positions in one integer.
COPY_BITS = 32
_NO_ID = (1 << 63) - 1
# Text per bucket, which one task holds with its windows.
BUCKET_BYTES = 16 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all others."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIERS[62]
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIERS[63]
    return values ^ (values >> np.uint64(32))


def digests(items: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit digest of every ``width`` consecutive items, from digests of half the width."""
    if len(items) < width:
        return np.empty(0, np.uint64)
    part, size, total, taken, level = items, 1, None, 0, 0
    while True:
        if width & size:
            here = part[taken:taken + len(items) - width + 1]
            total = here if total is None else total * _MULTIPLIERS[32 + level] + here
            taken += size
        if taken == width:
            return mix(total)
        part = part[:-size] * _MULTIPLIERS[level] + part[size:]
        size, level = size * 2, level + 1


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == width else np.minimum(values[:size - width], values[width - size:])


_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
# A word's digest is a polynomial of its bytes; powers of its base and of the base's inverse.
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


class Words:
    """Texts as words, separated by ASCII white space."""

    gram = 4

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
        """Item values of all texts in a row, items per text, the items as one string, and where each begins in it."""
        raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        space = _SPACE[raw]
        ends = space.copy()
        ends[1:] &= ~space[:-1]
        ends[:1] = False
        bounds = np.cumsum([len(t) + 1 for t in texts])
        lengths = np.diff(np.cumsum(ends)[bounds - 1], prepend=0) if len(texts) else np.empty(0, np.int64)
        joined = np.where(space, np.uint8(32), raw)[~space | ends].tobytes()
        return self.unpack(joined), lengths, joined, np.concatenate([[0], self._ends(joined) + 1])

    @staticmethod
    def _ends(packed: bytes) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)

    def unpack(self, packed: bytes) -> np.ndarray:
        """The words' digests; each word in ``packed`` is followed by one space."""
        powers, inverses = _powers_up_to(len(packed) + 1)
        ends = self._ends(packed)
        begins = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        sums = _BYTE_VALUES[np.frombuffer(packed, np.uint8)]
        sums *= powers[:len(packed)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sums, dtype=np.uint64)])
        return mix((sums[ends] - sums[begins]) * inverses[begins])

    def byte_of(self, packed: bytes, at: np.ndarray) -> np.ndarray:
        """Where in ``packed`` the given items begin."""
        return np.concatenate([[0], self._ends(packed) + 1])[at]


class Bytes:
    """Texts as single bytes."""

    gram = 12

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
        joined = b"".join(texts)
        return self.unpack(joined), np.array([len(t) for t in texts], np.int64), joined, np.arange(len(joined) + 1)

    def unpack(self, packed: bytes) -> np.ndarray:
        return _BYTE_VALUES[np.frombuffer(packed, np.uint8)]

    def byte_of(self, packed: bytes, at: np.ndarray) -> np.ndarray:
        return at


def spread_bucket(ids: np.ndarray, buckets: int) -> int:
    """A bucket that depends on the documents at hand, for rows that any task may pass on."""
    return int(mix(ids[:1].astype(np.uint64))[0] % np.uint64(buckets))


def window_starts(lengths: np.ndarray, width: int) -> np.ndarray:
    """Which positions of texts laid end to end begin a window inside one text."""
    ends = np.cumsum(lengths)
    valid = np.ones(int(ends[-1]) if len(ends) else 0, bool)
    for end, length in zip(ends, lengths):
        valid[end - min(length, width - 1):end] = False
    return valid


def numbered(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``docs`` as _id, _copy and _text (null as empty), and the size of all texts in bytes.

    _id and _copy together name one row. Ids are whole numbers; a null id comes after all others. Rows that repeat an
    id are told apart by a copy number, in the order of their texts.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("_id"),
                       F.coalesce(text_col, F.lit("")).alias("_text"))
    found = rows.groupBy("_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("_text")).alias("size")).agg(
        F.max("rows").alias("rows"), F.sum("size").alias("size")).first()
    copy = F.row_number().over(Window.partitionBy("_id").orderBy("_text")) - 1 if (found.rows or 0) > 1 else F.lit(0)
    return rows.withColumn("_copy", copy), found.size or 0


def real_ids(result: DataFrame) -> DataFrame:
    """Give documents without an id their null back."""
    return result.withColumn("doc_id", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")))


PACKED = "bucket int, ids binary, starts binary, counts binary, packed binary"
FOUND = "id bigint, start bigint, count int"


def pack_windows(ids: np.ndarray, copies: np.ndarray, texts: list[bytes], items: Words | Bytes, width: int,
                 buckets: int, later_only: bool, wanted: np.ndarray | None = None) -> pd.DataFrame:
    """Pack the windows of some texts for their buckets.

    Texts come in the order that decides which window is earlier. ``wanted`` marks
    the positions whose windows matter; all by default. Windows already known to
    repeat here (later ones, or all) are reported in rows with nothing packed.
    """
    values, lengths, joined, begins = items.read(texts)
    valid = window_starts(lengths, width)
    if wanted is not None:
        valid &= wanted
    starts = np.flatnonzero(valid)
    if not len(starts):
        return pd.DataFrame({"bucket": [], "ids": [], "starts": [], "counts": [], "packed": []})
    whole = digests(values, width)
    shared = least(digests(values, items.gram), width - items.gram + 1)[starts]
    first = np.concatenate([[True], (np.diff(starts) != 1) | (shared[1:] != shared[:-1])])
    # No run is longer than a window, so its first and last windows tell what it holds.
    along = np.arange(len(starts)) - np.maximum.accumulate(np.where(first, np.arange(len(starts)), 0))
    first |= along % width == 0
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(starts)))
    run, bucket = starts[at], (shared[at] % np.uint64(buckets)).astype(np.int64)
    content = mix(whole[run] * _MULTIPLIERS[60] + whole[run + counts - 1] * _MULTIPLIERS[61] + counts.astype(np.uint64))
    _, sent, group, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    known = times[group] > 1
    if later_only:
        known[sent] = False
    begin, end, twin = begins[run], begins[run + counts + width - 1], sent[group]
    repeats = np.flatnonzero(twin != np.arange(len(run)))
    unlike = [joined[a:b] != joined[c:d] for a, b, c, d in zip(*(
        x.tolist() for x in (begin[repeats], end[repeats], begin[twin[repeats]], end[twin[repeats]])))]
    if any(unlike):  # strings that only share their digests are all sent
        apart = np.isin(group, group[repeats[unlike]])
        known &= ~apart
        sent = np.union1d(sent, np.flatnonzero(apart))

    doc = np.searchsorted(np.cumsum(lengths), run, side="right")
    place = run - (np.cumsum(lengths) - lengths)[doc] + (copies[doc].astype(np.int64) << COPY_BITS)
    rows = []
    sent = np.sort(sent)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    parts = [(part, int(bucket[part[0]]), True) for part in np.split(sent, np.flatnonzero(np.diff(bucket[sent])) + 1)]
    for part, to, send in [(np.flatnonzero(known), spread_bucket(ids, buckets), False), *parts]:
        if len(part):
            packed = b"".join([joined[a:b] for a, b in zip(begin[part].tolist(), end[part].tolist())]) if send else b""
            squeeze = zstandard.ZstdCompressor(level=1).compress
            rows.append((to, squeeze(np.diff(ids[doc[part]], prepend=0).tobytes()),
                         squeeze(place[part].tobytes()), squeeze(counts[part].astype(np.int32).tobytes()), squeeze(packed)))
    return pd.DataFrame(rows, columns=["bucket", "ids", "starts", "counts", "packed"])


def _any_differ(data: bytes, begin: np.ndarray, end: np.ndarray, other: np.ndarray, other_end: np.ndarray) -> bool:
    """Whether any string from ``begin`` to ``end`` is not the one from ``other`` to ``other_end``.

    Overlapping strings that lie equally far from their partners are compared as one.
    """
    shift = other - begin
    if (other_end - end != shift).any():
        return True
    if not len(begin):
        return False
    order = np.lexsort((begin, shift))
    begin, end, shift = begin[order], end[order], shift[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(shift) != 0) | (begin[1:] > end[:-1])]))
    last = np.append(first[1:], len(begin)) - 1
    return any(data[a:b] != data[a + by:b + by] for a, b, by in zip(begin[first].tolist(), end[last].tolist(), shift[first].tolist()))


def _exact_names(names: np.ndarray, data: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Names that differ wherever the strings do, for strings of which some share a digest by chance."""
    found: dict[bytes, int] = {}
    _, exact, times = np.unique(names, return_inverse=True, return_counts=True)
    for k in np.flatnonzero(times[exact] > 1).tolist():
        exact[k] = found.setdefault(hashlib.sha256(data[begin[k]:end[k]]).digest(), len(names) + len(found))
    return exact


def _sorted_names(ids: np.ndarray, starts: np.ndarray, names: np.ndarray, by_place: bool) -> tuple[np.ndarray, np.ndarray]:
    """The order of the names, and which of them equal the next one."""
    order = np.lexsort((starts, ids, names)) if by_place else np.argsort(names, kind="stable")
    return order, names[order][1:] == names[order][:-1]


def repeated_in_bucket(rows: pd.DataFrame, items: Words | Bytes, width: int, later_only: bool) -> pd.DataFrame:
    """The windows of one bucket that repeat (or repeat an earlier one): runs of id, start and count."""
    if rows.empty:
        return pd.DataFrame({"id": [], "start": [], "count": []})
    open_ = zstandard.ZstdDecompressor().decompress
    found, ids, starts, whole, data, at, size = [], [], [], [], [], [], 0
    for row in rows.itertuples():
        own = np.cumsum(np.frombuffer(open_(row.ids), np.int64))
        place, counts = np.frombuffer(open_(row.starts), np.int64), np.frombuffer(open_(row.counts), np.int32)
        packed = open_(row.packed)
        if not packed:
            found.append(pd.DataFrame({"id": own, "start": place, "count": counts}))
            continue
        valid = window_starts(counts.astype(np.int64) + width - 1, width)
        whole.append(digests(items.unpack(packed), width)[np.flatnonzero(valid)])
        data.append(packed)
        at.append(np.flatnonzero(valid) + size)
        size += len(valid)
        ids.append(np.repeat(own, counts))
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        starts.append(np.repeat(place, counts) + within)
    if whole:
        ids, starts, whole, at = np.concatenate(ids), np.concatenate(starts), np.concatenate(whole), np.concatenate(at)
        data = b"".join(data)
        order, same = _sorted_names(ids, starts, whole, later_only)
        pair = [items.byte_of(data, x) for one in (order[:-1][same], order[1:][same]) for x in (at[one], at[one] + width)]
        if _any_differ(data, *pair):
            whole = _exact_names(whole, data, items.byte_of(data, at), items.byte_of(data, at + width))
            order, same = _sorted_names(ids, starts, whole, later_only)
        hit = np.zeros(len(order), bool)
        if later_only:
            # A row sent twice is not earlier than itself.
            new = (ids[order][1:] != ids[order][:-1]) | (starts[order][1:] != starts[order][:-1])
            group = np.concatenate([[0], np.cumsum(~same)])
            moved = np.concatenate([[0], np.cumsum(new & same)])
            hit = moved > moved[np.searchsorted(group, group)]
        else:
            hit[1:] |= same
            hit[:-1] |= same
        chosen = np.sort(order[hit])
        ids, starts = ids[chosen], starts[chosen]
        if len(ids):
            at = np.flatnonzero(np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(starts) != 1)]))
            found.append(pd.DataFrame({"id": ids[at], "start": starts[at],
                                       "count": np.diff(np.append(at, len(ids))).astype(np.int32)}))
    return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"id": [], "start": [], "count": []})


def bucket_count(docs: DataFrame, size: int = 0) -> int:
    """Buckets to spread windows over: a few per shuffle partition, and enough for ``size`` bytes of text."""
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def repeated_windows(packed: DataFrame, items: type[Words] | type[Bytes], width: int, later_only: bool) -> DataFrame:
    """Per document with repeated windows: id and runs, an array of structs of start and count."""
    found = packed.groupBy("bucket").applyInPandas(
        lambda rows: repeated_in_bucket(rows, items(), width, later_only), FOUND)
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))


def covered(runs, copy: int, items: int, width: int) -> np.ndarray:
    """Which of a text's ``items`` lie in one of its repeated windows."""
    edge = np.zeros(items + 1, np.int64)
    if runs is not None:
        for start, count in ((r["start"], r["count"]) for r in runs):
            if start >> COPY_BITS == copy:
                start &= (1 << COPY_BITS) - 1
                edge[start] += 1
                edge[start + count + width - 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def in_chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows of ``batches`` by id and copy, with their texts as UTF-8, in chunks of about ``size`` bytes."""
    for batch in batches:
        batch = batch.sort_values(["_id", "_copy"], ignore_index=True)
        texts = [t.encode("utf-8", "surrogatepass") for t in batch["_text"]]
        chunk = np.cumsum([len(t) for t in texts]) // size
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(chunk)) + 1):
            if len(part):
                yield batch.iloc[part], texts[part[0]:part[-1] + 1]

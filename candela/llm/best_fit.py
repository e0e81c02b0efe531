"""Packing whole documents into as few training sequences as possible.

What has to be packed is, to the packer, only how many pieces there are of each
length: a table no longer than a sequence, however large the corpus. It is solved
once for all documents. First, dominance fixes small sets for good: a sequence that
holds a piece and the best partners it can have is at least as good as any other
sequence with that piece (Martello and Toth's reduction). What is left goes, longest
first, to the fullest sequence with room. Equal sequences are planned together, with
their number, so the plan stays small too.

The pieces are then numbered within their length, in parallel, and each looks up the
place that the plan has for its number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.packing import SEQUENCE_TOKENS, cut_pieces
from candela.llm.tables import stored

END_OF_DOCUMENT = 1
# Pieces of one length are numbered in groups of about this many.
_PIECES_PER_GROUP = 200_000
# Sequences planned alike: their contents, as (length, how many) pairs, and how many such sequences.
Plan = list[tuple[tuple[tuple[int, int], ...], int]]


class _Lengths:
    """A multiset of lengths that finds the nearest length below or above a bound."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({length: n for length, n in counts.items() if n})
        self.present = sum(1 << length for length in self.counts)

    def take(self, length: int, n: int = 1) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.present ^= 1 << length

    def put(self, length: int) -> None:
        self.counts[length] += 1
        self.present |= 1 << length

    def largest(self, bound: int) -> int:
        """The largest length up to ``bound``, or 0."""
        return max(0, (self.present & ((2 << bound) - 1)).bit_length() - 1) if bound > 0 else 0

    def smallest(self, n: int, above: int = 0) -> list[int]:
        """The ``n`` smallest pieces longer than ``above``, fewer if there are no more."""
        found, rest = [], self.present >> (above + 1) << (above + 1)
        while rest and len(found) < n:
            length = (rest & -rest).bit_length() - 1
            found += [length] * min(self.counts[length], n - len(found))
            rest &= rest - 1
        return found


def _fullest_pair(others: _Lengths, room: int) -> int:
    """The largest sum of two pieces that fits."""
    best = 0
    for length in list(others.counts):
        others.take(length)
        partner = others.largest(room - length)
        others.put(length)
        if partner:
            best = max(best, length + partner)
    return best


def _dominating_set(length: int, others: _Lengths, capacity: int) -> list[int] | None:
    """Pieces that, with one of ``length``, fill a sequence no worse than any others could; None if that is open."""
    room = capacity - length
    small = others.smallest(3)
    if not small or small[0] > room:
        return [length]
    partner = others.largest(room)
    if partner == room or sum(small[:2]) > room or len(small) == 1:
        return [length, partner]
    if len(small) == 3 and sum(small) <= room:
        return None
    if partner >= _fullest_pair(others, room):  # two more fit at most, and one piece outweighs them
        return [length, partner]
    others.take(partner)
    third = others.largest(room - partner)
    others.put(partner)
    above = others.smallest(2, third)
    if third and (len(above) < 2 or sum(above) > room):  # no two pieces that fit are both longer than the third
        return [length, partner, third]
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[Plan, dict[int, int]]:
    """Sequences that some best packing of ``counts`` has, and the pieces left without them."""
    left, plan, changed = _Lengths(counts), [], True
    while changed:
        changed = False
        for length in sorted(left.counts, reverse=True):
            while left.counts[length]:
                left.take(length)
                found = _dominating_set(length, left, capacity)
                left.put(length)
                if found is None:
                    break
                # Fewer pieces only leave fewer alternatives, so the set stays as good while it lasts.
                uses = Counter(found)
                times = min(left.counts[piece] // n for piece, n in uses.items())
                for piece, n in uses.items():
                    left.take(piece, n * times)
                plan.append((tuple(uses.items()), times))
                changed = True
    return plan, dict(left.counts)


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Place pieces, longest first, each in the fullest sequence that has room for it."""
    waiting, rooms = defaultdict(list), 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            fitting = rooms >> length << length
            if fitting:
                room = (fitting & -fitting).bit_length() - 1
                contents, times = waiting[room].pop()
                if not waiting[room]:
                    rooms ^= 1 << room
            else:
                room, contents, times = capacity, (), -(-n // (capacity // length))
            each = room // length  # a sequence stays the fullest until no more fit
            full, last = min(times, n // each), 0
            if full < times and n > full * each:
                last = n - full * each
            n -= full * each + last
            for more, alike in ((each, full), (last, int(last > 0)), (0, times - full - int(last > 0))):
                if alike:
                    waiting[room - more * length].append((contents + ((length, more),) if more else contents, alike))
                    rooms |= 1 << (room - more * length)
    return [planned for alike in waiting.values() for planned in alike]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Sequences for ``counts`` pieces of each length."""
    fixed, left = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(left, capacity)


def _places(plan: Plan) -> np.ndarray:
    """The plan by length: rows of length, first number, pieces a sequence, first sequence and offset, in order."""
    used, rows, sequence = Counter(), [], 0
    for contents, times in plan:
        offset = 0
        for length, each in contents:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, in the column ``number``; no length is sorted in one task."""
    groups = F.lit(max(1, total // _PIECES_PER_GROUP))
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), groups))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32"))
    return rows.withColumn("_within", within).join(begins, ["length", "_group"]).withColumn(
        "number", F.col("_before") + F.col("_within") - 1).select(*pieces.columns, "number")


def pack_best_fit(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every tokenised document of ``docs`` in as few sequences of ``capacity`` tokens as possible.

    A document stays whole unless it is longer than a sequence; then it is cut into
    pieces of a whole sequence, the last one shorter. One row per piece: doc_id, piece
    (from 0), start, length, ids_crc32, doc_tokens, sequence_id and offset; the pieces
    of a sequence follow one another without gaps. A null or empty text is a document
    that holds ``end_id`` alone. Rows that repeat an id, or have none, are documents of
    their own. Reruns give the same sequences. An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    counts = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, first, each, sequence, offset = places.value.T
        order = (length << 48) + first
        for batch in batches:
            size, number = batch["length"].to_numpy(np.int64), batch["number"].to_numpy(np.int64)
            at = np.searchsorted(order, (size << 48) + number, side="right") - 1
            nth = number - first[at]
            yield batch.drop(columns="number").assign(
                piece=(batch["start"] // capacity).astype(np.int32), sequence_id=sequence[at] + nth // each[at],
                offset=offset[at] + nth % each[at] * size)[columns]

    kinds = {f.name: f.dataType.simpleString() for f in pieces.schema} | {
        "piece": "int", "sequence_id": "bigint", "offset": "bigint"}
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return _numbered(pieces, sum(counts.values())).mapInPandas(place, ", ".join(f"{c} {kinds[c]}" for c in columns))

"""Packing tokenised documents into fixed-length training sequences.

Every document is cut into pieces of a whole sequence and one remainder. The
remainders are dealt evenly over shards and each shard fills its sequences by
minimum bin slack: it opens a sequence with the longest remaining piece, and a
subset-sum over the lengths still left finds the multiset that comes closest to
the free room. Sums are the bits of one integer, so adding a piece is a shift; the
bits kept per length are walked back to get the counts. Tokens themselves never
leave the task that read the text, only their count and checksum.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import stored
from candela.llm.tokens import WordTokenizer
from candela.session import ship_package

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# About this many sequences are filled per shard: enough pieces to choose from, few enough for one task.
SEQUENCES_PER_SHARD = 2048
_CHUNK = 200

_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Returns doc_id, start, length, ids_crc32 (of the ids as unsigned 32-bit
    numbers, little-endian on common machines) and doc_tokens. A null text counts as empty: one piece that
    holds ``end_id`` alone. Rows that repeat an id are documents of their own.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = _tokenizer(tokenizer), end_id.to_bytes(4, sys.byteorder)
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                part, rows = batch.iloc[at:at + _CHUNK], []
                for doc, ids in zip(part["doc_id"], tokens.encode(list(part["text"]))):
                    raw = ids + end
                    for start in range(0, len(raw), 4 * capacity):
                        piece = raw[start:start + 4 * capacity]
                        rows.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(raw) // 4))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype(
                    {"doc_id": "Int64"} if pd.api.types.is_numeric_dtype(batch["doc_id"]) else {})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Pack ``counts`` pieces of each length; returns (lengths in a sequence, how many such sequences)."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    filled = []
    while left:
        first = next(iter(left))
        room = capacity - first
        left[first] -= 1
        chosen = [first, *_closest(left, room)]
        left[first] += 1
        used = defaultdict(int)
        for length in chosen:
            used[length] += 1
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        filled.append((chosen, times))
    return filled


def _closest(left: dict[int, int], room: int) -> list[int]:
    """The lengths, within their counts, whose sum comes closest to ``room`` without exceeding it."""
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length, n in left.items():
        if length > room:
            continue
        n, copies = min(n, room // length), 1
        while n > 0:  # 1, 2, 4, ... copies at once reach every count up to n
            copies = min(copies, n)
            steps.append((length, copies, sums))
            sums |= (sums << (length * copies)) & mask
            n, copies = n - copies, copies * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            chosen += [length] * copies
    return chosen


def _pack_shard(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ignore_index=True)
    lengths = pieces["length"].to_numpy()
    waiting = {int(n): list(rows[::-1]) for n, rows in pieces.groupby("length").indices.items()}
    sequence, offset, number = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), 0
    for chosen, times in fill_sequences({n: len(rows) for n, rows in waiting.items()}, capacity):
        for _ in range(times):
            at = 0
            for length in chosen:
                row = waiting[length].pop()
                sequence[row], offset[row] = number, at
                at += lengths[row]
            number += 1
    return pieces.assign(sequence_id=(pieces["shard"].to_numpy() << 32) + sequence, offset=offset).drop(columns="shard")


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
         id_col: str = "doc_id", text_col: str = "text",
         sequences_per_shard: int = SEQUENCES_PER_SHARD) -> DataFrame:
    """Assign every token of ``docs`` to a place in a sequence of at most ``capacity`` tokens.

    One row per piece: the columns of :func:`cut_pieces`, then sequence_id and
    offset, the piece's place in its sequence; the pieces of a sequence follow one
    another without gaps. Reruns give the same sequences. An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0
    shards = max(1, round(total / (capacity * sequences_per_shard)))
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(
        lambda rows: _pack_shard(rows, capacity),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a tokenizer file; its folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

"""Removing passages of text that occur earlier in the corpus.

A passage is a window of consecutive words. Windows are packed into runs that
share a minimiser and counted in that minimiser's bucket (see ``windows``); what
comes back is, per document, the windows that were seen earlier. Their words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from candela.llm import windows as w
from candela.session import ship_package

PASSAGE_WORDS = 20
_CHUNK = 4 << 20


def dedup_passages(docs: DataFrame, words: int = PASSAGE_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Take out every word that lies in a window of ``words`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one;
    windows are judged on the texts as given. Words are what ASCII white space
    separates. One row per document: doc_id, n_words, n_removed and text, the kept
    words joined by one space. A null text has no words. Rows that repeat an id
    are separate documents in the order of their texts, and a null id comes last.
    """
    ship_package(docs.sparkSession)
    rows, size = w.numbered(docs, id_col, text_col)
    buckets = w.bucket_count(docs, size)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = w.Words()
        for part, texts in w.in_chunks(batches, _CHUNK):
            yield w.pack_windows(part["_id"].to_numpy(), part["_copy"].to_numpy(), texts, items, words, buckets, True)

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, copy, text, runs in zip(batch["_id"], batch["_copy"], batch["_text"], batch["runs"]):
                found = text.encode("utf-8", "surrogatepass").split()
                gone = w.covered(runs, copy, len(found), words) if runs is not None else np.zeros(len(found), bool)
                kept = [found[k] for k in np.flatnonzero(~gone)] if gone.any() else found
                out.append((doc, len(found), int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"])

    repeats = w.repeated_windows(rows.mapInPandas(pack, w.PACKED), w.Words, words, later_only=True)
    joined = rows.join(repeats, rows["_id"] == repeats["id"], "left").select("_id", "_copy", "_text", "runs")
    return w.real_ids(joined.mapInPandas(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string"))

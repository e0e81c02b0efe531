"""Token ids of whole texts, with every distinct word tokenised once per worker.

The word tokenizers used here drop white space and never build a token across it,
so a text's ids are its words' ids in order. Words repeat far more often than
they are new; a bounded cache in each Python worker therefore replaces most calls.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

# Trailing ASCII punctuation is always a token run of its own after a letter or digit.
_PUNCTUATED = re.compile(r"(.*[^\W_])([!-/:-@\[-`{-~]+)", re.DOTALL)
_SEPARATOR = "|"
# Python splits at these, the tokenizers do not.
_NO_SPACE = re.compile("[\x1c-\x1f]")


class WordTokenizer:
    """Ids of texts under the tokenizer file ``path``, by words; remembers at most ``max_words`` of them."""

    def __init__(self, path: str, max_words: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        self.separator = self._ids([_SEPARATOR])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Tokenise new words: many of them in one call, told apart by a separator none contains."""
        known = self.known
        plain = [w for w in words if _SEPARATOR not in w]
        alone = [w for w in words if _SEPARATOR in w]
        for at in range(0, len(plain), 200):
            part = plain[at:at + 200]
            ids = self._ids([f" {_SEPARATOR} ".join(part)])[0]
            cuts = [k for k, i in enumerate(ids) if [i] == self.separator]
            if len(cuts) == len(part) - 1:
                raw = array("I", ids).tobytes()
                known.update((w, raw[4 * a + 4:4 * b]) for w, a, b in zip(part, [-1, *cuts], [*cuts, len(ids)]))
            else:
                alone += part
        known.update((w, array("I", ids).tobytes()) for w, ids in zip(alone, self._ids(alone)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens, as unsigned 32-bit numbers in machine order."""
        if len(self.known) > self.max_words:
            self.known.clear()
        known, split = self.known, [t.split() for t in texts]
        new = set().union(*split).difference(known)
        parts = {w: p for w in new if (p := _parts(w)) != (w,)}
        self._learn(new.difference(parts).union(*parts.values()).difference(known))
        for w, ps in parts.items():
            known[w] = b"".join([known[p] for p in ps])
        return [array("I", self._ids([text])[0]).tobytes() if _NO_SPACE.search(text)
                else b"".join(map(known.__getitem__, words)) for text, words in zip(texts, split)]


def _parts(word: str) -> tuple[str, ...]:
    if word.isascii():
        word = word.lower()
    found = _PUNCTUATED.fullmatch(word)
    return found.groups() if found else (word,)

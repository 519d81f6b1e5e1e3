"""Token ids of whole texts from a BPE tokenizer with word ends, by way of a word cache.

White space separates words and never reaches a token, so a text's ids are the ids of its
words in order. Words of Latin letters, digits and ASCII marks are split here as the
tokenizer's own rules do and go straight to its BPE model; all others go through the whole
tokenizer. A cache keeps the ids of the words met so far and of the pieces they split into.
"""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

#: White space for the tokenizer's rules.
_WORD = regex.compile(r"[^\p{White_Space}]+")
_ODD_SPACES = "\x1c\x1d\x1e\x1f\x85"
_SIMPLE = re.compile(r"[!-~À-ÿ]+")
#: Marks that often end a word; the tokenizer's rules part them from its letters.
_MARKS = frozenset(".,;:!?")
#: Words kept at most, but for those of one text, before the cache starts anew.
CACHE_WORDS = 1_000_000


class TokenIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.pre_tokenizer.__getstate__())
        self.pieces = regex.compile(rules["pretokenizers"][0]["pattern"]["Regex"])
        self.model = self.tokenizer.model
        # The byte-level alphabet: printable bytes stand for themselves, others follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        low = word.lower()
        if not (word.isascii() and word.isprintable() or _SIMPLE.fullmatch(word)) or "<|" in word:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = b"".join([self.id_bytes[i] for i in ids])
        elif low.isalpha():
            found = self._piece(word) if low == word else self[low]
        elif low[-1] in _MARKS and low[:-1].isalpha():
            found = self[low[:-1]] + self[low[-1]]
        else:
            pieces = self.pieces.findall(low)
            found = self._piece(low) if pieces == [low] else b"".join([self[piece] for piece in pieces])
        self[word] = found
        return found

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the tokenizer's rules do not split any further."""
        letters = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece.encode()))
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(letters)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, four bytes each."""
        if len(self) >= CACHE_WORDS:
            self.clear()
        if text.isascii() and "<|" not in text:
            text = text.lower()  # as the tokenizer does; fewer different words
        words = _WORD.findall(text) if any(c in text for c in _ODD_SPACES) else text.split()
        return b"".join(map(self.__getitem__, words))

"""Exact tokenization that remembers what it has already encoded.

Byte-pair encoders cut a text into pre-tokens before they merge anything, and
with the split patterns used here no pre-token reaches over the start of a run
of white space.  A text can therefore be cut there, each piece encoded alone
and the results joined, without changing a single id.  Natural text repeats
its words, so each Python worker keeps the pieces it has met.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path
from string import punctuation
from typing import Any

import numpy as np
from tokenizers import Tokenizer

#: Pieces a worker remembers before it starts anew (about 250 bytes each).
MEMO_PIECES = 1_000_000

# White space as split patterns know it: Python's \s also counts the
# separators 1C to 1F, which tokenizers take for ordinary characters.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
# Byte-level tokenizers write each byte as a visible character: those that
# Latin-1 shows stand for themselves, the rest follow from U+0100.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + n for n, byte in enumerate(_HIDDEN_BYTES)}
_RARE_SPACE = re.compile(r"[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """The definition stored in ``file`` of ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, without truncation and padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_pieces(text: str) -> list[str]:
    """Cut ``text`` before every run of white space that follows other text.

    The pieces joined are the text again.
    """
    if any(gap in text for gap in ("  ", "\n\n", " \n", "\n ")) or _RARE_SPACE.search(text):
        return _PIECE.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceMemo(dict):
    """Maps a piece of text to what ``pack`` makes of its ids.

    Packed values must add up: the value of two pre-tokens is the sum of
    theirs.  Counts and byte strings do.  When the memo is full it starts anew
    from ``known``, the values it was given.
    """

    def __init__(self, definition: str, pack: Callable[[list[int]], Any],
                 known: dict[str, Any] | None = None, limit: int = MEMO_PIECES):
        super().__init__(known or {})
        self.tokenizer = load_tokenizer(definition)
        self.pack, self.known, self.limit = pack, known or {}, limit
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Words of Latin letters go straight to the merges, in the form that
        # the tokenizer's own steps give them: some mark the space before a
        # word, some lower-case it.
        self.model = self.tokenizer.model
        seen = [self._pre_tokens(word) for word in (" aBé", "aBé")]
        self.plain = all(len(s) == 1 and s[0][-4:] in ("aBÃ©", "abÃ©") for s in seen)
        self.spaced, self.bare = (s[0][:-4] for s in seen)
        self.lower = seen[0][0].endswith("abÃ©")

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, piece: str) -> Any:
        stem = piece.rstrip(punctuation)
        word = stem[1:] if stem[:1] == " " else stem
        if any(token in piece for token in self.added) or not word or not word[-1].isalnum() or word[-1] >= "ɐ":
            value = self._encode(piece)
        elif len(stem) < len(piece):
            value = self[stem] + self[piece[len(stem):]]
        elif word[0] == "\n" and word is stem and word[1:2].isalnum():
            value = self["\n"] + self[word[1:]]
        elif not self.plain or not word.isalpha() or not word.isascii() and (max(word) >= "ɐ" or "İ" in word):
            value = self._encode(piece)
        elif self.lower and not word.islower():
            value = self[stem.lower()]
        else:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            mark = self.bare if word is stem else self.spaced
            value = self.pack([t.id for t in self.model.tokenize(mark + letters)])
        if len(self) >= self.limit:
            self.clear()
            self.update(self.known)
        self[piece] = value
        return value

    def _encode(self, piece: str) -> Any:
        return self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def values_of(self, text: str) -> Iterable[Any]:
        return map(self.__getitem__, cut_pieces(text))


def id_type(definition: str) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id."""
    size = load_tokenizer(definition).get_vocab_size(with_added_tokens=True)
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


@lru_cache(maxsize=2)
def id_memo(definition: str) -> PieceMemo:
    """This worker's memo of pieces and their ids, packed as ``id_type``."""
    code = "H" if id_type(definition).itemsize == 2 else "I"
    return PieceMemo(definition, lambda ids: struct.pack(f"<{len(ids)}{code}", *ids))

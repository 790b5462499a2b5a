"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary file.

Natural text repeats its words, so a word's ids are looked up rather than
recomputed.  That is exact for vocabularies whose split drops white space:
such a tokenizer never joins characters across a blank, so the ids of a text
are the ids of its blank-separated parts in order.  Tokenizers that keep white
space are detected and encode every text as a whole.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Words remembered per Python worker: when the newer half fills up, the older half is forgotten.
REMEMBERED_WORDS = 800_000
_LATIN = [chr(c) for c in range(0x180)]


def _of(kind: str) -> str:
    return "".join(map(re.escape, (c for c in _LATIN if unicodedata.category(c)[0] == kind)))


# The split of the vocabulary for Latin script: English endings, letters, single digits, the rest.
_BLANKS = r"\x09-\x0D\x20\x85\xA0"
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_of('L')}]+|[{_of('N')}]|[^{_BLANKS}{_of('L')}{_of('N')}]+")
# Byte-level vocabularies write each byte as one visible character: itself if printable, else the next free one.
_SHOWN = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
_HIDDEN = [b for b in range(256) if b not in set(_SHOWN)]
_BYTES = {b: b for b in _SHOWN} | {b: 256 + i for i, b in enumerate(_HIDDEN)}
_PROBES = ("it's 42 Déjà-vu, x_1!?", "don't\x1c stop... A1b2", "straße ½ ÇA'RE 7¢ 'sure' Ǆ")


class WordEncoder(dict):
    """Maps a part of a text without blanks to its ids as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # What every special token starts with; words that hold it are left to the tokenizer.
        self.special = os.path.commonprefix([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        words = [w for p in _PROBES for w in p.split(" ")]
        self.by_word = all(self._whole(p) == b"".join(map(self._whole, p.split(" "))) for p in _PROBES)
        self.latin_parts = self.by_word and all(self._latin(w) == self._whole(w) for w in words)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            shown = piece if piece.isascii() and piece.isalnum() else piece.encode().decode("latin-1").translate(_BYTES)
            ids = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids

    def _latin(self, word: str) -> bytes:
        """Ids of a word of Latin letters, split by the pattern above instead of by the tokenizer."""
        parts = _PARTS.findall(word.lower())
        return self._piece(parts[0]) if len(parts) == 1 else b"".join([self._piece(p) for p in parts])

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            plain = self.latin_parts and self.special not in word and (word.isascii() or max(word) < "\u0180")
            ids = self._latin(word) if plain else self._whole(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return self._whole(text)
        if len(self) > REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        if len(self.pieces) > REMEMBERED_WORDS // 2:
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def forget(self) -> None:
        """Free the remembered words: a worker outlives its task and then serves steps that need the memory."""
        self.clear()
        self.older = {}
        self.pieces = {}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    return WordEncoder(path)


def id_lists(parts: list[bytes]) -> pa.Array:
    """An Arrow ``list<int32>`` column of encoded id strings, without copying ids one by one."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int64)
    data = b"".join(parts)
    values = pa.Array.from_buffers(pa.int32(), len(data) // 4, [None, pa.py_buffer(data)])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)


def list_bytes(column: pa.Array) -> list[memoryview]:
    """The ids of each row of a ``list<int32>`` column as raw little-endian bytes."""
    ends = column.offsets.to_numpy(zero_copy_only=False)
    values = np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), dtype="<i4").view(np.uint8)
    return [memoryview(values[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])]

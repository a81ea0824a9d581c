"""Word splitting shared by the operators that run on Arrow batches.

All functions work on UTF-8 bytes: only the letters A-Z are ever lower-cased, and every
byte of a character beyond ASCII belongs to a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash

_SPACED = re.compile(rb"[^\x20\x09-\x0D]+")
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_WORDS = bytes.maketrans(
    _SEPARATORS + bytes(range(ord("A"), ord("Z") + 1)),
    b" " * len(_SEPARATORS) + bytes(range(ord("a"), ord("z") + 1)),
)


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_TO_WORDS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of anything but ASCII white space."""
    return text.lower().split() if text else []


def stretches_of_words(text: bytes, first: Iterable[int], words: Iterable[int]) -> list[str]:
    """Parts of a text as they stand: ``words`` words each, from word number ``first`` on."""
    spans = [match.span() for match in _SPACED.finditer(text)]
    return [text[spans[i][0]:spans[i + n - 1][1]].decode() for i, n in zip(first, words)]


class WordHashes(dict):
    """Word to 64-bit hash, remembered for the words seen most recently."""

    LIMIT = 1 << 19

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def array(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

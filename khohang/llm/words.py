"""Vectorised words and word shingles of whole texts.

A word is a run of characters other than the space and U+0009 to U+000D, after
lower-casing A-Z only. Words are handled as 64-bit hashes computed with numpy
over the UTF-8 bytes of a whole batch, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd number modulo 2**64, extended when a longer word needs them."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(n + _WINDOW // 4, self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


class Words(NamedTuple):
    """All words of some texts in order."""

    hashes: np.ndarray
    #: The last three bytes of each word as a number below 2**24.
    endings: np.ndarray
    #: Where each text's words begin, with one entry more than there are texts.
    begin: np.ndarray


def _window_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start positions, hashes and endings of the words of bytes that end in white space."""
    space = _is_space(data)
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _UP.upto(len(data)), out=running[1:])
    endings = data[ends - 1].astype(np.int32)
    for k in (2, 3):
        endings |= np.where(ends - k >= starts, data[ends - k].astype(np.int32), 0) << (8 * (k - 1))
    return starts, mix((running[ends] - running[starts]) * _DOWN.upto(len(data))[starts]), endings


def words_of(texts: Iterable[bytes | None], fold: bool = True) -> Words:
    """Find all words of UTF-8 texts, with A-Z lower-cased unless ``fold`` is off.

    Null and blank texts have no words. Windows are cut at white space, so the
    temporary arrays stay small however long a text is.
    """
    parts = [(t or b"").lower() if fold else t or b"" for t in texts]
    text_starts = np.cumsum([0] + [len(p) + 1 for p in parts])
    joined = b"\n".join(parts) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    starts, hashes, endings, begin = [], [], [], 0
    while parts and begin < len(data):
        end, step = min(begin + _WINDOW, len(data)), _WINDOW
        while end < len(data) and not _is_space(data[end - 1 : end])[0]:
            gap = np.flatnonzero(_is_space(data[end : end + step]))
            end = end + int(gap[0]) + 1 if len(gap) else min(end + step, len(data))
        at, found, tails = _window_words(data[begin:end])
        starts.append(at + begin)
        hashes.append(found)
        endings.append(tails)
        begin = end
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(len(parts) + 1, np.int64))
    return Words(np.concatenate(hashes), np.concatenate(endings), np.searchsorted(np.concatenate(starts), text_starts))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word windows of one text's word hashes, in order."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = mix(total) + words[k : len(words) - n + 1 + k]
    return mix(total + np.uint64(n))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles; a shorter text is one shingle, no words are none."""
    if 0 < len(words) < n:
        return ngram_hashes(words, len(words))
    return np.unique(ngram_hashes(words, n))

"""A byte model by prediction by partial matching (PPM), in sorted arrays.

The trie of contexts of up to four bytes is kept as one sorted array of nodes for
each length. A byte that a context has not seen costs an escape, and is then sought
in the context one byte shorter, where the bytes that the longer one had seen are
excluded (it would have coded them). The chance of an escape is that of a new byte
by method C: distinct bytes seen over those plus all occurrences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ORDER = 4
# Never part of UTF-8, so it can stand before each text and end it.
EDGE = 0xFF
_SLOTS = 21  # logarithm of the size of the table of ready answers


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, each with the ORDER bytes before it,
    as numbers; and where each text starts in that."""
    edge = bytes([EDGE]) * ORDER
    data = np.frombuffer(edge + edge.join(texts) + edge, dtype=np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    keys = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for i in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | data[i : len(data) - ORDER + i]
    # Between two texts, ORDER - 1 more edge bytes fill up the next one's context.
    inner = np.repeat(np.arange(len(texts)) * (ORDER - 1), sizes) + np.arange(sizes.sum())
    return keys[inner], np.cumsum(sizes) - sizes


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.nonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[0] if len(keys) else []
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class _Level(NamedTuple):
    """All contexts of one length, with what they have seen."""

    symbols: np.ndarray  # context and byte
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    left_out: np.ndarray  # occurrences, one level down, of the bytes seen here


def _find(where: np.ndarray, what: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(where, what), len(where) - 1)
    return at, where[at] == what


class ByteModel:
    """Trained on counts of ORDER bytes with the one after them.

    With ``pairs``, counts of one byte with the one after it in all training text,
    ``keys`` may be a part of the sequences: all those with the same two bytes
    before the last one. Such sequences are then predicted as by the whole model.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None
    ):
        self.levels: list[_Level] = []
        below = None
        for length in range(ORDER + 1):
            of, n = pairs if pairs and length < 2 else (keys, counts)
            if not len(of):
                break
            mask = np.uint64((1 << 8 * (length + 1)) - 1)
            symbols, seen = counted(of & mask, n)
            contexts, first = np.unique(symbols >> np.uint64(8), return_index=True)
            left_out = np.zeros(len(contexts), dtype=np.int64)
            if below is not None:
                at, _ = _find(below.symbols, symbols & np.uint64((1 << 8 * length) - 1))
                left_out = np.add.reduceat(below.counts[at], first)
            distinct = np.diff([*first, len(symbols)])
            below = _Level(symbols, seen, contexts, np.add.reduceat(seen, first), distinct, left_out)
            self.levels.append(below)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each key's last byte after the others."""
        distinct, back = np.unique(keys, return_inverse=True)
        return self._worked_out(distinct)[back]

    def _worked_out(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys))
        left = np.arange(len(keys))  # not found in any context so far
        gone = np.zeros((2, len(keys)))  # occurrences and distinct bytes excluded
        for length in reversed(range(len(self.levels))):
            level = self.levels[length]
            symbol = keys[left] & np.uint64((1 << 8 * (length + 1)) - 1)
            context, known = _find(level.contexts, symbol >> np.uint64(8))
            at, found = _find(level.symbols, symbol)
            distinct = level.distinct[context] - gone[1, left]
            whole = level.totals[context] - gone[0, left] + distinct
            escape = np.where(known & (distinct > 0), distinct / np.maximum(whole, 1), 1.0)
            share = np.where(found, level.counts[at] / np.maximum(whole, 1), escape)
            out[left] += np.log10(share)
            gone[:, left] = np.where(known, [level.left_out[context], level.distinct[context]], 0)
            left = left[~found]
        out[left] -= np.log10(256 - gone[1, left])
        return out


class Answers:
    """Log10 probabilities of some sequences, the most frequent first."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self._keys, self._values = keys[order], values[order]
        self._ready = np.zeros(1 << _SLOTS, dtype=np.uint64)
        self._answers = np.full(1 << _SLOTS, np.nan)
        slots = self._slots(keys[::-1])  # of two in one slot the frequent one stays
        self._ready[slots] = keys[::-1]
        self._answers[slots] = values[::-1]

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN for those that aren't here."""
        slots = self._slots(keys)
        out = self._answers[slots]
        rest = np.nonzero(self._ready[slots] != keys)[0]
        if len(rest):
            out[rest] = np.nan
        if len(rest) and len(self._keys):
            at, found = _find(self._keys, keys[rest])
            out[rest[found]] = self._values[at[found]]
        return out

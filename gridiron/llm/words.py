"""Hashes of the words of many texts at once, for operators on word sequences."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20240229)
#: An odd value for each byte; white space has none.
BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
BYTES[WHITE] = 0
#: Two odd bases, congruent to 5 modulo 8 so that their powers repeat only after 2**62 steps.
BASES = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)]
INVERSES = [np.uint64(pow(int(b), -1, 2**64)) for b in BASES]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Hashes of all words of UTF-8 texts, in order, and where they lie.

    Words are separated by ASCII white space. Returns a hash and a place for
    each word, the number of words up to the end of each text, and the bytes
    that the places refer to: the texts, each with a space after it.
    """
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate(([True], white[:-1])))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(texts), np.int64), joined
    first = starts[0]
    spans = np.diff(np.append(starts, len(data)))
    within = np.arange(first, len(data)) - np.repeat(starts, spans)
    powers = _powers(BASES[0], int(spans.max()))
    hashes = mix(np.add.reduceat(BYTES[data[first:]] * powers[within], starts - first))
    return hashes, starts, np.searchsorted(starts, ends), joined


def hash_runs(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A hash for each run of `length` words; the two choices of `which` are independent."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(BASES[which], len(words)), dtype=np.uint64)))
    return mix((sums[length:] - sums[:n]) * _powers(INVERSES[which], n))

"""Word shingles of whole texts as sets of 64-bit hashes, and sketches of such sets."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20170701)
#: A value for each byte, A-Z as a-z, and for white space none.
BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
BYTES[WHITE] = 0
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors by place in a shingle.
PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROUNDS = _random.integers(1, 2**63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _sequence(words: np.ndarray) -> np.ndarray:
    """One hash for a whole word sequence shorter than a shingle."""
    return mix((words * PLACES[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `words` words.

    Words are separated by ASCII white space and compared without regard to the
    case of A-Z. A text with fewer words gives its whole sequence as one; one
    without words gives an empty set.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate(([True], white[:-1])))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    spans = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.multiply.accumulate(np.full(int(spans.max()), FACTOR))
    hashes = mix(np.add.reduceat(BYTES[data[starts[0] :]] * powers[within], starts - starts[0]))
    runs = len(hashes) - words + 1
    if runs > 0:
        shingles = hashes[:runs] * PLACES[0]
        for k in range(1, words):
            shingles += hashes[k : k + runs] * PLACES[k]
        shingles = mix(shingles)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    last = np.searchsorted(starts, ends).tolist()
    sets, first = [], 0
    for end in last:
        if end - first >= words:
            sets.append(np.unique(shingles[first : end - words + 1]))
        else:
            sets.append(_sequence(hashes[first:end]) if end > first else np.zeros(0, np.uint64))
        first = end
    return sets


def sketch(sets: list[np.ndarray], bins: int = 128) -> np.ndarray:
    """A row of `bins` values for each set; two rows agree in a share of places close to the sets' similarity.

    In each round every element falls into one bin by its hash and stays there
    if it is the least. A value from an earlier round counts as less than any
    later one, so a set is done once its bins are full; for most texts that
    takes one or two rounds instead of one for every bin. From round `bins` on,
    all elements go to the next bin in turn, which fills those still empty.
    Rows of empty sets keep the largest value. At most 128 bins.
    """
    empty = np.uint64(2**64 - 1)
    out = np.full(len(sets) * bins, empty)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for r in range(2 * bins):
        if not len(values):
            break
        h = mix(values ^ ROUNDS[r])
        bin_ = (h >> np.uint64(32)) % np.uint64(bins) if r < bins else r - bins
        np.minimum.at(out, owner * bins + np.asarray(bin_).astype(np.int64), (np.uint64(r) << np.uint64(56)) | (mix(h) >> np.uint64(8)))
        open_ = (out.reshape(-1, bins) == empty).any(axis=1)[owner]
        values, owner = values[open_], owner[open_]
    return out.reshape(-1, bins)

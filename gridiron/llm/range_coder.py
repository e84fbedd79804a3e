"""Lossless compression of token ids by mixed predictions and range coding.

A block is cut into lanes of equal length that are coded side by side, one
numpy operation for all lanes at a time. Three predictions share the interval
of each next id: what last followed the two ids before it, what last followed
the id before it, and how often each id has come so far. All lanes learn into
one model, so a context seen in one helps in all. The first two predictions get
the share that they earned so far at the same degrees of trust. Every block
starts from nothing but the list of its ids, and has a checksum.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa

#: Bits that divide an interval between the predictions, and an order-0 share between ids.
MIX = 10
ORDER0 = 20
#: Bits of the table of what followed two ids.
PAIRS = 18
#: An entry of a prediction's table is an id and, above it, the trust in it from 0 to 3.
ID, TRUST = np.uint32((1 << ORDER0) - 1), np.uint32(ORDER0)
ONE_TRUST, MOST_TRUST, FRESH = np.uint32(1 << ORDER0), np.uint32(3 << ORDER0), np.uint32(1 << 31)
WORD = np.uint64(32)
LOW32 = np.uint64(0xFFFFFFFF)


def _at(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """table[places] for places that are known to be in the table, which numpy needn't check first."""
    return table.take(places, mode="clip")


class _Model:
    """What all lanes have learnt so far; ids are places in the block's sorted list of ids."""

    def __init__(self, lanes: int, kinds: int):
        self.kinds = kinds
        self.counts = np.ones(kinds, np.int64)
        #: Entries by the id before and by the two before.
        self.after_one = np.zeros(kinds, np.uint32)
        self.after_two = np.zeros(1 << PAIRS, np.uint32)
        #: For each pair of trusts, how often order 2, order 1 alone or neither was right.
        self.right = np.ones((16, 3))
        self.outcomes: list[np.ndarray] = []
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)

    def weigh(self, ids: np.ndarray) -> None:
        """Count ids in order 0 and share the interval anew, at least 1 for each prediction and id."""
        self.counts += np.bincount(ids.ravel(), minlength=self.kinds)
        share = 1 + self.counts * ((1 << ORDER0) - self.kinds) // self.counts.sum()
        share[np.argmax(share)] += (1 << ORDER0) - share.sum()
        self.share = share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        if self.outcomes:
            self.right += np.bincount(np.concatenate(self.outcomes), minlength=48).reshape(16, 3)
            self.outcomes.clear()
        earned = self.right / self.right.sum(axis=1, keepdims=True)
        two, one = (1 + earned[:, :2] * ((1 << MIX) - 3)).astype(np.uint64).T
        self.shares = two << np.uint64(ORDER0), two + one << np.uint64(ORDER0), (1 << MIX) - two - one

    def predict(self, n: int) -> None:
        """Look up both guesses for the first n lanes and what each prediction has of the interval."""
        last = self.last[:n]
        pair = (last * 40503 + self.before[:n]) & ((1 << PAIRS) - 1)
        one, two = _at(self.after_one, last), _at(self.after_two, pair)
        self.known = (self.after_one, last.copy(), one), (self.after_two, pair, two)
        self.one, self.two = one & ID, two & ID
        self.level = (two >> TRUST) * np.uint32(4) + (one >> TRUST)
        self.to_two, self.to_both, self.rest = (_at(share, self.level) for share in self.shares)

    def part(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' parts of the interval."""
        small = ids.astype(np.uint32)
        one, two = self.hits = np.flatnonzero(small == self.one), np.flatnonzero(small == self.two)
        start = self.to_both + self.rest * _at(self.start, ids)
        width = self.rest * _at(self.share, ids)
        start[one] = self.to_two[one]
        width[one] = self.to_both[one] - self.to_two[one]
        start[two] = 0
        width[two] = self.to_two[two]
        return start, width

    def learn(self, n: int, ids: np.ndarray) -> None:
        outcome = self.level * np.uint32(3) + np.uint32(2)
        fresh = ids.astype(np.uint32) | FRESH
        for k, ((table, slots, entry), hit) in enumerate(zip(self.known, self.hits)):
            outcome[hit] = _at(self.level, hit) * np.uint32(3) + np.uint32(1 - k)
            # Without trust the subtraction wraps around to more than any fresh id.
            changed = np.minimum(entry - ONE_TRUST, fresh) & ~FRESH
            right = _at(entry, hit)
            changed[hit] = np.minimum(right + ONE_TRUST, right | MOST_TRUST)
            table[slots] = changed
        self.outcomes.append(outcome)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


class _Intervals:
    """Each lane's interval of the range coder."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 2**64 - 1, np.uint64)

    def unit(self, n: int) -> np.ndarray:
        return self.range[:n] >> np.uint64(MIX + ORDER0)

    def narrow(self, unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take a part of each interval; return the lanes that shift out 32 bits, and those bits."""
        n = len(unit)
        self.low[:n] += unit * start
        self.range[:n] = unit * width
        full = np.flatnonzero(self.range[:n] <= LOW32)
        low, size = _at(self.low, full), _at(self.range, full)
        split = (low >> WORD) != ((low + size - np.uint64(1)) >> WORD)
        size = np.where(split, (~low + np.uint64(1)) & LOW32, size)
        self.low[full] = low << WORD
        self.range[full] = size << WORD
        return full, low >> WORD


def _shape(count: int) -> tuple[int, int, int]:
    """Lanes, their length, and the length of the last one."""
    length = math.isqrt(count) // 2 + 1
    lanes = -(-count // length)
    return lanes, length, count - (lanes - 1) * length


def _weighings(length: int) -> set[int]:
    """Steps before which the model shares the interval anew, always a quarter further on."""
    steps, step = set(), 0
    while step < length:
        steps.add(step)
        step += 1 + step // 4
    return steps


def compress(ids: np.ndarray) -> bytes:
    """One block of any number of ids below 2**32."""
    count = len(ids)
    if not count:
        return b""
    coded = pa.array(ids).dictionary_encode()
    order = np.argsort(coded.dictionary)
    found = coded.dictionary.to_numpy()[order]
    ranks = np.argsort(order)[coded.indices]
    if len(found) > 1 << ORDER0 - 1:
        raise ValueError("too many different ids for one block")
    lanes, length, last = _shape(count)
    by_step = np.zeros(lanes * length, np.int64)
    by_step[:count] = ranks
    by_step = np.ascontiguousarray(by_step.reshape(lanes, length).T)

    model, intervals = _Model(lanes, len(found)), _Intervals(lanes)
    words = np.zeros((lanes, length + 2), np.uint32)
    used = np.zeros(lanes, np.int64)
    weighings, counted = _weighings(length), 0
    for i in range(length):
        if i in weighings:
            model.weigh(by_step[counted:i, : lanes - 1])
            counted = i
        n = lanes if i < last else lanes - 1
        model.predict(n)
        actual = by_step[i, :n]
        full, top = intervals.narrow(intervals.unit(n), *model.part(actual))
        words[full, used[full]] = top
        used[full] += 1
        model.learn(n, actual)
    lane = np.arange(lanes)
    words[lane, used] = intervals.low >> WORD
    words[lane, used + 1] = intervals.low & LOW32
    used += 2
    table = zlib.compress(np.diff(found, prepend=0).astype("<u4").tobytes(), 1)
    body = b"".join((
        np.array([count, len(found), len(table)], "<u4").tobytes(),
        table,
        used.astype("<u4").tobytes(),
        words[np.arange(length + 2) < used[:, None]].astype("<u4").tobytes(),
    ))
    return zlib.crc32(body).to_bytes(4, "little") + body


def decompress(block: bytes) -> np.ndarray:
    """The ids of one block as unsigned 32-bit integers. A damaged block is an error."""
    if not block:
        return np.zeros(0, np.uint32)
    if zlib.crc32(block[4:]).to_bytes(4, "little") != block[:4]:
        raise ValueError("a block of token ids does not match its checksum")
    count, kinds, size = (int(x) for x in np.frombuffer(block, "<u4", 3, 4))
    found = np.cumsum(np.frombuffer(zlib.decompress(block[16 : 16 + size]), "<u4"), dtype=np.int64)
    lanes, length, last = _shape(count)
    used = np.frombuffer(block, "<u4", lanes, 16 + size).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u4", offset=16 + size + 4 * lanes), [0, 0]).astype(np.uint64)

    model, intervals = _Model(lanes, kinds), _Intervals(lanes)
    at = np.cumsum(used) - used
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    out = np.zeros((length, lanes), np.int64)
    weighings, counted = _weighings(length), 0
    for i in range(length):
        if i in weighings:
            model.weigh(out[counted:i, : lanes - 1])
            counted = i
            id_at = np.repeat(np.arange(kinds, dtype=np.min_scalar_type(kinds)), model.share.astype(np.int64))
        n = lanes if i < last else lanes - 1
        model.predict(n)
        unit = intervals.unit(n)
        place = (code[:n] - intervals.low[:n]) // unit
        beyond = np.maximum(place, model.to_both) - model.to_both
        actual = _at(id_at, beyond.astype(np.uint32) // model.rest.astype(np.uint32)).astype(np.int64)
        one, two = np.flatnonzero(place < model.to_both), np.flatnonzero(place < model.to_two)
        actual[one] = model.one[one]
        actual[two] = model.two[two]
        full, _ = intervals.narrow(unit, *model.part(actual))
        code[full] = (code[full] << WORD) | words[at[full]]
        at[full] += 1
        out[i, :n] = actual
        model.learn(n, actual)
    return found[out.T.reshape(-1)[:count]].astype(np.uint32)

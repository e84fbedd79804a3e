"""Fast token ids of whole texts, with the ids remembered by word.

Byte-level BPE never merges across a space before a word, so the ids of a text
are those of its words, one after the other. Most words of a corpus are
repeats; a worker looks them up and gives only new ones to the tokenizer. Texts
are cut into words many at a time, so that a word is looked up once for all of them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Letters that the normalisers and byte maps treat one by one.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Parts of a word that never merge: letters before plain punctuation or white space, or all.
PARTS = re.compile(rf" ?[{LETTERS}]++(?=[ \n.,;:!?]|\Z)| ?\S++|\s+(?!\S)|\s+")
PLAIN = re.compile(rf" ?[{LETTERS}]+")
#: White space that spans can't be cut at single spaces around.
UNEVEN = ("  ", "\x1c", "\x1d", "\x1e", "\x1f")
#: Bytes of text that are cut into words at once; a longer text is cut on its own.
TOGETHER = 2_000_000
#: Longer words are seldom repeated, so they are not remembered.
LONGEST = 200

#: Kinds of bytes in UTF-8 text: letters, and digits and signs of ASCII. White space and all others are 0.
LETTER, SIGN = 1, 2
KINDS = np.array([(LETTER if chr(b).isalpha() else SIGN) if 0x20 < b < 0x7F else 0 for b in range(0x100)], np.uint8)
#: The first byte of À to ÿ; among these are two signs, × and ÷.
ACCENTED, TIMES, DIVIDED = 0xC3, 0x97, 0xB7
#: The last byte but one of every white space beyond ASCII.
IN_WIDE_SPACE = np.isin(np.arange(0x100), [0xC2, 0x80, 0x81, 0x9A])


def _part_starts(text: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, whether a part that never merges with what is before it starts there.

    These are digits and signs after a letter, spaces and line breaks after
    anything but white space, and what follows such a line break.
    """
    kinds = KINDS[text]
    accented = np.flatnonzero(text[:-1] == ACCENTED)
    accented = accented[(text[accented + 1] != TIMES) & (text[accented + 1] != DIVIDED)]
    kinds[accented] = kinds[accented + 1] = LETTER

    starts = np.zeros(len(text), bool)
    starts[1:] = (kinds[1:] == SIGN) & (kinds[:-1] == LETTER)
    spaces = np.flatnonzero((text[1:] == ord(" ")) | (text[1:] == ord("\n"))) + 1
    spaces = spaces[(kinds[spaces - 1] > 0) | (text[spaces - 1] >= 0x80) & ~IN_WIDE_SPACE[text[spaces - 2]]]
    starts[spaces] = True
    after = spaces[text[spaces] == ord("\n")] + 1
    after = after[after < len(text)]
    starts[after[kinds[after] > 0]] = True
    return starts


def ids_to_bytes(ids) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers.

    `path` names a tokenizer file of byte-level BPE whose words are runs of
    letters with at most one space before them. The memory is bounded to `most`
    words: once half of it is full, what wasn't used since the last time is forgotten.
    """

    def __init__(self, path: str, most: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most
        self.older: dict[str, bytes] = {}
        #: Texts that hold one of these are not cut.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = [" "] + [c for c in map(chr, range(0x100)) if re.match(f"[{LETTERS}]", c)]
        self.bytes_as_text = {ord(c): self._as_bytes(c) for c in letters}

    def _as_bytes(self, letter: str) -> str:
        t = self.tokenizer
        if t.normalizer:
            letter = t.normalizer.normalize_str(letter)
        return "".join(part for part, _ in t.pre_tokenizer.pre_tokenize_str(letter))

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST:
            return self._learn(word)
        found = self.older.pop(word, None)
        if found is None:
            found = self._learn(word)
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def _learn(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return ids_to_bytes([t.id for t in self.model.tokenize(word.translate(self.bytes_as_text))])
        return ids_to_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each of many whole texts, in their order; none for null."""
        texts = texts.cast(pa.large_string()).fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // TOGETHER
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for first, end in zip(bounds, bounds[1:]):
            yield from self._encode_together(texts[first:end])
            # What the pool keeps for later would add to the memory of all workers of a machine.
            pa.default_memory_pool().release_unused()

    def _encode_together(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        _, places, data = texts.buffers()
        places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if places[0] == places[-1]:
            yield from [b""] * len(texts)
            return
        data = data.slice(places[0], places[-1] - places[0])
        places = places - places[0]
        text = np.frombuffer(data, np.uint8)
        starts = np.append(_part_starts(text), True)
        for added in self.added:
            for k in np.flatnonzero(pc.match_substring(texts, added).to_numpy(False)).tolist():
                starts[places[k] : places[k + 1]] = False
        starts[places] = True
        starts = np.flatnonzero(starts)

        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        known = pa.array(list(map(self.__getitem__, words.dictionary.to_numpy(False).tolist())), pa.large_binary())
        _, ends, ids = known.take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, places)].tolist()
        ids = memoryview(ids)
        for first, end in zip(ends, ends[1:]):
            yield bytes(ids[first:end])


class SpanEncoder(TextEncoder):
    """First character and end of every token of whole texts, remembered by word in the same way."""

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)

    def _side_by_side(self, words: list[str]) -> np.ndarray:
        found = [self[word] for word in words]
        places = np.cumsum([0, *map(len, words)])[:-1]
        tokens = np.fromiter(map(len, found), np.int64, len(found)) // 16
        return np.frombuffer(b"".join(found), np.int64).reshape(-1, 2) + np.repeat(places, tokens)[:, None]

    def _learn(self, word: str) -> bytes:
        parts = PARTS.findall(word)
        return (self._side_by_side(parts) if len(parts) > 1 else self._encode(word)).tobytes()

    def spans(self, text: str | None) -> np.ndarray:
        """A row for each token of a whole text; none for null."""
        if not text:
            return np.zeros((0, 2), np.int64)
        if any(s in text for s in (*UNEVEN, *self.added)):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._side_by_side([first, *(" " + word for word in rest)])


_encoders: dict[tuple[type, str], TextEncoder] = {}


def encoder[E: TextEncoder](path: str, kind: type[E] = TextEncoder) -> E:
    """This worker's encoder of a kind for a tokenizer file, with all it has learnt so far."""
    if (kind, path) not in _encoders:
        _encoders[kind, path] = kind(path)
    return _encoders[kind, path]

"""Phrases whose words occur together more often than chance, mined level by level.

1. Words are counted. The frequent ones of each language become the letters of a
   trie, and texts become arrays of letters in which everything else is a gap.
2. A phrase can only be frequent if both runs that lack one of its end words are.
   So for each length, tasks walk the trie of shorter phrases from all places of
   a text at once and count the pairs of neighbouring places whose runs are both
   in it. Sums over all tasks tell the frequent phrases, which join the trie.
3. Each phrase is scored by how much more often it occurs than its parts suggest,
   at its weakest cut. Phrases that only occur inside a longer one are dropped.

The trie is sent to every task. It has a node for each frequent word and phrase,
so there are at most as many at each length as the corpus has words, divided by
the least count. Raise that count with the size of the corpus.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored

#: Signs that end a piece of text; no phrase reaches across them.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands for such a sign in UTF-8 text, where it never occurs, and has no letter.
GAP = b"\xff"
CLEANED = bytes.maketrans(ENDS + string.ascii_uppercase.encode(), GAP * len(ENDS) + string.ascii_lowercase.encode())
#: Words that are encoded as one array.
LETTERS_AT_ONCE = 500_000
#: An odd number whose products spread edges over a hash table.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Parts that each language's phrases are ranked in before its best are.
RANKING_PARTS = 64


class Trie:
    """A trie over letters from 1 on: for each depth a hash table of the edges that lead from it.

    An edge is a node and the letter after it. The nodes of single letters are the
    letters themselves, and a deeper node is the place of its edge, from 1 on. So
    building takes time in proportion to the edges, however they are spread.
    """

    def __init__(self):
        self.tables: list[np.ndarray] = []

    @staticmethod
    def _edges(table: np.ndarray, nodes: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges as numbers, and the place in the table where the search for each begins."""
        edges = nodes.astype(np.uint64) << np.uint64(32) | letters.astype(np.uint64)
        return edges, (edges * MIXER >> np.uint64(65 - len(table).bit_length())).astype(np.int64)

    def add(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Give the deepest nodes children, each by another edge; return the new nodes."""
        table = np.zeros(1 << (2 * len(parents)).bit_length(), np.uint64)
        edges, places = self._edges(table, parents, letters)
        left = np.arange(len(edges))
        while len(left):
            free = left[table[places[left]] == 0]
            table[places[free]] = edges[free]  # one of those that meet here stays
            left = left[table[places[left]] != edges[left]]
            places[left] = (places[left] + 1) % len(table)
        self.tables.append(table)
        return places + 1

    def _children(self, depth: int, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The child of each node by its letter; 0 where there is none."""
        table = self.tables[depth - 1]
        edges, places = self._edges(table, nodes, letters)
        there = table[places]
        children = np.where(there == edges, places + 1, 0)
        left = np.flatnonzero((there != edges) & (there != 0))
        while len(left):
            places[left] = (places[left] + 1) % len(table)
            there = table[places[left]]
            found = left[there == edges[left]]
            children[found] = places[found] + 1
            left = left[(there != edges[left]) & (there != 0)]
        return children

    def walk(self, text: np.ndarray, length: int) -> np.ndarray:
        """The node of the `length` letters that start at each place of a text; 0 where the trie has none."""
        starts = np.flatnonzero(text)
        nodes = text[starts].astype(np.int64)
        for depth in range(1, length):
            inside = np.searchsorted(starts, len(text) - depth)
            starts, nodes = starts[:inside], nodes[:inside]
            nodes = self._children(depth, nodes, text[starts + depth])
            starts, nodes = starts[nodes > 0], nodes[nodes > 0]
        found = np.zeros(len(text), np.int64)
        found[starts] = nodes
        return found


def _texts(docs: DataFrame) -> DataFrame:
    lang, text = F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(lang.alias("lang"), text.alias("text"))


def _words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with GAP where a piece ends."""
    return text.translate(CLEANED).replace(GAP, b" " + GAP + b" ").split()


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n for every word of docs (text, lang); a null lang counts as und."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter[bytes]] = defaultdict(Counter)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(_words(text.as_py()))
            for lang, words in counts.items():
                words.pop(GAP, None)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * len(words), "word": pa.array(words.keys(), pa.binary()), "n": pa.array(words.values(), pa.int64())
                })

    counts = _texts(docs).mapInArrow(counted, "lang string, word binary, n long")
    return counts.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def _lettered(docs: DataFrame, letters: dict[str, dict[bytes, int]]) -> DataFrame:
    """All texts as arrays of letters, 0 for gaps. Words without a frequent neighbour are gaps too."""

    def joined(parts: list[np.ndarray]) -> pa.RecordBatch:
        text = np.concatenate(parts)
        known = np.concatenate(([False], text > 0, [False]))
        beside = known[1:-1] & (known[:-2] | known[2:])
        kept = beside | np.concatenate(([False], beside[:-1]))
        return pa.RecordBatch.from_pydict({"letters": [(text * beside)[kept].astype(np.int32).tobytes()]})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, gap = [], 0, np.zeros(1, np.int32)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in letters:
                    continue
                parts += [np.fromiter(map(letters[lang].get, _words(text.as_py()), repeat(0)), np.int32), gap]
                size += len(parts[-2])
                if size >= LETTERS_AT_ONCE:
                    yield joined(parts)
                    parts, size = [], 0
        if parts:
            yield joined(parts)

    return _texts(docs).mapInArrow(encoded, "letters binary")


def _count_neighbours(texts: DataFrame, trie: Trie, length: int, least: int) -> tuple[np.ndarray, ...]:
    """Pairs of nodes, `length` letters deep, of neighbouring places, and how often each occurs, if at least `least` times."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for letters in batch.column(0):
                nodes = trie.walk(np.frombuffer(letters.as_py(), np.int32), length)
                both = np.flatnonzero((nodes[:-1] > 0) & (nodes[1:] > 0))
                pairs, n = np.unique(nodes[both] << 32 | nodes[both + 1], return_counts=True)
                yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    sums = texts.mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    found = sums.orderBy("pair").toArrow()
    pairs = found["pair"].to_numpy()
    return pairs >> 32, pairs & 0xFFFFFFFF, found["n"].to_numpy()


def frequent_phrases(docs: DataFrame, least: int = 100, most_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to `most_words` words that occur at least `least` times in a language, and its number of words.

    docs has text and lang; other columns are ignored. A-Z count as a-z, words
    are separated by spaces and tabs, and no phrase crosses a line end or one of
    .,;:!? in a text. Overlapping occurrences all count. A null text is empty, a
    null language is `und`; repeated rows count each time; an empty table gives
    empty results.

    Returns lang, phrase (words joined by a space), size (in words) and n; and
    lang and n.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(docs))
    words = counts.filter(F.col("n") >= least).orderBy("lang", "word").toArrow()
    langs, names = words["lang"].to_pylist(), np.array(words["word"].to_pylist(), object)
    letters: dict[str, dict[bytes, int]] = {}
    for k, (lang, word) in enumerate(zip(langs, names), 1):
        letters.setdefault(lang, {})[word.encode()] = k
    levels = [pa.table({"lang": langs, "phrase": list(names), "size": [1] * len(names), "n": words["n"]})]
    trie = Trie()
    phrases = np.arange(1, len(names) + 1)[:, None]
    nodes = phrases[:, 0]
    texts = stored(_lettered(docs, letters)) if letters else None
    for length in range(1, most_words):
        if not len(nodes):
            break
        first, second, n = _count_neighbours(texts, trie, length, least)
        row = np.zeros(nodes.max() + 1, np.int64)
        row[nodes] = np.arange(len(nodes))
        phrases = np.hstack([phrases[row[first]], phrases[row[second], -1:]])
        nodes = trie.add(first, phrases[:, -1]) if len(first) else first
        levels.append(pa.table({
            "lang": [langs[p] for p in phrases[:, 0] - 1], "phrase": [" ".join(names[p - 1]) for p in phrases],
            "size": np.full(len(n), length + 1), "n": n,
        }))
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int64()), ("n", pa.int64())])
    found = spark.createDataFrame(pa.concat_tables([level.cast(schema) for level in levels]))
    return found, counts.groupBy("lang").agg(F.sum("n").alias("n"))


def rank_collocations(phrases: DataFrame, totals: DataFrame, most: int = 2000, inside: int = 100) -> DataFrame:
    """The `most` best phrases of each language, from the tables of frequent_phrases.

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    floor(1000 a n / (l r)) in n words; its lowest-scoring cut counts, and of
    equal ones the first. Left out are phrases that lie in a longer one with at
    least `inside` percent of their occurrences. Equal scores are ranked by
    count, then by text. The arithmetic is exact.

    Returns lang, rank, phrase, a, l, r, n and score.
    """
    words = F.split("phrase", " ")
    long = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def run(first: str, size: str) -> Column:
        return F.expr(f"array_join(slice(words, cast({first} AS int), cast({size} AS int)), ' ')")

    around = (
        long.select("*", F.explode(F.sequence(F.lit(2).cast("long"), F.greatest(F.col("size") - 1, F.lit(2)))).alias("k"))
        .filter("k < size")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - F.col("k") + 1)).alias("i"))
        .groupBy("lang", run("i", "k").alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    alone = long.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a"))
    )
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (
        alone.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size") - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", run("1", "k").alias("head"), run("k + 1", "size - k").alias("tail"))
        .join(parts.withColumnsRenamed({"part": "head", "n": "l"}), ["lang", "head"])
        .join(parts.withColumnsRenamed({"part": "tail", "n": "r"}), ["lang", "tail"])
        .join(totals, "lang")
    )
    score = F.expr("(1000 * cast(a AS decimal(38, 0)) * n) div (cast(l AS decimal(38, 0)) * r)")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    return (
        scored.withColumn("part", part)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
        .filter(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
        .filter(F.col("rank") <= most)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents of a folder."""
    return rank_collocations(*frequent_phrases(read_table(spark, sf_dir, "documents")))

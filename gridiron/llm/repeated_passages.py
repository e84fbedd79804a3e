"""Removal of passages that occur more than once, found by super-k-mer partitioning.

A window is a run of consecutive words of one document. Its minimiser is the
word run inside it with the least hash, so equal windows have equal minimisers.
Consecutive windows that share one travel as a single packed string to the
minimiser's bucket, where sorting tells which of its windows occur repeatedly.

1. Minimisers are counted first. Only strings whose minimiser occurs again can
   hold a repeated window, and a bitmap of these keeps all others from travelling.
2. A bucket with too many strings is dealt out to several tasks. Each tells the
   windows that repeat within its part and passes one of each kind on; a second
   grouping, with as many rows for a window as there are parts, compares those.
3. Spans of repeated words meet their document, which keeps all other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored
from gridiron.llm.words import hash_runs, hash_words

#: Words of a minimiser. Shorter ones are common phrases with crowded buckets, longer ones cut strings shorter.
MINIMISER = 16
TEXTS_AT_ONCE = 256
#: Words whose minimisers are sought at once, and the bits that hold a place among them.
STRETCH, PLACE = 1 << 21, np.uint64(22)
#: Strings that are compared at once, and strings to a part of a bucket unless a millionth of all is more.
STRINGS_AT_ONCE, PART = 2048, 2048
#: The bitmap has at least 8 bits for each repeated minimiser until it has this many (32 MB).
MOST_BITS = 1 << 28


def minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """The place of each window's minimiser among the word runs of all texts, leftmost if it occurs twice."""
    length = min(MINIMISER, window)
    runs = hash_runs(words, length)
    width = window - length + 1
    found = []
    for at in range(0, len(words) - window + 1, STRETCH):
        part = runs[at : at + STRETCH + width - 1]
        least = (part >> PLACE << PLACE) | np.arange(len(part), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        found.append(at + (least & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _strings(texts: list[bytes], window: int) -> tuple:
    """The strings of windows that share a minimiser: text, bucket, first window, first byte and end; and all bytes."""
    words, starts, upto, data = hash_words(texts)
    at = minimisers(words, window)
    before = np.concatenate(([0], upto[:-1]))
    owner = np.repeat(np.arange(len(texts)), upto - before)[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + window <= upto[owner])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(5)) + (data,)
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(at[inside]) != 0) | (np.diff(inside) != 1)
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(inside)))
    first = inside[heads]
    buckets = hash_runs(words, min(MINIMISER, window))[at[first]].view(np.int64)
    last = first + counts + window - 2
    ends = np.append(starts[1:], len(data))[last]
    return owner[first], buckets, first - before[owner[first]], starts[first], ends, data


def _keyed(docs: DataFrame) -> DataFrame:
    """key, which tells documents apart by id and text, and the text as bytes."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def count_minimisers(docs: DataFrame, window: int) -> DataFrame:
    """bucket and n, the number of strings, for each minimiser with more than one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            buckets, n = np.unique(_strings(batch.column(0).to_pylist(), window)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"bucket": buckets, "n": n})

    counts = _keyed(docs).select("text").mapInArrow(counted, "bucket long, n long")
    return counts.groupBy("bucket").agg(F.sum("n").alias("n")).filter("n > 1")


def _bitmap(repeated: DataFrame, bits: int) -> np.ndarray:
    """A bit for each bucket, at its remainder by `bits`."""
    place = F.pmod("bucket", F.lit(bits))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = repeated.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _marked(bitmap: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    place = buckets % (64 * len(bitmap))
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1


def _pack(docs: DataFrame, repeated: DataFrame, window: int) -> DataFrame:
    """The packed strings whose minimiser occurs again: bucket, part, split, key, first and string."""
    kinds, total = repeated.agg(F.count(F.lit(1)), F.sum("n")).first()
    bitmap = _bitmap(repeated, min(MOST_BITS, 1 << max(10, (8 * kinds).bit_length())))
    # At most a million buckets hold more than a millionth of all strings.
    most = max(PART, (total or 0) // 1_000_000)
    large = repeated.filter(F.col("n") > most).orderBy("bucket").toArrow()
    crowded, parts = large["bucket"].to_numpy(), -(-large["n"].to_numpy() // most)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            owner, buckets, first, start, end, data = _strings(batch.column(1).to_pylist(), window)
            some = np.flatnonzero(_marked(bitmap, buckets))
            owner, buckets, first = owner[some], buckets[some], first[some]
            keys = batch.column(0).to_numpy()[owner]
            split = np.isin(buckets, crowded)
            part = np.zeros(len(some), np.int64)
            part[split] = (keys[split] + first[split]) % parts[np.searchsorted(crowded, buckets[split])]
            yield pa.RecordBatch.from_pydict({
                "bucket": buckets, "part": part, "split": split, "key": keys, "first": first,
                "string": pa.array([data[a:b] for a, b in zip(start[some].tolist(), end[some].tolist())], pa.binary()),
            })

    return _keyed(docs).mapInArrow(packed, "bucket long, part long, split boolean, key long, first long, string binary")


def _repeats(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows, given by two hashes each, are not alone, and the places of one window of each kind."""
    order = np.argsort(one, kind="stable")
    same = one[order][1:] == one[order][:-1]
    if (same & (two[order][1:] != two[order][:-1])).any():
        order = np.lexsort((two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
    repeated = np.zeros(len(one), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    return repeated, order[np.concatenate(([True], ~same))] if len(one) else order


def _compare(strings: DataFrame, window: int) -> DataFrame:
    """Spans of repeated words (key, first, last), and the windows that other parts of their bucket must see.

    The latter have hashes one and two; theirs is one row for each kind of window and part.
    """
    schema = "key long, first long, last long, one long, two long"

    def spans(keys: np.ndarray, firsts: np.ndarray, split: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        words, _, upto, _ = hash_words(texts)
        one, two = hash_runs(words, window), hash_runs(words, window, 1)
        before = np.concatenate(([0], upto[:-1]))
        owner = np.repeat(np.arange(len(texts)), upto - before)[: len(one)]
        inside = np.flatnonzero(np.arange(len(one)) + window <= upto[owner])
        owner, one, two = owner[inside], one[inside].view(np.int64), two[inside].view(np.int64)
        place = firsts[owner] + inside - before[owner]
        repeated, kinds = _repeats(one, two)
        hit = np.flatnonzero(repeated)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)
        heads = hit[new]
        tails = hit[np.append(new[1:], True)] if len(hit) else hit
        shown = kinds[split[owner[kinds]]]
        starts, ends = np.concatenate((heads, shown)), np.concatenate((tails, shown))
        settled = np.arange(len(starts)) < len(heads)
        return pa.RecordBatch.from_pydict({
            "key": keys[owner[starts]], "first": place[starts], "last": place[ends] + window,
            "one": pa.array(one[starts], mask=settled), "two": pa.array(two[starts], mask=settled),
        })

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for whole in batches:
            while whole.num_rows:
                # Cut only where a new bucket or part begins.
                group = np.column_stack([whole.column(c).to_numpy() for c in ("bucket", "part")])
                begins = np.flatnonzero((np.diff(group, axis=0) != 0).any(axis=1)) + 1
                if waiting:
                    last = waiting[-1].slice(waiting[-1].num_rows - 1)
                    if [last.column(c)[0].as_py() for c in ("bucket", "part")] != group[0].tolist():
                        begins = np.concatenate(([0], begins))
                ready = sum(b.num_rows for b in waiting)
                begins = begins[begins + ready >= STRINGS_AT_ONCE]
                if not len(begins):
                    waiting.append(whole)
                    break
                yield together(waiting + [whole.slice(0, begins[0])])
                waiting, whole = [], whole.slice(begins[0])
        if waiting:
            yield together(waiting)

    def together(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        return spans(
            rows["key"].to_numpy(), rows["first"].to_numpy(), rows["split"].to_numpy(), rows["string"].to_pylist()
        )

    return (
        strings.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(compared, schema)
    )


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Spans of words that lie in repeated windows: key, first and last (excluded); spans may overlap."""
    repeated = stored(count_minimisers(docs, window))
    spans = stored(_compare(_pack(docs, repeated, window), window))
    shown = spans.filter("one IS NOT NULL")
    again = shown.groupBy("one", "two").agg(F.collect_list(F.struct("key", "first", "last")).alias("places")).filter(F.size("places") > 1)
    return spans.filter("one IS NULL").select("key", "first", "last").union(
        again.select(F.explode("places").alias("place")).select("place.*")
    )


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word that lies in a window of `window` words found anywhere else too.

    docs has doc_id and text; other columns are ignored. Words are separated by
    ASCII white space and compared as they are. Windows are judged on the input,
    so all copies of a passage go, in the same document too. A text with fewer
    words than a window stays whole. Null counts as empty. Rows that repeat a
    document are copies of each other. An empty table gives an empty result.

    Returns doc_id, n_words, n_removed and text: the words that stay, with one
    space between them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = text.as_py().split()
                counts.append(len(words))
                kept, upto = [], 0
                for span in sorted((s["first"], s["last"]) for s in spans.as_py() or ()):
                    kept += words[upto : max(upto, span[0])]
                    upto = max(upto, span[1])
                kept += words[upto:]
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    spans = repeated_spans(docs, window).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.xxhash64("doc_id", "text").alias("key"))
        .join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text binary")
        .withColumn("text", F.col("text").cast("string"))
    )


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of all documents of a folder without passages of 35 words that occur again."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

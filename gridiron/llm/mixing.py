"""Mixing sources to target weights in blocks of fixed length.

1. How many words a source gives follows from its weight, up to a number of repeats.
2. The documents of each source are laid end to end in a pseudorandom order and
   cut into blocks of BLOCK words.
3. The blocks that a source gives are dealt to the output shards by multinomial
   counts, so every shard is a small mix with about the same weights.
4. These slots are numbered, and a pseudorandom permutation for each source and
   repeat maps numbers to blocks. Slots and blocks are joined by that index.

Only numbers of words travel until the texts are joined. Blocks of a document
that follow each other in a repeat stay together, so texts have no holes. Only
the last slot of a source is cut short, where its words are full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored
from gridiron.llm.words import mix

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, documents that are numbered in one task, and words of an output shard.
BLOCK = 4096
GROUP = 100_000
SHARD = 1 << 22


def permuted(places: np.ndarray, size: int, key: int, back: bool = False) -> np.ndarray:
    """Map places 0 to size - 1 one to one to each other, or `back` again, as a key says.

    Four Feistel rounds permute the next power of four; what falls beyond size is
    permuted again until it doesn't.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key % 2**64))
    out = places.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] >> half, out[open_] & mask
        for k in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left + k) & mask), left
            else:
                left, right = right, left ^ (mix(right + k) & mask)
        out[open_] = left << half | right
        open_ = open_[out[open_] >= size]
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: int) -> DataFrame:
    """source, source_size and target from a table of source and size.

    The weights repeat over the sources in code point order, null last. The
    targets add up to the size of all sources; none is above `limit` times its
    source's size, and what others can't take is shared by weight again.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    # In order of how soon they are full: those before a source are full when its turn comes.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    most = limit * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = left / weight_left
    return (
        sources.withColumn("share", share)
        # The share rises while sources are full and falls once that counts others as full.
        .withColumn("level", F.max("share").over(everything))
        .select("source", "source_size", F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def lay_out(docs: DataFrame, seed: int) -> DataFrame:
    """Give each document (row, doc_id, source, digest, size) the place of its first word in its source.

    The order is pseudorandom and depends on ids and texts alone.
    """
    groups = max(1, -(-docs.count() // GROUP))
    docs = docs.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "digest"))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("order"), F.lit(groups)))
    parts = docs.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.withColumn("place", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .withColumn("place", F.col("place") + F.col("before"))
        .drop("order", "part", "of", "in", "before")
    )


def _dealt(targets: DataFrame, shards: int, seed: int) -> DataFrame:
    """The slots of each source in each shard: of, key, source_size, words, shard, first and n."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, words, key = row["source_size"], row["words"], row["key"]
                if not words:
                    continue
                blocks = -(-size // BLOCK)
                repeats, rest = divmod(words, size)
                # The last block of a source may be short; another one makes up for it if it comes early.
                short = permuted(np.array([blocks - 1]), blocks, key + repeats, back=True)[0]
                slots = -(-rest // BLOCK)
                if short < slots:
                    slots = min(blocks, -(-(rest + blocks * BLOCK - size) // BLOCK))
                n = np.random.default_rng(key % 2**64).multinomial(repeats * blocks + slots, np.full(shards, 1 / shards))
                yield pa.RecordBatch.from_pydict({
                    "of": pa.array([row["of"]] * shards, pa.string()), "key": [key] * shards, "source_size": [size] * shards,
                    "words": [words] * shards, "shard": np.arange(shards), "first": np.cumsum(n) - n, "n": n,
                })

    sources = targets.select(
        "of", F.xxhash64(F.lit(seed), "of").alias("key"), "source_size", F.round("target").cast("long").alias("words")
    )
    return sources.mapInArrow(counts, "of string, key long, source_size long, words long, shard long, first long, n long")


def _slots(dealt: DataFrame) -> DataFrame:
    """The block behind each slot: of, copy (the repeat), block, shard and the number of its words that are taken."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size, key, blocks = row["source_size"], row["key"], -(-row["source_size"] // BLOCK)
                for at in range(row["first"], row["first"] + row["n"], GROUP):
                    slots = np.arange(at, min(at + GROUP, row["first"] + row["n"]))
                    copy, place = slots // blocks, slots % blocks
                    block = np.concatenate([permuted(place[copy == c], blocks, key + int(c)) for c in np.unique(copy)])
                    short = np.array([permuted(np.array([blocks - 1]), blocks, key + int(c), back=True)[0] for c in np.unique(copy)])
                    missing = np.where(short[copy - copy[0]] < place, blocks * BLOCK - size, 0)
                    # Words that the source still owes when the slot's turn comes.
                    owed = row["words"] - copy * size - place * BLOCK + missing
                    length = np.minimum(owed, np.minimum(BLOCK, size - block * BLOCK))
                    yield pa.RecordBatch.from_pydict({
                        "of": pa.array([row["of"]] * len(slots), pa.string()), "copy": copy, "block": block,
                        "shard": np.full(len(slots), row["shard"]), "words": length,
                    })

    return dealt.repartition("of", "shard").mapInArrow(mapped, "of string, copy long, block long, shard long, words long")


def _shards(sizes: DataFrame) -> int:
    return max(1, round((sizes.agg(F.sum("size")).first()[0] or 0) / SHARD))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Choose what a mix takes of docs (doc_id, source, text); reruns choose the same.

    Returns two tables. The documents have row (a number for each input row),
    doc_id, source, a digest of source and text, size in words (null: 0),
    source_size and target. The takes have row, copy, shard, start and length:
    which words a shard takes of a document, `copy` telling repeats apart. Each
    source gives its target to the word, and no word is taken more than `limit`
    times. A null source is a source of its own; repeated rows are documents of
    their own; documents without words are not taken; empty tables give empty ones.
    """
    sizes = stored(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.xxhash64("source", "text").alias("digest"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
    ))
    targets = stored(source_targets(sizes, weights, limit))
    t = targets.withColumnRenamed("source", "of")
    slots = _slots(_dealt(t, _shards(sizes), seed))
    end = F.col("place") + F.col("size")
    blocks = lay_out(sizes.filter("size > 0"), seed).withColumn(
        "in_block", F.explode(F.sequence(F.floor(F.col("place") / BLOCK), F.floor((end - 1) / BLOCK)))
    )
    first = F.col("block") * BLOCK
    start, stop = F.greatest(first, "place") - F.col("place"), F.least(first + F.col("words"), end) - F.col("place")
    pieces = (
        blocks.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_block") == F.col("block")))
        .select("row", "copy", "shard", start.alias("start"), stop.alias("stop"))
        .filter("stop > start")
    )
    return sizes.join(t, F.col("source").eqNullSafe(F.col("of"))).drop("of"), _runs(pieces)


def _runs(pieces: DataFrame) -> DataFrame:
    """Join the pieces of a document that follow each other in a repeat. The first one's shard takes them."""
    order = Window.partitionBy("row", "copy").orderBy("start")
    broken = ~F.lag("stop").over(order).eqNullSafe(F.col("start"))
    return (
        pieces.withColumn("broken", broken.cast("long"))
        .withColumn("run", F.sum("broken").over(order))
        .groupBy("row", "copy", "run")
        .agg(F.min(F.struct("start", "shard")).alias("head"), F.max("stop").alias("stop"))
        .select("row", "copy", "head.shard", "head.start", (F.col("stop") - F.col("head.start")).alias("length"))
    )


def mixed_sizes(takes: DataFrame, documents: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    taken = takes.groupBy("row").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_texts(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), limit: int = 3, seed: int = 0) -> DataFrame:
    """The mix as documents: one row for each unbroken run that a repeat takes of one.

    A document taken whole keeps its text as it is; a part keeps the white space
    between its words. The column n_chars, if there is one, is counted anew. Rows
    that repeat a document with its doc_id, source and text are each taken on
    their own, with the other columns of one of them. Each shard is a partition
    of the result.
    """
    documents, takes = mix_sources(docs, weights, limit, seed)
    taken = takes.join(documents.select("row", "doc_id", "digest", "size"), "row").select(
        F.struct("doc_id", "digest", "shard", "start", "length", (F.col("length") == F.col("size")).alias("whole")).alias("taken")
    )
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("source", "text").alias("key"))
    if not documents.groupBy("doc_id", "digest").count().filter("count > 1").isEmpty():
        rows = rows.groupBy("doc.doc_id", "key").agg(F.first("doc").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("taken.doc_id")) & (F.col("key") == F.col("taken.digest"))
    parts = F.regexp_extract_all("doc.text", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(parts, (F.col("taken.start") + 1).cast("int"), F.col("taken.length").cast("int")), "")
    text = F.when(F.col("taken.whole"), F.col("doc.text")).otherwise(cut)
    mixed = rows.join(taken, same).select("taken.shard", F.col("doc").withField("text", text).alias("doc"))
    mixed = mixed.repartitionById(_shards(documents), F.col("shard").cast("int")).select("doc.*")
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all sources of a folder takes of each document."""
    documents, takes = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed_sizes(takes, documents)

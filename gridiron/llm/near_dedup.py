"""Near duplicates by fast similarity sketching, banding and exact verification.

1. One pass over the texts gives each document's shingle count, a 128-bit digest
   of its shingle set and the keys of its sketch's bands. Documents with equal
   sets form a class and only its smallest id goes on.
2. Documents that share a band key form a bucket. All are compared with its
   smallest member, on full shingle sets. That joins the members of large groups
   of copies with as many comparisons as there are members.
3. Where a bucket still holds several components, one of the members outside the
   largest becomes its next hub, as long as that joins many more of them.
4. The members outside the largest component that remain are compared with all
   others, in blocks of bounded size.

So no pair within one bucket goes unexamined unless its members are already
connected, and no task holds a whole bucket. Only texts that share a bucket but
are not alike enough cost more than a few comparisons each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.components import components
from gridiron.llm.shingles import mix, shingle_sets, sketch
from gridiron.llm.tables import read_table, stored

#: 32 bands of 4 places: a pair with similarity 0.8 is missed once in 20 million times.
BINS, BAND = 128, 4
#: Texts that are compared with one block of others in one task, and texts in a block.
MEMBERS, BLOCK = 4000, 1024
#: Hubs are changed until a round leaves more than this share of the members outside.
HELPING = 0.7
TEXTS_AT_ONCE = 256


def _sketch_texts(docs: DataFrame, words: int) -> DataFrame:
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                sets = shingle_sets(batch.column(1).to_pylist(), words)
                rows = sketch(sets, BINS).reshape(len(sets), -1, BAND)
                keys = rows[:, :, 0] + np.arange(rows.shape[1], dtype=np.uint64)
                for k in range(1, BAND):
                    keys = mix(keys) + rows[:, :, k]
                digests = [[int(mix(s + np.uint64(k)).sum().view(np.int64)) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0),
                    "n_shingles": [len(s) for s in sets],
                    "set1": digests[0],
                    "set2": digests[1],
                    "bands": pa.array([k if len(s) else [] for k, s in zip(mix(keys).view(np.int64), sets)], pa.list_(pa.int64())),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>"
    )


def _compare(tasks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the first texts of each task and its others.

    tasks has task, doc_id, component and first. Of the first texts of a
    component that a text is linked with, one is returned.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = None
        block: list[tuple[int, int, np.ndarray]] = []
        values = owners = None
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                rows = batch.select(["task", "first", "doc_id", "component"]).to_pylist()
                found: set[tuple[int, int]] = set()
                for row, own in zip(rows, shingle_sets(batch.column("text").to_pylist(), words)):
                    if row["task"] != task:
                        task, block, values = row["task"], [], None
                    if row["first"]:
                        block.append((row["doc_id"], row["component"], own))
                        values = None
                        continue
                    if not block:
                        continue
                    if values is None:
                        values = np.concatenate([s for _, _, s in block])
                        order = np.argsort(values, kind="stable")
                        owners = np.repeat(np.arange(len(block)), [len(s) for _, _, s in block])[order]
                        values, sizes = values[order], np.array([len(s) for _, _, s in block])
                    low, high = (np.searchsorted(values, own, side) for side in ("left", "right"))
                    count = high - low
                    places = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
                    common = np.bincount(owners[places], minlength=len(block))
                    near = np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))
                    joined = {row["component"]}
                    for other, component, _ in (block[k] for k in near):
                        if component not in joined:
                            joined.add(component)
                            found.add((other, row["doc_id"]))
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64()),
                })

    return (
        tasks.join(texts, "doc_id")
        .repartition("task")
        .sortWithinPartitions("task", F.desc("first"), "doc_id")
        .select("task", "first", "doc_id", "component", "text")
        .mapInArrow(links, "a long, b long")
    )


def _with_hubs(pairs: DataFrame) -> DataFrame:
    """Compare texts with a hub each (hub, doc_id), in tasks of about MEMBERS texts."""
    pairs = pairs.distinct()
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("tasks"))
    part = F.pmod(F.xxhash64("doc_id"), "tasks")
    others = pairs.join(sizes, "hub").select(
        F.xxhash64("hub", part).alias("task"), "doc_id", F.col("doc_id").alias("component"), F.lit(False).alias("first")
    )
    hubs = sizes.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("part")).select(
        F.xxhash64("hub", "part").alias("task"), F.col("hub").alias("doc_id"), F.col("hub").alias("component"), F.lit(True).alias("first")
    )
    return others.union(hubs)


def _still_split(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the buckets with several components: key, doc_id, component, and the bucket's largest, size and outside."""
    members = buckets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    members = stored(members)
    counts = members.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("ids"))
    split = counts.groupBy("key").agg(
        F.max(F.struct("n", "component")).alias("most"), F.count(F.lit(1)).alias("components"), F.sum("n").alias("size"), F.sum("ids").alias("ids"),
    ).filter("components > 1 AND size > 2")
    # Buckets of different bands often have the same members; one of each is enough.
    chosen = split.groupBy("ids", "size").agg(F.min(F.struct("key", "most")).alias("b")).select(
        "b.key", F.col("b.most.component").alias("largest"), "size", (F.col("size") - F.col("b.most.n")).alias("outside")
    )
    return stored(members.join(chosen, "key"))


def _next_hubs(split: DataFrame) -> DataFrame:
    """For each split bucket a new hub from outside its largest component, with the members that it isn't connected with."""
    hubs = split.filter("component != largest").groupBy("key").agg(F.min(F.struct("doc_id", "component")).alias("new"))
    return split.join(hubs, "key").filter("component != new.component").select(F.col("new.doc_id").alias("hub"), "doc_id")


def _with_outsiders(split: DataFrame) -> DataFrame:
    """Compare the members outside a bucket's largest component with all its members."""
    rows = split.withColumns({"blocks": F.ceil(F.col("outside") / BLOCK), "parts": F.ceil(F.col("size") / MEMBERS)})
    zero = F.lit(0).cast("long")
    block, part = F.pmod(F.xxhash64("doc_id"), "blocks"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "parts")
    outside = rows.filter("component != largest").select(
        "key", "doc_id", "component", block.alias("block"), F.explode(F.sequence(zero, F.col("parts") - 1)).alias("part"), F.lit(True).alias("first")
    )
    others = rows.select(
        "key", "doc_id", "component", F.explode(F.sequence(zero, F.col("blocks") - 1)).alias("block"), part.alias("part"), F.lit(False).alias("first")
    )
    return outside.union(others).select(F.xxhash64("key", "block", "part").alias("task"), "doc_id", "component", "first")


def link_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least `percent` in 100.

    docs has doc_id, which names one text, and text; other columns are ignored.
    Shingles are runs of `words` words, as shingle_sets describes. Null and
    empty texts have none and are linked with nothing, nor are rows without
    doc_id. Rows that repeat a document count as one. An empty table gives an
    empty result.

    Returns doc_id, n_shingles, component_id (the smallest doc_id connected with
    it by links, itself included) and kept (whether it is that one).
    """
    sketches = stored(_sketch_texts(docs, words))
    named = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    same_set = ["set1", "set2", "n_shingles"]
    classes = stored(named.groupBy(same_set).agg(F.min("doc_id").alias("class_id")))
    single = named.join(classes, same_set).filter("doc_id = class_id")
    places = single.select(F.explode("bands").alias("key"), "doc_id")
    hubs = places.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last")
    buckets = stored(places.join(hubs.drop("last"), "key").distinct())
    texts = stored(
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(buckets.select("doc_id").distinct(), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    links = stored(_compare(_with_hubs(buckets.filter("doc_id > hub").select("hub", "doc_id")), texts, words, percent))
    before = None
    while True:
        split = _still_split(buckets, components(links))
        outside = split.filter("component != largest").count()
        if not outside or before and outside > HELPING * before:
            break
        before = outside
        links = stored(links.union(_compare(_with_hubs(_next_hubs(split)), texts, words, percent)))
    if outside:
        links = links.union(_compare(_with_outsiders(split), texts, words, percent))
    labels = components(links).withColumnRenamed("node", "class_id")
    by_class = classes.join(labels, "class_id", "left").select(
        *same_set, F.coalesce("component", "class_id").alias("component")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.join(by_class, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group, with all its columns. Rows without doc_id stay."""
    dropped = link_near_copies(docs, words, percent).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents of a folder that share 85 in 100 of their three-word shingles."""
    return link_near_copies(read_table(spark, sf_dir, "documents"), words=3, percent=85)

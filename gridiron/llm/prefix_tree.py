"""The prefix tree of conversations: which beginnings are shared, and what sharing them saves.

A node stands for a sequence of first turns; conversations that begin with it
are its members. Nodes are found by grouping digests of all beginnings. Sums over
subtrees are then rolled up in bands of depth:

1. Each node adds its own figures to the root of its band, HEIGHT levels at most.
2. The roots of all bands form a smaller tree, HEIGHT times less deep, whose sums
   are found in the same way. So the number of rounds grows with the logarithm
   of the longest conversation.
3. With the sums of the roots below complete, each node passes its figures on to
   the ancestors in its band, fewer than HEIGHT rows.

No conversation is gathered whole: turns are numbered and digested in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.llm.tables import stored

HEIGHT = 16
#: Values of `turn` that are numbered in one group.
BLOCK = 1024
#: Ids that are joined to one text before they are digested in order.
IDS_AT_ONCE = 4096
#: Parents with more than one in so many of all nodes as children are looked up by broadcast; there are fewer than that.
CROWDED = 1000


def _before(total: Column, order: str) -> Column:
    """A total over all earlier rows of a conversation; 0 for the first."""
    rows = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(total.over(rows), F.lit(0).cast("long"))


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), chars and a digest in two numbers for each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62))).alias("block"),
        F.length(text).cast("long").alias("chars"), F.xxhash64(role, text).alias("d1"), F.xxhash64(F.lit(1), role, text).alias("d2"),
    )
    blocks = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("conv_id", "block", _before(F.sum("n"), "block").alias("before"))
    within = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "d1", "d2")
    return rows.withColumn("place", F.row_number().over(within)).join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("before") + F.col("place")).alias("depth"), "chars", "d1", "d2"
    )


def _beginnings(turns: DataFrame) -> DataFrame:
    """Each turn with the key of the beginning that it ends (k1, k2) and of the one before it (p1, p2).

    A key is made of two xor sums of the digests of all turns so far with their
    depths; that of no turns is 0, 0. root1 and root2 are the key at the top of the band.
    """
    rows = _numbered(turns).select(
        "conv_id", "depth", "chars", F.floor((F.col("depth") - 1) / HEIGHT).alias("band"),
        F.xxhash64("depth", "d1").alias("x1"), F.xxhash64("depth", "d2").alias("x2"),
    )
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2")).select(
        "conv_id", "band", *(_before(F.bit_xor(f"x{i}"), "band").alias(f"root{i}") for i in (1, 2))
    )
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth")
    keyed = rows.withColumns({f"sum{i}": F.bit_xor(f"x{i}").over(so_far) for i in (1, 2)}).join(bands, ["conv_id", "band"])
    keys = {f"k{i}": F.col(f"root{i}").bitwiseXOR(F.col(f"sum{i}")) for i in (1, 2)}
    return keyed.withColumns(keys).select(
        "conv_id", "depth", "chars", "band", "root1", "root2", "k1", "k2",
        *(F.col(f"k{i}").bitwiseXOR(F.col(f"x{i}")).alias(f"p{i}") for i in (1, 2)),
    )


def _paths(beginnings: DataFrame) -> DataFrame:
    """conv_id, band and keys: the root of a conversation's band and the nodes below it, HEIGHT at most."""
    node = F.struct("depth", F.struct("k1", "k2").alias("key"))
    return beginnings.groupBy("conv_id", "band", "root1", "root2").agg(F.sort_array(F.collect_list(node)).alias("nodes")).select(
        "conv_id", "band", F.concat(F.array(F.struct(F.col("root1").alias("k1"), F.col("root2").alias("k2"))), "nodes.key").alias("keys")
    )


def _root_paths(paths: DataFrame) -> DataFrame:
    """The same for the tree of band roots. A full band ends with the next one's root."""
    band = F.struct("band", F.get("keys", F.lit(0)).alias("top"), F.get("keys", F.lit(HEIGHT)).alias("next"))
    return paths.groupBy("conv_id", F.floor(F.col("band") / HEIGHT).alias("wide")).agg(F.sort_array(F.collect_list(band)).alias("bands")).select(
        "conv_id", F.col("wide").alias("band"),
        F.concat(F.slice("bands.top", 1, 1), F.filter("bands.next", lambda key: key.isNotNull())).alias("keys"),
    )


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """k1, k2, leaves and saved, summed over the subtree of each node.

    nodes has k1, k2, depth, conv_id (of a member), and their own leaves and saved.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    below = nodes.filter("depth > 0").withColumn("band", F.floor((F.col("depth") - 1) / HEIGHT)).join(paths, ["conv_id", "band"])
    inner, roots = below.filter(f"depth % {HEIGHT} != 0"), nodes.filter(f"depth % {HEIGHT} = 0")
    own = roots.select("k1", "k2", "leaves", "saved").union(inner.select("keys", "leaves", "saved").select(
        F.get("keys", F.lit(0))["k1"], F.get("keys", F.lit(0))["k2"], "leaves", "saved"
    )).groupBy("k1", "k2").agg(*sums)
    if not roots.filter("depth > 0").isEmpty():
        depth = F.floor(F.col("depth") / HEIGHT).alias("depth")
        own = _subtree_sums(stored(roots.select("k1", "k2", depth, "conv_id").join(own, ["k1", "k2"])), stored(_root_paths(paths)))
    totals = stored(own)
    step = (F.col("depth") - 1) % HEIGHT
    passed = inner.select("leaves", "saved", F.slice("keys", F.lit(2), step.cast("int") + 1).alias("keys")).union(
        below.filter(f"depth % {HEIGHT} = 0").drop("leaves", "saved").join(totals, ["k1", "k2"]).select(
            "leaves", "saved", F.slice("keys", F.lit(2), step.cast("int")).alias("keys")
        )
    )
    return passed.select("leaves", "saved", F.explode("keys").alias("key")).groupBy("key.k1", "key.k2").agg(*sums).union(totals)


def _end_digests(ends: DataFrame) -> DataFrame:
    """k1, k2 and ends_sha256 of the ids of conversations (k1, k2, conv_id) that end at a node.

    A common node's ids are joined in many tasks; only the digest itself takes them in one after the other.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k2, ids = (batch.column(k).to_numpy() for k in range(3))
            heads = np.flatnonzero((np.diff(k1, prepend=0) != 0) | (np.diff(k2, prepend=0) != 0) | (np.arange(len(ids)) % IDS_AT_ONCE == 0))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, heads[1:])]
            yield pa.RecordBatch.from_pydict({"k1": k1[heads], "k2": k2[heads], "first": ids[heads], "ids": texts})

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for k1, k2, ids in zip(*(batch.column(c).to_pylist() for c in ("k1", "k2", "ids"))):
                if (k1, k2) == key:
                    digest.update(b",")
                else:
                    if key:
                        done.append((*key, digest.hexdigest()))
                    key, digest = (k1, k2), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if key:
            yield rows([(*key, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema=schema)

    schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
    return (
        ends.select("k1", "k2", F.col("conv_id").cast("long"))
        .repartitionByRange("k1", "k2", "conv_id")
        .sortWithinPartitions("k1", "k2", "conv_id")
        .mapInArrow(joined, "k1 long, k2 long, first long, ids string")
        .repartition("k1", "k2")
        .sortWithinPartitions("k1", "k2", "first")
        .mapInArrow(digested, "k1 long, k2 long, ends_sha256 string")
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. A few parents have a large share of all nodes as children; they are sent to all tasks."""
    crowded = F.col("n_children") > nodes.count() / CROWDED
    parents = nodes.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    few = F.broadcast(parents.filter(crowded).drop("n_children"))
    root, below = nodes.filter("depth = 0"), nodes.filter("depth > 0")
    others = parents.filter(~crowded & (F.col("n_children") > 0)).drop("n_children")
    return (
        root.withColumn("parent_conv_id", F.lit(None).cast("long"))
        .unionByName(below.join(few, ["p1", "p2"]))
        .unionByName(below.join(few, ["p1", "p2"], "left_anti").join(others, ["p1", "p2"]))
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix tree of conversations.

    turns has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are ordered by `turn`, null first, and equal ones in an
    order that depends on their contents alone. Turns are the same if role and
    text are; null counts as empty. `conversations` may name more conversations
    (conv_id), which have no turns and end at the root. An empty table gives no nodes.

    Returns, for each node: conv_id (its smallest member, unique within a depth),
    depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (nodes without children in its subtree, itself included),
    saved_chars (what storing each turn of the subtree once saves) and
    ends_sha256 (of the ids of members without further turns, ascending and
    separated by commas).
    """
    beginnings = stored(_beginnings(turns))
    ends = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "k1", "k2")).alias("end")).select("conv_id", "end.k1", "end.k2")
    if conversations is not None:
        zero = F.lit(0).cast("long")
        ends = conversations.select("conv_id").distinct().join(ends, "conv_id", "full").select(
            "conv_id", F.coalesce("k1", zero).alias("k1"), F.coalesce("k2", zero).alias("k2")
        )
    ends = stored(ends)
    found = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    nodes = beginnings.groupBy("k1", "k2").agg(
        F.max("depth").alias("depth"), F.max("p1").alias("p1"), F.max("p2").alias("p2"), F.max("chars").alias("chars"), *found
    )
    nothing = F.lit(0).cast("long")
    root = ends.agg(*found).filter("n_convs > 0").select(
        *(nothing.alias(c) for c in ("k1", "k2", "depth", "p1", "p2", "chars")), "conv_id", "n_convs"
    )
    nodes = stored(nodes.unionByName(root))
    children = nodes.filter("depth > 0").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["k1", "k2"], "left").withColumn("n_children", F.coalesce("n_children", nothing)))
    own = nodes.select(
        "k1", "k2", "depth", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )
    sums = _subtree_sums(own, stored(_paths(beginnings)))
    no_ends = hashlib.sha256().hexdigest()
    return (
        _with_parents(nodes)
        .join(sums, ["k1", "k2"])
        .join(_end_digests(ends), ["k1", "k2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_chars"), F.coalesce("ends_sha256", F.lit(no_ends)).alias("ends_sha256"),
        )
    )

"""Exact duplicates by content-defined chunk recipes.

A text is cut where its own content says so, each chunk is replaced by a short
identifier, and texts are compared as ordered lists of identifiers. Chunk texts
move through one shuffle, after copies inside a task have been merged; from
there on only the recipes travel, eight bytes a chunk, however long the texts.

An identifier is a 64-bit digest. At a hundred billion chunks some digests are
shared by different chunks, so the dictionary of chunks is checked: where two
chunks share a digest, recipes that use it also carry which of them is meant.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored

#: Runs of these count as one space when texts are compared.
SPACES = r"[\x20\x09-\x0D]+"

#: A chunk has 1024 characters and then runs up to the next space that follows
#: one of a few letters, so that an insertion moves only the cuts near it.
#: Without such a place it ends after 4096.
CHUNK = r"(?s).{1024,4096}?(?<=[dgmy] )|.{1,4096}"

#: The same result from whole texts.
DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def text_digest(normal: str | Column) -> Column:
    return F.sha2(F.encode(normal, "UTF-8"), 256)


def chunk_texts(docs: DataFrame) -> DataFrame:
    """doc_id, the SHA-256 of the normalised text, and its chunks in order."""
    return (
        docs.select("doc_id", normalised("text").alias("normal"))
        .select(
            "doc_id",
            text_digest("normal").alias("text_sha256"),
            F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0)).alias("chunks"),
        )
    )


def shared_digests(chunked: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The chunks whose digest another chunk has too, numbered within the digest."""
    dictionary = (
        chunked.select(F.explode("chunks").alias("chunk"))
        .select(digest(F.col("chunk")).alias("digest"), "chunk")
        .distinct()
    )
    clashing = dictionary.groupBy("digest").count().filter("count > 1").select("digest")
    clashing = stored(clashing)
    if clashing.isEmpty():
        return clashing.withColumns({"chunk": F.lit(""), "variant": F.lit(0)})
    numbered = Window.partitionBy("digest").orderBy("chunk")
    return stored(
        dictionary.join(clashing, "digest", "left_semi")
        .withColumn("variant", F.row_number().over(numbered))
    )


def text_recipes(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """doc_id, text_sha256 and the recipe: equal for equal normalised texts only."""
    chunked = chunk_texts(docs)
    variants = shared_digests(chunked, digest)
    recipes = chunked.select(
        "doc_id", "text_sha256", F.transform("chunks", lambda chunk: digest(chunk)).alias("recipe")
    )
    if variants.isEmpty():
        return recipes
    places = (
        chunked.select("text_sha256", F.posexplode("chunks").alias("at", "chunk"))
        .withColumn("digest", digest(F.col("chunk")))
        .join(variants, ["digest", "chunk"])
        .groupBy("text_sha256")
        .agg(F.flatten(F.sort_array(F.collect_set(
            F.array(F.col("at").cast("long"), F.col("variant").cast("long"))
        ))).alias("marks"))
    )
    return recipes.join(places, "text_sha256", "left").select(
        "doc_id",
        "text_sha256",
        F.concat(
            F.array(F.size("recipe").cast("long")),
            "recipe",
            F.coalesce("marks", F.array().cast("array<bigint>")),
        ).alias("recipe"),
    )


def mark_copies(docs: DataFrame, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Say for every document which of its exact copies stays.

    docs has doc_id and text; other columns are ignored. Texts are equal when
    they are identical after each run of white space has become one space; a
    null text counts as empty. Of equal texts the smallest doc_id stays. Rows
    that repeat a document with its doc_id stay or go together. A row without
    doc_id stays only if none of its copies has one. An empty table gives an
    empty result.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (lowercase hex).
    """
    recipes = stored(text_recipes(docs, digest))
    groups = recipes.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row for each text, with all its columns.

    Rows that share a doc_id or have none are told apart by their texts. That
    takes a second look at these rows alone, and only if there are any.
    """
    marks = stored(mark_copies(docs).select("doc_id", "kept", "text_sha256"))
    ids = marks.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.bool_and("kept").alias("kept"))
    shared = stored(ids.filter("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("shared_id")))
    settled = ids.filter("n > 1 OR NOT kept").select("doc_id")
    single = docs.filter("doc_id IS NOT NULL").join(settled, "doc_id", "left_anti").select(docs.columns)
    if shared.isEmpty():
        return single
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_digest(normalised("text")).alias("digest")).join(
        shared, F.col("row.doc_id").eqNullSafe(F.col("shared_id")), "left_semi"
    )
    staying = marks.filter("kept").select("doc_id", "text_sha256").distinct()
    same = (F.col("digest") == F.col("text_sha256")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    return single.union(rows.join(staying, same).groupBy("digest").agg(F.first("row").alias("row")).select("row.*"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact copies among all documents of a folder."""
    return mark_copies(read_table(spark, sf_dir, "documents"))

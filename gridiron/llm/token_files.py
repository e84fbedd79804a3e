"""Token ids of a corpus in compressed, checksummed blocks, in doc_id order.

The files are Parquet tables whose rows are blocks: the ids of whole documents,
one after the other, as range_coder.compress writes them, beside the documents'
ids and token counts. Spark's writer commits them, so a lost executor leaves no
half-written file, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.range_coder import compress, decompress
from gridiron.llm.tables import read_table, shared_folder
from gridiron.llm.tokens import encoder, ids_to_bytes

BLOCK = "part long, before long, doc_ids array<long>, doc_tokens array<long>, block binary"
#: A block is closed once it has this many tokens; one document is never cut.
BLOCK_TOKENS = 2_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole texts of docs (doc_id, text) and write them to a new folder.

    Every document ends with `end_id`; a null text is empty. Documents are
    written in ascending order of doc_id, those without one first.
    """
    end = ids_to_bytes([end_id])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_all
        part = TaskContext.get().partitionId()
        before = tokens = 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_pydict({
                "part": [part], "before": [before], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_tokens": [[len(t) // 4 for t in texts]], "block": [compress(ids)],
            })

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                tokens += len(texts[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    before, tokens = before + tokens, 0
                    doc_ids.clear()
                    texts.clear()
        if texts:
            yield block()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCK)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids.

    start counts the tokens of all documents before it; ids are little-endian
    unsigned 32-bit integers. A damaged block is an error.
    """
    blocks = spark.read.schema(BLOCK).parquet(path)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    lower = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("part").agg(F.sum(tokens).alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(lower), F.lit(0)).alias("part_start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(row["block"]).astype("<u4").tobytes()
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                first = row["part_start"] + row["before"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": first + ends - counts,
                    "n_tokens": counts,
                    "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())],
                })

    # One row for each file that was written, so its size is bounded by the number of write tasks.
    return blocks.join(F.broadcast(starts), "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of all documents of a folder, read the files back and digest each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = shared_folder(spark)
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

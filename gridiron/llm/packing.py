"""Packing documents into training sequences of a fixed length.

Each task reads its documents once and keeps a fixed number of windows open. A
piece goes to the open window it fills best; where none has room, the fullest
is topped up with the head of the piece and emitted. So memory doesn't grow
with the input and no emitted sequence needs padding. What is left open at the
end of the tasks, a few windows each, is merged in a small second step, whose
tasks leave one incomplete sequence each.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.tables import read_table, stored
from gridiron.llm.tokens import encoder, ids_to_bytes

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Sequence numbers of a task start at its partition number times this.
TASK_SEQUENCES = 1 << 32
#: Added to the partition number of merging tasks, so that their sequences have numbers of their own.
MERGED = 1 << 30
#: Open pieces to a merging task.
MERGE_ROWS = 200_000


class Windows:
    """The open windows of one task. `add` and `rest` return finished pieces."""

    def __init__(self, length: int, most: int, first: int):
        self.length, self.most, self.next = length, most, first
        self.open: list[list] = []  # [tokens used, pieces]

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        done, offset = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            n = len(ids) // 4
            done.append((doc_id, start, n, ids, doc_tokens, self.next, offset))
            offset += n
        self.next += 1
        return done

    def add(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> list[tuple]:
        done = []
        ids = memoryview(ids)  # what is left is not copied at each cut

        def cut(n: int) -> tuple:
            nonlocal start, ids
            head = (doc_id, start, bytes(ids[: 4 * n]), doc_tokens)
            start, ids = start + n, ids[4 * n :]
            return head

        while len(ids) >= 4 * self.length:
            done += self._close([cut(self.length)])
        while ids:
            n = len(ids) // 4
            fitting = [w for w in self.open if w[0] + n <= self.length]
            if fitting:
                window = max(fitting, key=lambda w: w[0])
            elif len(self.open) < self.most:
                self.open.append(window := [0, []])
            else:
                window = max(self.open, key=lambda w: w[0])
                n = self.length - window[0]
            window[1].append(cut(n))
            window[0] += n
            if window[0] == self.length:
                self.open.remove(window)
                done += self._close(window[1])
        return done

    def rest(self) -> list[tuple]:
        return [piece for _, pieces in self.open for piece in self._close(pieces)]


def _batches(pieces: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for piece in pieces:
        rows.append(piece)
        if len(rows) == 1024:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


ARROW_PIECE = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, open_windows: int = 32
) -> DataFrame:
    """Pack the whole texts of docs (doc_id, text) into sequences of at most `length` tokens.

    A document's tokens are those of its text, none for null or empty text, and
    then `end_id`. Every token lies in exactly one piece. All sequences are full
    but the last of each merging task, of which there is one for every
    MERGE_ROWS pieces left open. Rows that repeat a doc_id are packed as
    documents of their own; an empty table gives no pieces.

    Returns one row a piece: doc_id, start and length in the document's tokens,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset there.
    """
    end = ids_to_bytes([end_id])

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_all
        windows = Windows(length, open_windows, TaskContext.get().partitionId() * TASK_SEQUENCES)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                    ids += end
                    for piece in windows.add(doc_id, 0, ids, len(ids) // 4):
                        yield (*piece, False)
            for piece in windows.rest():
                yield (*piece, True)

        return _batches(pieces(), ARROW_PIECE.append(pa.field("open", pa.bool_())))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length, 1, (MERGED + TaskContext.get().partitionId()) * TASK_SEQUENCES)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from windows.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
            yield from windows.rest()

        return _batches(pieces(), ARROW_PIECE)

    packed = stored(docs.select("doc_id", "text").mapInArrow(first_pass, f"{PIECE}, open boolean"))
    left_open = packed.filter("open")
    tasks = max(1, math.ceil(left_open.count() / MERGE_ROWS))
    merged = (
        left_open.repartition(tasks, "sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(merge, PIECE)
    )
    return packed.filter("NOT open").drop("open").unionByName(merged)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document of a folder lies in sequences of 1024 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer, end_id=0)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Token counts of sections, from one encoding of each whole document.

Encoding sections apart would give other tokens at their edges. So a document is
encoded once, every token knows its span of characters, and the spans are joined
with those of the sections. A token that crosses an edge belongs to the section
that holds most of its characters, and of equals to the first.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridiron.llm.tables import read_table
from gridiron.llm.tokens import SpanEncoder, encoder

TEXTS_AT_ONCE = 64


def attribute_tokens(spans: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and which tokens cross an edge.

    spans has a row of first character and end for each token; section k reaches
    from edges[k] to edges[k + 1], and the sections cover all tokens.
    """
    first = np.searchsorted(edges, spans[:, 0], "right") - 1
    last = np.maximum(np.searchsorted(edges, spans[:, 1], "left") - 1, first)
    crossing = first != last
    section = first.copy()
    for at in np.flatnonzero(crossing):
        start, end = spans[at]
        inner = edges[first[at] : last[at] + 2].clip(start, end)
        section[at] += int(np.argmax(np.diff(inner)))
    return section, crossing


def count_section_tokens(docs: DataFrame, tokenizer: str, separator: str = r"\n") -> DataFrame:
    """Tokens of every section of docs (doc_id, text).

    Sections end after each match of `separator`, a regular expression; the last
    ends with the text. A null or empty text has one empty section. Repeated
    rows give repeated sections.

    Returns doc_id, section (from 0), start and end in characters, n_tokens and
    n_crossing (how many of them reach into another section).
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = encoder(tokenizer, SpanEncoder).spans
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                columns: list[list] = [[] for _ in range(6)]
                for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                    ends = sorted({m.end() for m in re.finditer(separator, text)} - {0, len(text)})
                    edges = np.array([0, *ends, len(text)])
                    n = len(edges) - 1
                    section, crossing = attribute_tokens(spans(text), edges)
                    for column, values in zip(columns, (
                        [doc_id] * n, range(n), edges[:-1].tolist(), edges[1:].tolist(),
                        np.bincount(section, minlength=n).tolist(), np.bincount(section[crossing], minlength=n).tolist(),
                    )):
                        column.extend(values)
                names = ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.column(0).type), *(pa.array(c, pa.int64()) for c in columns[1:])], names=names
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, section long, start long, end long, n_tokens long, n_crossing long"
    )


def line_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every line of all documents of a folder."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_section_tokens(read_table(spark, sf_dir, "documents"), tokenizer)

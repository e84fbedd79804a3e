"""Texts of a kind that makes careless patterns slow: each takes seconds here, and minutes if time grows with the square."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridiron.llm import exact_dedup, language, packing, quality, tokens


@pytest.fixture
def soon():
    start = time.monotonic()
    yield
    assert time.monotonic() - start < 30


def test_blank_lines(spark, soon):
    text = " " * 1_000_000 + "\nword\n" + "\t" * 1_000_000 + "\nword"
    row = quality.count_text(spark.createDataFrame([(1, text, "en", "a")], "doc_id long, text string, lang string, source string")).first()
    assert (row.n_words, row.n_dup_lines) == (2, 1)


@pytest.mark.parametrize("html, text", [
    ("<p>one" + "<!--" * 250_000, "one"), ("<p>one" + "<script>" * 100_000, "one"), ("one" + "<" * 1_000_000, "one" + "<" * 1_000_000),
    ("one <!-- a --> two <script>x</script > three <b\nid=1>&amp;&" + "a" * 1_000_000, "one two three &" + "a" * 1_000_000),
])
def test_broken_pages(spark, soon, html, text):
    page = spark.createDataFrame([(html,)], "html string")
    assert " ".join(page.select(language.page_texts(F.col("html"))).first()[0].split()) == text


def test_cutting_a_long_document(soon):
    windows = packing.Windows(1024, 4, 0)
    pieces = windows.add(1, 0, bytes(4 * 20_000_000), 20_000_000) + windows.rest()
    assert sum(p[2] for p in pieces) == 20_000_000


def test_a_column_named_like_an_internal_one(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "a", "z")], "doc_id long, text string, shared_id string")
    assert sorted(map(tuple, exact_dedup.drop_copies(docs).collect())) == [(1, "a", "x"), (1, "b", "y")]


def test_a_full_encoder_still_gives_the_tokenizers_ids():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most=6)
    for k in range(40):
        text = f"the word{k % 11}, the été{k % 5} of {k}\n\nthe end"
        assert encoder.encode(text) == tokens.ids_to_bytes(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert len(encoder) + len(encoder.older) <= 6


def test_memory_of_encoding_many_texts_is_bounded():
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = pa.array(["the end of a long day " * 100] * 8_000)
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        assert len({ids for ids in encoder.encode_all(texts)}) == 1
    finally:
        pa.set_memory_pool(usual)
    assert counted.max_memory() < 16_000_000


def test_packed_pieces_leave_a_task_in_small_batches():
    pieces = ((k, 0, 1024, bytes(4096), 1024, k, 0) for k in range(5_000))
    batches = list(packing._batches(pieces, packing.ARROW_PIECE))
    assert sum(b.num_rows for b in batches) == 5_000
    assert max(b.nbytes for b in batches) < 5_000_000

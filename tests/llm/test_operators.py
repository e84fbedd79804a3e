"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridiron.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    quality,
    section_tokens,
    token_files,
    toxicity,
    url_filter,
)
from gridiron.llm.range_coder import compress, decompress
from gridiron.llm.shingles import shingle_sets, sketch
from gridiron.llm.tokens import SpanEncoder, TextEncoder
from tests.compare import assert_same_rows, duck_over
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


BYTE_ENCODER, WORD_ENCODER = TextEncoder(BYTES), TextEncoder(WORDS)
BYTE_SPANS, WORD_SPANS = SpanEncoder(BYTES), SpanEncoder(WORDS)


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and very long texts, and a column named like a result's."""
    long = " ".join(prose(1, 9000))
    near = prose(2, 300)
    rows = [
        (1, long), (2, long.replace(" ", "\n", 5)), (3, " ".join(near)), (4, " ".join([*near[:-1], "other"])),
        (5, None), (6, ""), (7, "two words"), (8, "Two\twords"), (9, "two  words"), (10, " ".join(prose(3, 80))),
    ]
    return spark.createDataFrame([(i, t, "en", "a" if i % 2 else None, "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([*"ab .,'\n\té1²中_", "\x1c", "\u0301", "<|endoftext|>", "  "]), max_size=30).map("".join))
def test_encoder_equals_the_tokenizer(text):
    for encoder in (BYTE_ENCODER, WORD_ENCODER):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected
    for encoder in (BYTE_SPANS, WORD_SPANS):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).offsets
        assert list(map(tuple, encoder.spans(text).tolist())) == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*"ab .,='\n\té×1²中_", "\x85", "\u2003", "\u0338", "<|endoftext|>"]), max_size=12).map("".join)))
def test_many_texts_encoded_together_equal_the_tokenizer(texts):
    for encoder in (BYTE_ENCODER, WORD_ENCODER):
        expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts, pa.string()))] == expected


def test_a_word_is_looked_up_once_for_many_texts():
    looked_up = []

    class Watched(TextEncoder):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoded = list(Watched(WORDS).encode_all(pa.array(["one two two, two", None, "one two", ""] * 100)))
    assert encoded == [WORD_ENCODER.encode(text) for text in ["one two two, two", None, "one two", ""] * 100]
    assert sorted(looked_up) == [" two", ",", "one"]


@pytest.mark.parametrize("ids", [[], [7], [1] * 999, list(range(2000)), [2**31, 0, 2**31]])
def test_range_coder_round_trip(ids):
    block = compress(np.array(ids, np.uint32))
    assert decompress(block).tolist() == ids
    if ids:
        with pytest.raises(ValueError):
            decompress(block[:-1] + bytes([block[-1] ^ 1]))


def test_range_coder_learns_from_all_of_a_block():
    lap = np.random.default_rng(5).permutation(4000).astype(np.uint32)
    ids = np.tile(lap, 50)  # 12 bits an id by frequency alone
    block = compress(ids)
    assert (decompress(block) == ids).all()
    assert len(block) * 8 < 4 * len(ids)


def test_sketches_agree_as_sets_do():
    a = prose(4, 3000)
    sets = shingle_sets([" ".join(a), " ".join(a[:2400]), "one", ""], 1)
    rows = sketch(sets)
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.15
    assert (rows[:3] != 2**64 - 1).all() and (rows[3] == 2**64 - 1).all()


def test_exact_copies(docs, nothing):
    found = by_id(exact_dedup.mark_copies(docs))
    assert {i: r.keep_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 7, 10: 10}
    assert exact_dedup.mark_copies(nothing).count() == 0
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 3, 4, 5, 7, 8, 10]


def test_copies_among_rows_that_share_an_id(spark):
    """Repeated rows, an id with two texts, and rows without an id."""
    rows = [(1, "a b"), (1, "a b"), (2, "c"), (2, "a  b"), (3, "c"), (None, "d"), (None, "d"), (None, "c"), (4, "e")]
    docs = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in rows], SCHEMA)
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in stay.collect()) == [("a b", 1), ("c", 2), ("d", None), ("e", 4)]


def test_mix_keeps_repeated_rows_apart(spark):
    texts = [" ".join(prose(i, 70)) for i in range(3)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2])]
    docs = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in rows], SCHEMA)
    mixed = sorted(" ".join(r.text.split()) for r in mixing.mixed_texts(docs, limit=1).collect())
    assert mixed == sorted(t for _, t in rows)


def test_chunks_that_share_a_digest_stay_apart(docs):
    """A digest with three values makes different chunks clash."""
    found = by_id(exact_dedup.mark_copies(docs, lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(3))))
    assert {i: r.keep_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 7, 10: 10}


def test_exact_copies_match_sql(spark):
    folder = data_dir("sf0.001")
    duck = duck_over(folder)
    duck.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert_same_rows(exact_dedup.document_copies(spark, folder), duck, exact_dedup.DOCUMENT_COPIES_SQL)


def test_near_copies(docs, nothing):
    found = by_id(near_dedup.link_near_copies(docs))
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7, 9: 7, 10: 10}
    assert near_dedup.link_near_copies(nothing).count() == 0


def test_near_copies_of_a_chain_equal_brute_force(spark):
    """Each text differs from the next in a few words, so only neighbours are alike."""
    words, texts = prose(5, 200), []
    for i in range(60):
        words[(i * 7) % 200] = f"new{i}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in enumerate(texts)], SCHEMA)
    sets = [set(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if len(sets[i] & sets[j]) * 100 >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = by_id(near_dedup.link_near_copies(rows, 3, 85))
    assert [found[i].component_id for i in range(60)] == group


def test_token_files_and_packing(spark, docs, nothing, scratch_dir):
    encode = Tokenizer.from_file(BYTES).encode
    expected = {r.doc_id: [*encode(r.text or "").ids, 0] for r in docs.collect()}
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", BYTES, end_id=0)
    start = 0
    for row in token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, expected[row.doc_id])
        start += row.n_tokens

    pieces = packing.pack_documents(docs, BYTES, end_id=0).orderBy("doc_id", "start").collect()
    found: dict[int, bytes] = {i: b"" for i in expected}
    sequences: dict[int, list] = {}
    for p in pieces:
        assert p.start == len(found[p.doc_id]) // 4 and p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in found.items()} == expected
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert sum(sum(n for _, n in parts) < 1024 for parts in sequences.values()) <= 1
    assert packing.pack_documents(nothing, BYTES, end_id=0).count() == 0


def test_section_tokens(docs):
    spans = np.array([[0, 2], [2, 5], [5, 6], [6, 10]])
    section, crossing = section_tokens.attribute_tokens(spans, np.array([0, 4, 6, 7, 10]))
    assert section.tolist() == [0, 0, 1, 3] and crossing.tolist() == [False, True, False, True]
    total = section_tokens.count_section_tokens(docs, BYTES).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
    encode = Tokenizer.from_file(BYTES).encode
    assert {r.doc_id: r.n for r in total.collect()} == {r.doc_id: len(encode(r.text or "").ids) for r in docs.collect()}


def test_url_rules_and_list(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.org/x"), (2, "http://a.org/x/y?q"), (3, "https://b.a.org/x/y/z"), (4, "http://www.c.net/p/"),
         (5, "ftp://c.net/p#f"), (6, "c.net/p"), (7, None), (8, "http://c.net"), (8, "http://c.net")], "page_id long, url string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/y", "block"), (None, "/", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("http://c.net/p",), (None,), ("http://",), ("https:///?x",)], "url string")
    judged = [(r.page_id, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, listed).orderBy("page_id").collect()]
    assert judged == [
        (1, "org/", "allow"), (2, "a.org/x/y", "block"), (3, "a.org/x/y", "block"), (4, None, "block"), (5, None, "block"),
        (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (8, None, "allow"),
    ]


def test_mix_meets_targets(spark, nothing):
    rows = [(i, " ".join(prose(i, 400)), "en", s, "x") for i, s in enumerate([*"aaabbbbbb", *[None] * 20])]
    docs = spark.createDataFrame([*rows, (99, None, None, "a", None)], SCHEMA)
    documents, spans = mixing.mix_sources(docs)
    taken = mixing.mixed_sizes(spans, documents).toPandas()
    assert (taken.taken <= 3 * taken["size"]).all()
    by_source = taken.groupby("source_size").agg({"target": "first", "taken": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 64).all()
    assert by_source.target.sum() == pytest.approx(taken["size"].sum())
    assert mixing.mixed_texts(docs).select(F.sum(F.size(F.split("text", " +")))).first()[0] == pytest.approx(taken.taken.sum(), abs=64)
    assert mixing.mixed_texts(nothing).count() == 0


def test_permutations_map_one_to_one():
    for size in (1, 2, 5, 64, 1000):
        for key in (0, -7, 2**63):
            places = mixing.permuted(np.arange(size), size, key)
            assert sorted(places.tolist()) == list(range(size))
            assert mixing.permuted(places, size, key, back=True).tolist() == list(range(size))


def redistributed(sizes, limit=3):
    """Targets by weight: whatever is above `limit` times a source's size is shared again among the others."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        share = left / (sum(w for s, w in weights.items() if s not in full) or 1)
        over = [s for s in sources if s not in full and weights[s] * share > limit * sizes[s]]
        if not over:
            return {s: full.get(s, weights[s] * share) for s in sources}
        full |= {s: limit * sizes[s] for s in over}


@pytest.mark.parametrize("block", [7, 100, 4096])
def test_mix_takes_unbroken_runs(spark, monkeypatch, block):
    """Long and short texts of made-up words that tell where they stand."""
    monkeypatch.setattr(mixing, "BLOCK", block)
    monkeypatch.setattr(mixing, "SHARD", 9000)
    texts = {i: [f"{i}w{k}" for k in range(i * 37 % 900)] for i in range(120)}
    source = {i: ["a", "b", "c", "d", None][min(i % 7, 4)] for i in texts}
    docs = spark.createDataFrame([(i, "\n".join(t), "en", source[i], "x") for i, t in texts.items()], SCHEMA)
    mixed = mixing.mixed_texts(docs).collect()
    sizes: dict = {}
    for i, t in texts.items():
        sizes[source[i]] = sizes.get(source[i], 0) + len(t)
    taken = dict.fromkeys(sizes, 0)
    times: dict = {}
    for row in mixed:
        words = row.text.split()
        first = int(words[0].split("w")[1])
        assert words == texts[row.doc_id][first : first + len(words)]
        taken[source[row.doc_id]] += len(words)
        for word in words:
            times[word] = times.get(word, 0) + 1
    assert max(times.values()) <= 3
    assert taken == {s: pytest.approx(n, abs=0.51) for s, n in redistributed(sizes).items()}
    assert sorted(mixing.mixed_texts(docs).collect(), key=repr) == sorted(mixed, key=repr)
    if block == 4096:  # few blocks, so few documents lie across an edge
        assert sum(len(r.text.split()) < len(texts[r.doc_id]) for r in mixed) < 20


def test_quality(spark, docs, nothing):
    clean = [(i, " ".join(prose(i, 100)), "en", "a", "x") for i in range(300)]
    junk = [(900, " ".join(w + "%%%" for w in prose(9, 100)), "en", "a", "x"), (901, "a b c " * 40, "en", "a", "x"), (902, None, None, None, None)]
    found = by_id(quality.judge_quality(spark.createDataFrame([*clean, *junk], SCHEMA)))
    assert all(found[i].kept for i in range(300))
    assert not found[900].kept and not found[900].base_failed
    assert found[901].base_failed and found[901].n_repeat_words == 120 and found[902].n_words == 0
    assert quality.judge_quality(nothing).count() == 0


def test_quality_judges_small_sources_with_their_language(spark):
    """Junk that fills a small source, or has no language, is as far out as it would be in a large one."""
    clean = [(i, " ".join(prose(i, 100)), "en", "a", "x") for i in range(300)]
    junk = " ".join(w + "%%%" for w in prose(9, 100))
    odd = [(900 + i, junk, "en", "b", "x") for i in range(20)] + [(950, junk, None, "c", "x"), (951, " ".join(prose(7, 100)), None, "c", "x")]
    found = by_id(quality.judge_quality(spark.createDataFrame([*clean, *odd], SCHEMA)))
    assert [i for i, r in found.items() if not r.kept] == [*range(900, 920), 950]


def test_quality_rejects_texts_for_repetition_alone(spark):
    """45 of 100 words lie in repeated runs: below the fixed limit, but the others repeat none."""
    clean = [(i, " ".join(prose(i, 100)), "en", "a", "x") for i in range(300)]
    repeating = " ".join([*prose(900, 55), *prose(901, 3) * 15])
    found = by_id(quality.judge_quality(spark.createDataFrame([*clean, (900, repeating, "en", "a", "x")], SCHEMA)))
    assert found[900].n_repeat_words == 45 and not found[900].base_failed
    assert [i for i, r in found.items() if not r.kept] == [900]


def test_toxicity_on_held_out_labels(spark):
    rng = random.Random(6)
    insults = [f"insult{c}" for c in "abcdefgh"]  # made up for the test
    rows = [(i, " ".join([*prose(i % 50, 30), *(rng.sample(insults, 4) if i % 5 == 0 else [])]), "en", "a", "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (999, None, None, None, None), (None, " ".join(insults), "en", "a", "x")], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = by_id(toxicity.judge_toxicity(docs, labels))
    assert all(found[i].kept == (i % 5 != 0) for i in range(400, 600)) and found[999].kept
    assert toxicity.judge_toxicity(docs, labels.limit(0)).filter("kept").count() == 602
    stay = toxicity.drop_toxic(docs, labels)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == {i for i, r in found.items() if r.kept}
    assert toxicity.judge_toxicity(docs.limit(0), labels).count() == 0


def test_language_weighs_all_evidence(spark):
    texts = {"en": "the house and the garden of the king", "de": "das haus und der garten des königs"}
    known = spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 20, "text string, lang string")
    pages = [(i, f"http://{lang}.net/{i}", f"<html lang='{lang}'><p>{texts[lang]}</p></html>") for i, lang in enumerate(["en", "de"] * 20)]
    pages += [(90, "http://de.net/x", "<html></html>"), (91, None, None)]
    found = {r.page_id: r for r in language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()}
    assert [found[i].language for i in range(4)] == ["en", "de", "en", "de"]
    assert found[90].language == "de" and found[91].declared is None
    assert len(found) == 42


def test_pages_without_text_do_not_vote(spark):
    """Most pages are English; those without text name no language and take the most common one."""
    texts = {"en": "the house and the garden of the king", "de": "das haus und der garten des königs"}
    known = spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 20, "text string, lang string")
    pages = [(i, f"http://{lang}{i}.net/", f"<html lang='{lang}'><p>{texts[lang]}</p></html>") for i, lang in enumerate(["en", "en", "de"] * 20)]
    empty = [None, "<html>\n <script>das = der</script>\n <p> </p>\n</html>"]
    pages += [(100 + i, f"http://new{i % 7}.org/{i}", empty[i % 2]) for i in range(80)]
    found = language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()
    assert {(r.text_language, r.language) for r in found if r.page_id >= 100} == {(None, "en")}
    assert all(r.language == r.text_language == r.declared for r in found if r.page_id < 100)


def test_pipeline_columns(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = data_dir("sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
    assert corpus_pipeline.run(spark, folder).agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


def test_near_copies_around_several_centres_equal_brute_force(spark, monkeypatch):
    """Variants of three texts that are themselves somewhat alike; small blocks split the work."""
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    monkeypatch.setattr(near_dedup, "MEMBERS", 11)
    rng, base = random.Random(11), prose(12, 300)
    texts = []
    for centre in range(3):
        words = list(base)
        for k in range(18 * centre):
            words[(centre * 31 + k * 5) % 300] = f"centre{centre}x{k}"
        for _ in range(30):
            own = list(words)
            for k in rng.sample(range(300), rng.randrange(1, 14)):
                own[k] = f"own{rng.random()}"
            texts.append(" ".join(own))
    rng.shuffle(texts)
    sets = [set(zip(w, w[1:], w[2:])) for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) * 100 >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, t, "en", "a", "x") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(near_dedup.link_near_copies(rows, 3, 85))
    assert [found[i].component_id for i in range(len(texts))] == group
    assert 1 < len(set(group)) < len(texts)

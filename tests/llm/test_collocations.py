"""Collocations against a plain count of word tuples."""

from __future__ import annotations

import random
import re
import string
import time
from collections import Counter

import numpy as np
import pytest

from gridiron.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows, least, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    covered = {
        (lang, long[i : i + k])
        for (lang, long), a in candidates.items() for k in range(2, len(long)) for i in range(len(long) - k + 1)
        if a >= counts[lang, long[i : i + k]]
    }
    scored: dict[str, list] = {}
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) not in covered:
            cuts = []
            for k in range(1, len(phrase)):
                l, r = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
                cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in scored.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1)
    )


def invented_texts():
    """Texts made up for the test: few words, so that many phrases are frequent, with odd signs between them."""
    pick = random.Random(3)
    words = [*"abcdefghijkl", "É", "é", "Ab", "aB", "퟿", "\U0001f600", "x-y", " "]
    rows = []
    for k in range(400):
        text = "".join(pick.choices(words, [9, 5, 5, 4, *[2] * 16])[0] + pick.choice([" "] * 12 + ["\t", "  ", ". ", "\n", ",", "\r\n"]) for _ in range(pick.randrange(120)))
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return rows + [("en", "one two three four five six " * 40), ("fr", "so so so so so so " * 9), (None, None), ("en", ""), ("it", "a b")]


@pytest.mark.parametrize("least", [3, 40])
def test_finds_what_a_plain_count_finds(spark, least):
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    phrases, totals = collocations.frequent_phrases(docs, least)
    found = collocations.rank_collocations(phrases, totals, most=300).collect()
    assert sorted(map(tuple, found)) == expected(rows, least, 300)


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame(
        [("en", "a", 1, 3 * 10**10), ("en", "b", 1, 7 * 10**10), ("en", "a b", 2, 2 * 10**10)], "lang string, phrase string, size long, n long"
    )
    totals = spark.createDataFrame([("en", 10**13 + 1)], "lang string, n long")
    row = collocations.rank_collocations(phrases, totals).first()
    assert row["score"] == 1000 * 2 * 10**10 * (10**13 + 1) // (21 * 10**20)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, n long, phrase string")
    assert collocations.rank_collocations(*collocations.frequent_phrases(docs)).count() == 0


def test_a_large_trie_is_built_at_once():
    """300,000 edges made up for the test, most of them between few letters."""
    pick = np.random.default_rng(5)
    pairs = np.unique(np.minimum(pick.zipf(1.2, (700_000, 2)), 30_000), axis=0)[:300_000]
    began = time.monotonic()
    trie = collocations.Trie()
    nodes = trie.add(pairs[:, 0], pairs[:, 1])
    assert time.monotonic() - began < 5
    assert len(np.unique(nodes)) == len(pairs)
    text = np.minimum(pick.zipf(1.2, 50_000), 30_000) * (pick.random(50_000) < 0.9)
    known = dict(zip(map(tuple, pairs.tolist()), nodes.tolist()))
    assert trie.walk(text, 2).tolist() == [known.get(pair, 0) for pair in zip(text.tolist(), [*text[1:].tolist(), 0])]

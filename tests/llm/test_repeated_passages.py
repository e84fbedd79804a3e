"""Repeated passages against a plain search over word tuples."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gridiron.llm import repeated_passages


def expected(rows, window):
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    seen = Counter(tuple(w[i : i + window]) for _, w in texts for i in range(len(w) - window + 1))
    out = []
    for doc_id, words in texts:
        covered = {
            k for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for k in range(i, i + window)
        }
        kept = [w.decode() for k, w in enumerate(words) if k not in covered]
        out.append((doc_id, len(words), len(covered), " ".join(kept)))
    return sorted(out, key=repr)


def invented_texts():
    """Texts made up for the test: random words with shared passages, copies, periods and odd white space."""
    pick = random.Random(5)

    def some(n, kinds=4000):
        return " ".join(f"w{pick.randrange(kinds)}" for _ in range(n))

    passage, long_passage = some(30), some(200)
    rows = [(k, f"{some(pick.randrange(60))} {passage} {some(pick.randrange(60))}") for k in range(60)]
    rows += [(100 + k, f"{some(40)}\n{long_passage[k * 7 :]}\t {some(5)}") for k in range(8)]
    rows += [(200, long_passage), (201, long_passage), (201, long_passage), (None, long_passage), (202, long_passage.upper())]
    rows += [(300, "a " * 90), (301, "a b c " * 11), (302, None), (303, ""), (304, " \n "), (305, some(12)), (306, "x" * 100_000)]
    rows += [(307, f"{some(3000)} {passage.replace(' ', chr(11))} {some(3000)}"), (308, "né à " * 20)]
    return rows


@pytest.mark.parametrize("window", [12, 35])
@pytest.mark.parametrize("part", [2048, 4])
def test_removes_what_a_plain_search_finds(spark, monkeypatch, window, part):
    monkeypatch.setattr(repeated_passages, "PART", part)
    monkeypatch.setattr(repeated_passages, "STRINGS_AT_ONCE", part)
    rows = invented_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = repeated_passages.drop_repeated_passages(docs, window).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, window)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key string")
    assert repeated_passages.drop_repeated_passages(docs).count() == 0

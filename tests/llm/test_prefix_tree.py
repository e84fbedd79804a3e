"""The prefix tree of conversations against one built from plain tuples."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gridiron.llm import prefix_tree


def expected(rows, others=()):
    talks = defaultdict(list)
    for conv_id in others:
        talks[conv_id] = []
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(talks.items()):
        said = tuple(t[1:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
        ends[said].append(conv_id)
    out = []
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        out.append((
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), children[node],
            leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def invented_turns():
    """Turns made up for the test: conversations that begin alike, some very long, with gaps and nulls."""
    pick = random.Random(8)
    rows = []
    for conv_id in range(-3, 150):
        for turn in range(pick.choice([1, 2, 3, 5, 9, 40])):
            rows.append((conv_id, turn * pick.choice([1, 1, 700]) + turn, pick.choice(["user", None, ""]), pick.choice(["é\U0001f600", "a", "", None])))
    long = [("user", f"turn {k % 7}") for k in range(700)]
    for conv_id, cut in [(500, 700), (501, 700), (502, 256), (503, 257), (504, 16), (505, 600)]:
        rows += [(conv_id, 5 * k, *said) for k, said in enumerate(long[:cut])]
    rows += [(505, 9999, "user", "a new end"), (600, None, "user", "first"), (600, 0, "user", "second"), (601, 3, "user", "first")]
    rows += [(700 + k, 1, "user", "the same words") for k in range(300)]
    unique = {(c, t): (c, t, r, x) for c, t, r, x in rows}
    return list(unique.values())


@pytest.mark.parametrize("height", [2, 16])
def test_equals_a_tree_of_tuples(spark, monkeypatch, height):
    monkeypatch.setattr(prefix_tree, "HEIGHT", height)
    monkeypatch.setattr(prefix_tree, "IDS_AT_ONCE", 7)
    rows = invented_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    others = spark.createDataFrame([(c,) for c in (1, 9000, 9001, 9001)], "conv_id long")
    found = prefix_tree.conversation_tree(turns, others).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, (9000, 9001))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string, depth long")
    assert prefix_tree.conversation_tree(turns).count() == 0

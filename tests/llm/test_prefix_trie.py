"""The trie of conversations against nested dictionaries of turns."""

import collections
import hashlib
import random

import pytest

from tallystream.llm import prefix_trie


def expected(rows, ids=()):
    """``{(conv_id, depth): (parent's conv_id, members, children, leaves, bytes saved, digest of ends)}``."""
    turns = {i: [] for i in ids if i is not None}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {i: tuple(t[2:] for t in sorted(own)) for i, own in turns.items()}
    members = collections.defaultdict(list)
    for i in sorted(sequences):
        for depth in range(len(sequences[i]) + 1):
            members[sequences[i][:depth]].append(i)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, savings = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            savings[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    digest = lambda node: hashlib.sha256(",".join(str(i) for i in members[node] if sequences[i] == node).encode()).hexdigest()
    return {(own[0], len(node)): (members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], savings[node], digest(node))
            for node, own in members.items()}


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, depth int, path string")
    others = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_trie.conversation_trie(turns, others).collect()
    assert sorted(r.entered for r in found) == sorted({r.entered for r in found})
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in found}


def made_up_turns():
    """Made-up turns: many conversations begin alike, some are copies or beginnings of others, and some rows are odd."""
    rnd = random.Random(11)
    rows = [(i, t, ("user", "assistant")[t % 2], "hello" if t == 0 and i % 3 else rnd.choice(["yes", "né", "", "no " * 50]))
            for i in range(300) for t in range(rnd.randint(1, 6))]
    rows += [(400, t, "user", "a long one") for t in range(40)]
    rows += [(500, None, None, None), (500, 0, "user", None), (500, 0, "user", None), (501, None, "", ""), (None, 0, "user", "hello"), (-7, 3, "user", "hello")]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("short", [1 << 17, 40])
def test_trie_equals_nested_sequences(spark, monkeypatch, short):
    monkeypatch.setattr(prefix_trie, "SHORT_LIST", short)
    monkeypatch.setattr(prefix_trie, "STRETCH", 16)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 64)
    rows, ids = made_up_turns(), [900, 901, 3, None]
    assert trie(spark, rows, ids) == expected(rows, ids)


def test_large_families_are_split(spark):
    """A family with far more children than others, and one conversation without any turn."""
    rows = [(i, 0, "user", f"question {i}") for i in range(1500)] + [(i, 1, "assistant", "answer") for i in range(1500)]
    assert trie(spark, rows, [5000]) == expected(rows, [5000])


def test_no_conversations(spark):
    assert trie(spark, []) == {}
    assert trie(spark, [], [4, 2]) == expected([], [4, 2])

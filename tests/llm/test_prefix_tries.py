"""The tree of shared beginnings equals a brute-force one; the chat turns are made up for the tests."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from haulage.llm import prefix_tries
from haulage.llm.prefix_tries import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, others=()):
    turns = defaultdict(list, {key: [] for key in others})
    for key, turn, role, text in rows:
        if key is not None:
            turns[key].append((turn is not None, turn, role or "", text or ""))
    chats = {key: tuple(t[2:] for t in sorted(value)) for key, value in turns.items()}
    nodes = defaultdict(list)
    for key, chat in chats.items():
        for depth in range(len(chat) + 1):
            nodes[chat[:depth]].append(key)
    found = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes)]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(k) for k in sorted(members) if len(chats[k]) == len(path))
        found.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                   sum(len(p) == len(path) + 1 for p in below), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return found


def check(spark, folder, rows, others=None):
    named = None if others is None else spark.createDataFrame([(k,) for k in others], "conv_id long")
    found = prefix_nodes(spark.createDataFrame(rows, SCHEMA), folder, named).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(rows, others or ())


@pytest.mark.parametrize("turns_per_trie", [1, 7, 500_000])
def test_equals_brute_force(spark, scratch_dir, monkeypatch, turns_per_trie):
    monkeypatch.setattr(prefix_tries, "TURNS_PER_TRIE", turns_per_trie)
    monkeypatch.setattr(prefix_tries, "MEMBERS_PER_BLOCK", 3)
    rng = np.random.default_rng(turns_per_trie)
    rows = [(key, turn, "user" if turn % 2 == 0 else "assistant", " ".join("ab"[:int(rng.integers(3))]) + str(rng.integers(2)))
            for key in range(-20, 100) for turn in range(int(rng.integers(6)))]
    rows += [(key, turn, "user", f"common turn {turn}") for key in range(100, 130) for turn in range(key % 3 + 3)]
    check(spark, scratch_dir, rows, range(-20, 100))


def test_odd_rows(spark, scratch_dir):
    rows = [(1, None, None, None), (1, 0, "user", "a  b"), (2, 0, "", ""), (2, 1, "user", "a  b"), (3, 0, "user", "a"),
            (3, 0, "user", "a"), (None, 0, "user", "lost"), (4, 0, "user", "word " * 100_000), (5, 0, "usera", ""), (6, 0, "user", "a")]
    check(spark, scratch_dir, rows)


def test_one_long_conversation(spark, scratch_dir):
    found = prefix_nodes(spark.createDataFrame([(7, t, "user", f"t{t}") for t in range(3_000)], SCHEMA), scratch_dir)
    assert found.count() == 3_001 and found.where("n_leaves != 1 OR n_convs != 1 OR saved_tokens != 0").count() == 0


def test_no_conversations(spark, scratch_dir):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA), scratch_dir).count() == 0


def test_double_array_keeps_all_children():
    rng, trie, level, kept = np.random.default_rng(1), DoubleArray(), np.zeros(1, np.int64), []
    for _ in range(6):
        pairs = [(state, label) for state in level.tolist()
                 for label in np.unique(rng.integers(1, 5_000, int(rng.choice([0, 1, 1, 2, 5], p=[.1, .3, .3, .2, .1])) + (state == 0) * 50))]
        parents, labels = (np.array(x, np.int64) for x in zip(*pairs))
        trie.insert(parents, labels)
        kept.append((parents, labels, trie.step(parents, labels)))
        level = kept[-1][2]
    for parents, labels, states in kept:
        assert (states > 0).all() and (trie.step(parents, labels) == states).all()
    states = np.concatenate([k[2] for k in kept])
    assert len(np.unique(states)) == len(states) and (trie.step(states[:1], np.array([6_000])) == -1).all()

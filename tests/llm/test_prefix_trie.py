"""The prefix trie of conversations against a plain version, on turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from flagstone.llm import prefix_trie
from flagstone.llm.radix_tree import RadixNode, insert

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int, part string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, keys in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(keys) - 1) * len(opening[-1][1]) if opening else 0
    rows = []
    for opening, keys in members.items():
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(opening))
        parent = members[opening[:-1]][0] if opening else None
        rows.append((keys[0], len(opening), parent, len(keys), children[opening], leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("part", [1 << 20, 60])
def test_trie_equals_plain_version(spark, monkeypatch, part):
    monkeypatch.setattr(prefix_trie, "PART_BYTES", part)
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", 40 * part)
    rng = random.Random(6)
    conversations = {key: [(rng.choice("ab"), rng.choice(["", "é", "long text"])) for _ in range(rng.randint(0, 7))] for key in range(0, 600, 3)}
    conversations |= {key: [("user", "hello"), ("bot", "hi there")] for key in range(1000, 1100)}
    # One conversation has very many turns, so that it lies in more than one partition.
    conversations[700] = [("a", str(i % 11)) for i in range(300)]
    rows = [(key, turn or None, role or None, text or None, "x", 1, None) for key, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "without a conversation", None, None, None))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    keys = spark.createDataFrame([(key,) for key in [*conversations, *conversations]], "conv_id long")
    expected = plain_trie(conversations)
    assert sorted(map(tuple, prefix_trie.conversation_trie(turns, keys).collect()), key=str) == expected


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(5, None, None, None), (5, 1, "a", "xy"), (5, 1, "a", "xy")], "conv_id long, turn int, role string, text string")
    rows = prefix_trie.conversation_trie(turns).collect()
    assert sorted((r.depth, r.n_convs, r.n_children, r.saved_tokens) for r in rows) == [(0, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 1, 0, 0)]
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


def test_radix_tree_keeps_all_keys_through_its_layouts():
    rng = random.Random(1)
    keys = [bytes([a, b]) + rng.randbytes(2) for a in (0, 7, 255) for b in range(256)] + [b"", b"\x07", b"\x07\x01"]
    root = RadixNode(b"", 0, None)
    order = rng.sample(keys, len(keys)) * 2
    for owner, key in enumerate(order):
        insert(root, key, owner, True)
    found, open_ = {}, [(root, b"")]
    while open_:
        node, above = open_.pop()
        key = above + node.path
        assert node.count == sum(k.startswith(key) for k in order)
        found |= {key: node.ends} if node.ends else {}
        open_ += [(child, key) for child in node.children()]
    assert found == {key: [i for i, k in enumerate(order) if k == key] for key in keys}

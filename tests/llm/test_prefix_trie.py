"""The conversation trie against a plain one; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from tagtrends.llm import prefix_trie, queries, radix_tree


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return max(leaves, 1), saved

    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children[node]), *below(node),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def found(df):
    assert df.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    out = {}
    for c in range(-3, 400):
        turns = [("user", rng.choice(["hi", "hi", "hi", "hé", ""])) for _ in range(rng.randint(0, 6))]
        out[c] = turns + ([("bot", str(rng.random()))] if c % 3 == 0 else [])
    out[10**12] = [("user", "hi")] * 300
    return out


@pytest.mark.parametrize("range_keys", [1, 7, 20_000])
def test_matches_a_plain_trie(spark, conversations, range_keys):
    rows = [(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c, turns in conversations.items() if not turns]
    rows += [(None, 1, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, place int, role string, text string, node string")
    result = prefix_trie.conversation_trie(turns.repartition(3), range_keys)
    assert found(result) == plain_trie(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, place int, role string, text string")
    assert prefix_trie.conversation_trie(empty).count() == 0


def test_every_family_starts_alike(spark):
    """Conversations take over the first turns of their family's first one."""
    rng = random.Random(4)
    rows = [(c, None if t == 3 else t, "user" if t % 2 else None, rng.choice(["a", "b", None])) for c in range(40) if c % 7 for t in range(c % 12)]
    rows += rows[:5]
    own = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own[c].append((role or "", text or ""))
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = own.get(c - c % 5, [])[:h] + turns[h:]
    source = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert found(prefix_trie.conversation_trie(queries.shared_openings(source))) == plain_trie(rebuilt)


def test_radix_tree_holds_every_key():
    rng = random.Random(5)
    keys = sorted({bytes(rng.randrange(256 if n % 3 else 2) for _ in range(rng.randint(0, 5))) for n in range(5000)})
    tree = radix_tree.RadixTree()
    for key in rng.sample(keys, len(keys)):
        tree.insert(key, key)
    stack, seen = [(tree.root, b"")], []
    while stack:
        node, before = stack.pop()
        here = before + node.path
        if node.value is not None:
            assert node.value == here
            seen.append(here)
        assert all(node.child(below.path[0]) is below for below in node)
        stack += [(below, here) for below in node]
    assert sorted(seen) == keys

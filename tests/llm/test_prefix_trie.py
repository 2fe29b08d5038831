import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from hybridrec.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_nodes(conversations):
    """All nodes of {conv_id: [(role, text), ...]}, from every sequence of first turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return {
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node], saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, ids in members.items()
    }


def made_up(seed, count):
    """Made-up conversations that share beginnings of all lengths, with copies, a hot first turn and empty ones."""
    draw = random.Random(seed)
    out = {}
    for c in draw.sample(range(10 * count), count):
        turns = [("user", "Hello")] if draw.random() < 0.4 else []
        while draw.random() < 0.75:
            turns.append((draw.choice(["user", "assistant"]), draw.choice(["Hi", "Why?", "🙂 yes", "no", "", f"turn {draw.randrange(50)}"])))
        out[c] = turns
    return out


def report(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = pt.trie_report(spark.createDataFrame(rows, SCHEMA), ids).collect()
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r[n] for n in names) for r in found]


@pytest.mark.parametrize("seed, count", [(1, 400), (2, 30), (3, 1)])
def test_nodes_against_all_beginnings(spark, seed, count):
    conversations = made_up(seed, count)
    got = report(spark, conversations)
    assert len(got) == len(set(got)) and set(got) == plain_nodes(conversations)


def test_copies_and_one_beginning_that_all_shards_share(spark):
    long = [("user", f"line {i}") for i in range(30)]
    conversations = {c: long + [("user", str(c))] * (c % 3 == 0) for c in range(300)}
    got = report(spark, conversations)
    assert len(got) == len(set(got)) and set(got) == plain_nodes(conversations)


def test_children_find_free_slots():
    draw, trie, kept = random.Random(4), pt.DoubleArray(), {}
    nodes = [0]
    for _ in range(40):
        parents = draw.sample(nodes, min(len(nodes), 20))
        pairs = [(p, c) for p in parents for c in sorted(draw.sample(range(500), draw.choice([1, 1, 2, 9, 60])))]
        parent, code = (np.array(x) for x in zip(*pairs))
        trie.add(parent, code)
        kept |= {pair: int(trie.base[pair[0]] + pair[1]) for pair in pairs}
        nodes = [kept[pair] for pair in pairs]
    assert len(set(kept.values())) == len(kept)
    assert all(trie.base[p] + c == slot and trie.check[slot] == p for (p, c), slot in kept.items())


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 5, "user", "b"), (1, 0, "user", "a"), (2, 0, "", ""), (2, 0, "", ""), (None, 0, "user", "x"), (3, 7, "", None)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "1 AS shard", "2 AS depth")
    nodes = {(r.conv_id, r.depth): r for r in pt.prefix_trie(turns)[0].collect()}
    assert nodes.keys() == {(1, 0), (1, 1), (1, 2), (1, 3), (2, 2)}
    assert nodes[1, 0].n_convs == nodes[1, 1].n_convs == 3 and nodes[1, 1].n_children == 2
    nodes, ends = pt.prefix_trie(turns.where("false"))
    assert nodes.count() == ends.count() == 0

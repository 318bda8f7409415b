"""The conversation trie against a dictionary of all beginnings, on made-up chat turns."""

import random
from collections import Counter, defaultdict

from seisflow.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            members[tuple(turns[:k])].append(c)
    for k in members:
        children[k[:-1]] += bool(k)
    for k, own in members.items():
        words = (len(own) - 1) * len(k[-1][1].split()) if k else 0
        for j in range(len(k) + 1):
            saved[k[:j]] += words
            leaves[k[:j]] += children[k] == 0
    return sorted((min(own), len(k), min(members[k[:-1]]) if k else -1, len(own), children[k], leaves[k], saved[k])
                  for k, own in members.items())


def found(nodes):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens) for r in nodes.collect())


def made_up():
    """Chains that leave each other one turn later each, copies, long ones and common beginnings."""
    draw = random.Random(4)
    line = [("user", f"chain {i} goes on") for i in range(40)]
    conversations = {i: [*line[:i], ("assistant", f"left {i}")] for i in range(30)}
    conversations |= {100 + i: line[:20] for i in range(9)} | {200: line, 201: []}
    conversations |= {300 + i: [(draw.choice("ab"), draw.choice(["x y", "z"])) for _ in range(draw.randrange(7))]
                      for i in range(120)}
    return conversations


def rows(conversations):
    return [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]


def test_shared_beginnings(spark):
    conversations = made_up()
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = trie.shared_beginnings(spark.createDataFrame(rows(conversations), SCHEMA).repartition(3), ids)
    assert found(nodes) == plain(conversations)
    alike = defaultdict(set)
    for r in ends.collect():
        alike[r.key].add(r.conv_id)
    want = defaultdict(set)
    for c, turns in conversations.items():
        want[tuple(turns)].add(c)
    assert sorted(map(sorted, alike.values())) == sorted(map(sorted, want.values()))


def test_insertion_into_a_stored_trie(spark):
    conversations = made_up()
    paths = trie.conversation_paths(spark.createDataFrame(rows(conversations), SCHEMA)).cache()
    grown = trie.insert(trie.insert(None, paths.where("conv_id % 3 = 0")), paths.where("conv_id % 3 <> 0"))
    assert found(trie.expand(grown, paths)) == plain({c: t for c, t in conversations.items() if t})
    again = trie.insert(grown, paths)
    assert sorted(again.collect()) == sorted(grown.collect())


def test_missing_values_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, None, None, None), (1, 0, "user", "hi"), (2, 0, "", ""), (None, 0, "user", "x")],
                                  SCHEMA)
    nodes, _ = trie.shared_beginnings(turns)
    assert found(nodes) == plain({1: [("", ""), ("user", "hi")], 2: [("", "")]})
    nodes, ends = trie.shared_beginnings(turns.limit(0))
    assert nodes.count() == ends.count() == 0

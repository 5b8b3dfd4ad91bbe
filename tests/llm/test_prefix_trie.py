"""The prefix trie against one built turn by turn from made-up conversations."""

import random

from oddsbook.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int"


def brute_force(conversations):
    """Rows of the trie of ``{id: [(role, text), ...]}``."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved))
    return rows


def built(spark, rows, listed=()):
    turns = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    conversations = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in listed], "conv_id bigint"))
    trie = prefix_trie.build(conversations, turns)
    found = [tuple(r)[1:] for r in trie.nodes.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    assert len(found) == len(set(found))
    return set(found), trie


def test_trie_equals_brute_force(spark):
    rng = random.Random(4)
    conversations = {}
    for conv in range(150):
        old = conversations[rng.randrange(conv)] if conv and rng.random() < 0.8 else []
        kept = old[:rng.randint(0, len(old) + 1)]
        conversations[conv] = kept + [(rng.choice("ua"), "word " * rng.randint(0, 3)) for _ in range(rng.randint(0, 3))]
    names = dict(zip(conversations, rng.sample(range(1000), len(conversations))))
    conversations = {names[conv]: turns for conv, turns in conversations.items()}
    rows = [(c, 10 * i, role, text, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    found, trie = built(spark, rows, conversations)
    assert found == brute_force(conversations)
    ends = {}
    for r in trie.ends.collect():
        ends.setdefault(bytes(r.node), set()).add(r.conv_id)
    same = {}
    for conv, turns in conversations.items():
        same.setdefault(tuple(turns), set()).add(conv)
    assert sorted(map(sorted, ends.values())) == sorted(map(sorted, same.values()))


def test_null_and_repeated_turns(spark):
    long = "word " * 100_000
    rows = [(1, None, "u", "a", 1), (1, 2, None, None, 1), (2, 1, "u", "a", 1), (2, 1, "u", "a", 1), (3, 5, "u", long, 1),
            (None, 1, "u", "a", 1), (4, 7, "u", long, 1)]
    expected = {1: [("u", "a"), ("", "")], 2: [("u", "a")] * 2, 3: [("u", long)], 4: [("u", long)]}
    assert built(spark, rows)[0] == brute_force(expected)


def test_without_conversations_or_turns(spark):
    assert built(spark, [])[0] == set()
    assert built(spark, [], [7, 5])[0] == {(5, 0, None, 2, 0, 1, 0)}

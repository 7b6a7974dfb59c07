"""The trie of conversations against a plain dictionary of prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from salesmart.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, path string, depth int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def leaves(prefix):
        return sum(map(leaves, children[prefix])) or 1

    def saved(prefix):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        return own + sum(map(saved, children[prefix]))

    out = []
    for prefix, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((
            min(ids), len(prefix), parent, len(ids), len(children[prefix]), leaves(prefix), saved(prefix),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def found_nodes(spark, conversations, members=None):
    rows = [
        (conv_id, at, role or None, text or None, "x", 0)
        for conv_id, turns in conversations.items() for at, (role, text) in enumerate(turns)
    ]
    random.Random(1).shuffle(rows)
    return sorted(map(tuple, prefix_nodes(spark.createDataFrame(rows, SCHEMA), members).collect()), key=repr)


def test_nodes_equal_plain_prefixes(spark):
    rng = random.Random(6)
    turns = [("user", "a b"), ("bot", "a b"), ("user", "c"), ("", ""), ("bot", "")]
    conversations = {i: [rng.choice(turns) for _ in range(rng.randint(1, 9))] for i in range(400)}
    # A long row of turns that others leave at every depth, copies, and a start that most share.
    spine = [("user", f"word {i}") for i in range(40)]
    conversations |= {1000 + i: spine[:i] + [("bot", "end")] * (i % 3) for i in range(1, 41)}
    conversations |= {2000 + i: spine[:20] for i in range(300)}
    members = spark.createDataFrame([(5000,), (5001,), (1,), (None,), (5000,)], "conv_id long")
    want = plain_nodes(conversations | {5000: [], 5001: []})
    assert found_nodes(spark, conversations, members) == want


def test_few_and_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
    assert prefix_nodes(spark.createDataFrame([(None, 1, "user", "a", "x", 0)], SCHEMA)).collect() == []
    alone = {7: [("user", "a")]}
    assert found_nodes(spark, alone) == plain_nodes(alone)
    turnless = prefix_nodes(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert list(map(tuple, turnless)) == plain_nodes({3: []})


def test_turns_are_ordered_with_null_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"), (2, 6, "user", "b")]
    found = prefix_nodes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    a, b = ("user", "a"), ("user", "b")
    assert sorted(map(tuple, found), key=repr) == plain_nodes({1: [a, b], 2: [a, b, b]})

"""The conversation tree against a plain search over all beginnings. All turns are made up."""

import random
from collections import defaultdict

import pytest

from lakeworks.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, ends int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def expected(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        has_child = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        rows.add((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), sum(p[:-1] == path and len(p) > len(path) for p in below),
                  sum(p not in has_child for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), ends or None))
    return rows


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_tree_equals_plain_search(spark, block_turns):
    pick = random.Random(block_turns)
    turn = lambda: (pick.choice(["user", ""]), pick.choice(["hi", "é", "", "what is it"]))
    conversations, rows = {}, []
    for c in [*range(40), 70_000, 140_000]:
        base = conversations.get(pick.randrange(40), [])
        conversations[c] = base[:pick.randrange(12)] + [turn() for _ in range(pick.choice([0, 0, 1, 2, 5, 19]))]
        rows += [(c, None if i == 0 else i, role or None, text or None, "clash", 1) for i, (role, text) in enumerate(conversations[c])]
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "user", "without a conversation", "clash", 1)], SCHEMA).repartition(3)
    found = [tuple(r) for r in conversation_tree(turns, ids, block_turns).select(COLUMNS).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_empty_tables(spark):
    turns, ids = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(3,), (2,), (2,)], "conv_id long")
    assert conversation_tree(turns).count() == 0
    assert [tuple(r) for r in conversation_tree(turns, ids).select(COLUMNS).collect()] == [(2, 0, None, 2, 0, 1, 0, "2,3")]

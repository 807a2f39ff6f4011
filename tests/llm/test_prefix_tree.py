"""The tree of shared beginnings against one built turn by turn. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loglens.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def _plain_tree(conversations) -> Counter:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or ()]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    nodes = {}
    for path in sorted(members, key=len, reverse=True):
        below = [nodes[child] for child in children[path]]
        saved = (len(members[path]) - 1) * (len(path[-1][1]) if path else 0) + sum(node["saved"] for node in below)
        nodes[path] = {"leaves": sum(node["leaves"] for node in below) or 1, "saved": saved}
    return Counter((
        min(conv for conv, _ in members[path]), len(path), min(conv for conv, _ in members[path[:-1]]) if path else None,
        len(members[path]), len(children[path]), node["leaves"], node["saved"],
        hashlib.sha256(",".join(str(conv) for conv, ends in sorted(members[path]) if ends).encode()).hexdigest(),
    ) for path, node in nodes.items())


def _found(spark, conversations, **options) -> Counter:
    rows = [(conv, turns, "old") for conv, turns in conversations]
    return Counter(tuple(row) for row in prefix_tree(spark.createDataFrame(rows, SCHEMA), **options).collect())


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_tree_built_turn_by_turn(spark, seed):
    draw = random.Random(seed)
    texts = ["a", "b", "", None, "long " * 9]
    conversations = [(draw.randrange(-50, 400), [(draw.choice(["user", None, "assistant"]), draw.choice(texts[:2 + seed]))
                                                for _ in range(draw.choice([0, 1, 2, 3, 5, 40]))]) for _ in range(300)]
    conversations += [(1000 + i, [("user", "the same"), ("assistant", "again")]) for i in range(200)]  # fills several shards
    conversations += [(5, None), (6, []), (2000, [("user", "x")] * 300), (2001, [("user", "x")] * 299)]
    assert _found(spark, conversations, turns_per_shard=40) == _plain_tree(conversations)


def test_copies_of_one_conversation_spread_over_all_shards(spark):
    conversations = [(i, [("user", "hi"), ("assistant", "hello")]) for i in range(500)]
    assert _found(spark, conversations, turns_per_shard=50) == _plain_tree(conversations)


def test_rows_without_an_id_and_empty_tables(spark):
    assert _found(spark, [(None, [("user", "x")]), (3, None)]) == _plain_tree([(3, [])])
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0

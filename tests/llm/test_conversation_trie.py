"""The prefix trie against one built conversation by conversation."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainlens.llm import conversation_trie as t

SCHEMA = "conv_id long, depth long, role string, text string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, rows = {}, {}, {}
    for prefix in sorted(members, key=len, reverse=True):
        below = children[prefix]
        leaves[prefix] = sum(leaves[p] for p in below) or 1
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[p] for p in below)
        ending = ",".join(str(c) for c in sorted(members[prefix]) if conversations[c] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        rows[min(members[prefix]), len(prefix)] = (
            parent, len(members[prefix]), len(below), leaves[prefix], saved[prefix], hashlib.sha256(ending.encode()).hexdigest()
        )
    return rows


@pytest.mark.parametrize(("short", "stretch"), [(50_000, 1024), (20, 3)])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, short, stretch):
    """Also with lists that are merged before they are added up, and hashes in stretches."""
    monkeypatch.setattr(t, "STRETCH", stretch)
    rng = random.Random(6)
    # Made-up chats: a very common one, one very long, one without turns, and empty or missing texts.
    common = (("user", "hello"), ("assistant", "hi, é"))
    conversations = {k: common for k in range(40)} | {40: (), 41: tuple(("user", f"again {k}") for k in range(300))}
    for k in range(42, 120):
        start = rng.choice([common, common[:1], ()])
        conversations[k] = start + tuple((rng.choice(["user", ""]), rng.choice(["", "yes", "no", "a longer answer"])) for _ in range(rng.randrange(5)))
    rows = [(conv, depth, role or None, text or None) for conv, turns in conversations.items() for depth, (role, text) in enumerate(turns, 1)]
    rows += [(conv, None, None, None) for conv, turns in conversations.items() if not turns] + [(None, 1, "user", "nobody's")]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("place", F.lit("clash")).repartition(7)
    got = t.build_trie(df, short).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == plain_trie(conversations)
    assert len({(r.conv_id, r.depth) for r in got}) == len(got)


def test_no_conversations_no_nodes(spark):
    assert t.build_trie(spark.createDataFrame([], SCHEMA)).collect() == []

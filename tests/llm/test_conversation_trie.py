"""The tree of shared beginnings against one built in plain Python, on made-up turns."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from driftwood.llm import conversation_trie


def plain_trie(rows, head_id=lambda c: c, head_turns=lambda c: 0):
    own = {}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(head_id(c), [])[:head_turns(c)] + turns[head_turns(c):]) for c, turns in own.items()}
    members = {}
    for c, turns in built.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(c)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(ids) if len(built[c]) == len(node))
        found.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
                      len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_turns(seed, conversations):
    rng = random.Random(seed)
    return [(c, rng.choice([None, t, t, t]), rng.choice(["user", None]), rng.choice(["hi there", "what  is it", "", None]))
            for c in conversations for t in range(rng.choice([1, 2, 3, 5, 9]))]


def found(spark, rows, *args, **settings):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("a clashing name"))
    return sorted((tuple(r) for r in conversation_trie.conversation_trie(df, *args, **settings).collect()), key=str)


@pytest.fixture(scope="module")
def ties_in_order():
    """Rows with equal turn numbers differ in nothing here, so that their order does not matter."""
    rows = made_up_turns(3, [*range(0, 60), 8200, 8201])
    return list({(r[0], r[1]): r for r in rows}.values()) + [(None, 1, "user", "no conversation"), (7, 50, "user", "x"), (7, 50, "user", "x")]


def test_borrowed_beginnings(spark, ties_in_order):
    conv_id = F.col("conv_id")
    got = found(spark, ties_in_order, conv_id - conv_id % 20, F.crc32(conv_id.cast("string").cast("binary")) % 4)
    assert got == plain_trie(ties_in_order, lambda c: c - c % 20, lambda c: zlib.crc32(str(c).encode()) % 4)


def test_collisions_are_found_and_fingerprints_made_again(spark, ties_in_order):
    few = [r for r in ties_in_order if r[0] is not None and r[0] < 12]
    assert found(spark, few, modulus=1009) == plain_trie(few)


def test_a_long_conversation_is_cut_between_tasks(spark):
    rows = [(c, t, "user", f"word {t % 7}") for c in (5, 6) for t in range(300)] + [(1, 0, "user", "word 0")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark, rows) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_conversations(spark):
    assert found(spark, []) == []

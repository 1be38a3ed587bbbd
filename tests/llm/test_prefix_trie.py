from __future__ import annotations

import hashlib
import random

import pytest

from relframe.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_tree(chats):
    """Every beginning of every conversation, with its members."""
    members = {}
    for key, turns in chats:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((key, len(turns) == d))
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(k) for k, ends in sorted(held) if ends)
        rows.append((min(held)[0], len(node), min(members[node[:-1]])[0] if node else None, len(held),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(n: int) -> list[tuple]:
    """Invented conversations that begin alike, one of them very often."""
    rng = random.Random(n)
    texts = ["", "a", "hello", "größe", "1:x", None]
    chats = [(i, [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(6))])
             for i in range(n)]
    return [*chats, (n, None), *[(n + 1 + i, chats[3][1]) for i in range(n // 3)],
            (2 * n, [("user", str(i % 7)) for i in range(60)]), (2 * n + 1, [("user", str(i % 7)) for i in range(40)])]


@pytest.mark.parametrize("turns", [1, 7, 1 << 17])
def test_same_as_counting_every_beginning(spark, monkeypatch, turns):
    monkeypatch.setattr(prefix_trie, "SEGMENT_TURNS", turns)
    chats = made_up(90)
    got = prefix_trie.prefix_tree(spark.createDataFrame(chats, SCHEMA).repartition(5))
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                           "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_tree(chats)


def test_where_a_role_ends_counts(spark):
    chats = [(1, [("ab", "c")]), (2, [("a", "bc")]), (3, [("", "abc")])]
    assert prefix_trie.prefix_tree(spark.createDataFrame(chats, SCHEMA)).where("depth = 1").count() == 3


def test_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_tree(none).count() == 0
    row = prefix_trie.prefix_tree(spark.createDataFrame([(None, None), (5, [])], SCHEMA)).collect()
    assert [tuple(r) for r in row] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b",5").hexdigest())]

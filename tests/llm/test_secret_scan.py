"""All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from relframe.llm import secret_scan
from relframe.llm.secret_scan import BASE_RULES, RULES, Rule, trigram_query

PARTS = ["password", "Token", "API_KEY", "api-key", "passw", "secret", '"', "'", " ", ":", "=", ": ", "abcdefgh", "AKIA",
         "AKI", "A" * 12, "0123456789abcdef", "0123456789ABCDEF", "ghp_", "x" * 40, "eyJ", ".", "ß", "日本", "\n",
         "-----BEGIN RSA PRIVATE KEY-----", "https://me:", "pass@", "xoxb-", "AIza", "sk_live_", "secret=", "hunter2hunter2"]


def plain(text, rules=RULES):
    found = []
    for order, rule in enumerate(rules):
        flags = re.ASCII | (re.IGNORECASE if rule.any_case else 0)
        for m in re.finditer(rule.pattern, text or "", flags):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), order, m.end()))
    return [(rules[k].kind, a, b) for a, k, b in sorted(found)]


def test_queries():
    assert trigram_query("AKIA[A-Z0-9]+") == ("and", ("aki", "kia"))
    assert trigram_query("[0-9a-f]+") is True
    assert trigram_query("ab|cdef") is True
    assert trigram_query("(?:abc|bcd)x*") == ("or", ("abc", "bcd"))
    assert trigram_query("ab?cd") == ("or", (("and", ("abc", "bcd")), "acd"))
    assert trigram_query("(?:xyz.)+abc") == ("and", ("xyz", "abc"))
    assert trigram_query("(?:xyz.)*") is True
    assert secret_scan.trigrams(trigram_query("a[bc]{2}")) == {"abb", "abc", "acb", "acc"}


def test_same_as_searching_every_text(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(12))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(df).collect()}
    expected = {i: plain(t) for i, t in enumerate([*texts, None])}
    assert got == expected
    assert {kind for spans in expected.values() for kind, *_ in spans} >= {r.kind for r in BASE_RULES}


@pytest.mark.parametrize("pattern", ["a(?=bc)d|xyzw", "(a|b)(?:cde|)f", "[^a]bcd", "a{2,}b{3}c", "é.abc", r"\bword\d+"])
def test_no_match_is_lost(spark, pattern):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aabbcdefxyzwé1 ") for _ in range(30)) + rng.choice(["", "xyzw", "word1", "éxabc"])
             for _ in range(500)]
    rules = (Rule("any", pattern),)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    for row in secret_scan.find_secrets(df, rules).collect():
        assert [tuple(s) for s in row.secrets] == plain(texts[row.doc_id], rules)


def test_documents(docs, no_docs):
    got = secret_scan.find_secrets(docs)
    assert got.columns == ["doc_id", "secrets"] and got.count() == docs.count()
    assert secret_scan.find_secrets(no_docs).count() == 0
    text = "token=abcdefgh, https://me:pass@host"
    row = secret_scan.secret_summary(docs.limit(1).selectExpr("1 as doc_id", f"'{text}' as text")).first()
    assert (row.n_assign, row.n_access, row.n_hex) == (1, 0, 0)
    assert row.spans == "assign:0:14,url_password:16:32"

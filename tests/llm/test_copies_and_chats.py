from __future__ import annotations

import hashlib
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from relframe.llm import chat, ngram_join, streaming_dedup, url_filter


def test_exact_copies(docs, no_docs):
    decided = [(r.place.id, r.keep.id, r.group_size) for r in streaming_dedup.decide(docs).collect()]
    assert len(decided) == docs.count()
    assert (0, 1, 2) in decided and (1, 1, 2) in decided and (2, 2, 1) in decided
    assert decided.count((3, 3, 2)) == 2
    assert (4, 5, 3) in decided and (None, 5, 3) in decided  # null counts as empty
    left = streaming_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == left.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert streaming_dedup.decide(no_docs).count() == 0


def test_texts_that_share_a_digest_are_told_apart(docs):
    weak = lambda text: F.lit("same")
    decided = {(r.place.file, r.place.row): (r.keep, r.group_size)
               for r in streaming_dedup.decide(docs, digest=weak).collect()}
    expected = {(r.place.file, r.place.row): (r.keep, r.group_size) for r in streaming_dedup.decide(docs).collect()}
    assert decided == expected


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies(docs, no_docs):
    texts = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    sets = {k: shingles(t) for k, t in texts.items()}
    for row in ngram_join.similar_groups(docs).where("doc_id is not null").collect():
        assert row.n_shingles == len(sets[row.doc_id])
        linked = [k for k, s in sets.items() if s & sets[row.doc_id]
                  and 100 * len(s & sets[row.doc_id]) >= 75 * len(s | sets[row.doc_id])]
        assert row.component_id == min([*linked, row.doc_id])
    left = ngram_join.keep_one_of_each(docs)
    assert left.columns == docs.columns and left.where("doc_id in (0, 1, 2)").count() == 1
    assert left.where("doc_id = 3").count() == 1
    assert ngram_join.similar_groups(no_docs).count() == 0


def brute_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_large_blocks_and_chains(spark, monkeypatch, tmp_path):
    """Made-up texts: many near copies, a passage that others quote, and texts that only a chain
    of changes links, with blocks so small that all of them are split."""
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("uvwxyz")
    base, passage, chain = ([word() for _ in range(n)] for n in (200, 45, 120))
    texts = []
    for i in range(120):
        near = list(base)
        near[rng.randrange(200)] = f"n{i}"
        texts.append(near)
        texts.append([word() for _ in range(30)] + passage + [word() for _ in range(30)])
    for i in range(60):
        chain = chain[2:] + [word(), word()]
        texts.append(chain)
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    expected = brute_groups(texts)
    assert len(set(expected)) < 150
    path = str(tmp_path / "d")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(path)
    sent = []
    within = ngram_join.links_within

    def counted(docs, text, blocks):
        sent.append(blocks.count())
        return within(docs, text, blocks)

    monkeypatch.setattr(ngram_join, "links_within", counted)
    docs = spark.read.parquet(path)
    for block in (10, 4096):
        monkeypatch.setattr(ngram_join, "BLOCK", block)
        got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs).collect()}
        assert got == dict(enumerate(expected))
    # Near copies meet once per leader, however many they are.
    sent.clear()
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    copies = docs.where(F.col("text").rlike(" n[0-9]+ "))
    assert ngram_join.similar_groups(copies).select("component_id").distinct().count() == 1
    assert sum(sent) < 4 * copies.count()


PIECES = st.lists(st.sampled_from(["<", "[", "\\", "|", "/", "s>", "INST]", "SYS>>", "end|>", "text|>", "a", "\n"]))


def test_control_strings_are_escaped_reversibly(spark):
    cases = []

    @settings(max_examples=300, derandomize=True)
    @given(PIECES)
    def gather(parts):
        cases.append((len(cases), "".join(parts)))

    gather()
    rows = spark.createDataFrame([(i, 0, "assistant", t) for i, t in cases], "id int, turn int, role string, text string")
    made = chat.format_turns(chat.canonical(rows, "id"))
    read = made.select("id", "formatted", chat.read_turns(F.col("formatted")).alias("t"),
                       chat.read_loss(F.col("segments")).alias("loss"))
    for row in read.collect():
        text = cases[row.id][1]
        assert [tuple(t) for t in row.t] == [("assistant", text)] and row.loss == text
        inside = row.formatted[len("<|turn|>assistant<|text|>"):-len("<|end|>")]
        assert not re.search(r"<\||</?s>|\[/?INST\]|<</?SYS>>", inside)


def test_layouts_are_told_by_their_fields(spark):
    # Made-up chats in several layouts, one table.
    lines = ['{"id":1,"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
             '{"id":2,"prompt":"q","response":"a"}', '{"id":3,"instruction":"q","input":"more","output":"a"}',
             '{"id":4,"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":null}]}',
             '{"id":5,"other":1}', '{"id":6,"system":"s","prompt":"q","response":null}']
    table = spark.read.json(spark.sparkContext.parallelize(lines))
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical(table, "id").collect()}
    assert got == {1: [("user", "q"), ("assistant", "a")], 2: [("user", "q"), ("assistant", "a")],
                   3: [("user", "q\n\nmore"), ("assistant", "a")], 4: [("user", "q"), ("assistant", "")],
                   5: [], 6: [("system", "s"), ("user", "q")]}


def test_fields_of_several_layouts(spark):
    # Made-up chats.
    lines = ['{"id":1,"system":"s","conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}',
             '{"id":2,"prompt":"q","messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}',
             '{"id":3,"system":"s","messages":[{"role":"system","content":"s"},{"role":"user","content":"q"}]}',
             '{"id":4,"system":"s","instruction":"q","output":"a"}', '{"id":5,"instruction":"q","response":"a"}',
             '{"id":6,"prompt":"q","messages":[],"completion":"a"}', '{"id":7,"system":"s","messages":[]}',
             '{"id":8,"messages":[{"role":"user","content":"q"}],"conversations":[{"from":"human","value":"q"}]}']
    table = spark.read.json(spark.sparkContext.parallelize(lines))
    got = {r.id: [tuple(t) for t in r.turns] for r in chat.canonical(table, "id").collect()}
    system, both = ("system", "s"), [("user", "q"), ("assistant", "a")]
    assert got == {1: [system, *both], 2: both, 3: [system, both[0]], 4: [system, *both], 5: both, 6: both,
                   7: [system], 8: both[:1]}


def test_turn_rows_beside_other_columns(spark):
    # Made-up chats; the second is in the other layout for rows.
    rows = spark.createDataFrame([(1, 1, "assistant", "a", None, None, None), (1, 0, "user", "q", None, None, "x"),
                                  (2, None, None, None, 0, "human", "r")],
                                 'id long, turn long, role string, text string, position int, `from` string, value string')
    read = lambda df: {r.id: [tuple(t) for t in r.turns] for r in chat.canonical(df, "id").collect()}
    first = [("user", "q"), ("assistant", "a")]
    assert read(rows) == {1: first, 2: [("user", "r")]}
    for extra in ("position", "from", "value"):
        assert read(rows.where("id = 1").select("id", "turn", "role", "text", extra)) == {1: first}


def test_turn_rows(spark):
    rows = spark.createDataFrame([(1, 1, "assistant", None), (1, 0, "user", "q"), (1, 0, "user", "q"), (None, 0, None, "x")],
                                 "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars) for r in chat.formatted_chats(rows).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (3, digest("user\nq\nuser\nq\nassistant\n\n"), 0), None: (1, digest("\nx\n"), 0)}
    assert chat.formatted_chats(rows.limit(0)).count() == 0


def test_url_rules_and_model(spark):
    urls = {"https://WWW.Example.com/en/a?b": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
            "http://x.example.com/en/": ("x.example.com", "/en/", "example.com/en/", "block"),
            "http://example.com#t": ("example.com", "", None, None), "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/", "block"),
            "http://telecom/": ("telecom", "/", None, None), "no url": ("", "", None, None), None: ("", "", None, None)}
    more = [f"http://good{i}.com/fine/{i}" for i in range(60)] + [f"http://bad{i}.net/es/spam{i}" for i in range(60)]
    more += ["http://good.org/fine/7", "http://bad.org/es/spam7"]
    pages = spark.createDataFrame(list(enumerate([*urls, *more])), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(got) == pages.count()
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert (got[len(got) - 2].verdict, got[len(got) - 1].verdict) == ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def plain_log_probability(text, learned):
    """Mean log probability of each character of ``text`` after up to four, given texts with counts."""
    def count(part, ends_before):
        total = 0
        for known, n in learned.items():
            spelled = url_filter.START + known
            stop = len(spelled) - ends_before
            total += n * sum(spelled[:i].endswith(part) for i in range(len(url_filter.START) + 1 - ends_before, stop + 1))
        return total

    spelled, total = url_filter.START + text, 0.0
    for i in range(len(url_filter.START), len(spelled)):
        p = 1 / url_filter.ALPHABET
        for k in range(url_filter.ORDER + 1):
            seen, context = count(spelled[i - k:i + 1], 0), count(spelled[i - k:i], 1)
            p = (seen + url_filter.SMOOTHING * p) / (context + url_filter.SMOOTHING)
        total += math.log(p)
    return total / len(text)


def test_url_scores_equal_a_plain_model(spark):
    # Made-up hosts and paths, with how often they were allowed and blocked.
    rows = [("a.com/news", 3, 0), ("a.com/new", 1, 0), ("b.net/spam", 0, 2), ("b.net/news", 0, 1), ("c.org/spans", 0, 0),
            ("", 4, 1), ("aaaaaaa", 1, 1)]
    got = url_filter.score_texts(spark.createDataFrame(rows, "text string, allowed long, blocked long")).collect()
    allowed, blocked = ({t: r[k] for t, *r in rows if t} for k in (0, 1))
    assert len(got) == len(rows)
    for row in got:
        expected = plain_log_probability(row.text, allowed) - plain_log_probability(row.text, blocked) if row.text else 0.0
        assert abs(row.score - expected) < 1e-9

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from relframe.llm import language_cnn, quality_rules, toxicity
from relframe.llm.measures import MEASURES, with_measures

from .conftest import prose


def plain_measures(text):
    text = text or ""
    find = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
    words, seen, dup = find(text), set(), 0
    for line in filter(find, text.split("\n")):
        dup += line in seen
        seen.add(line)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(again)


def test_measures_equal_plain_python(docs, no_docs, spark, sf0001):
    for df in (docs, spark.read.parquet(f"{sf0001}/documents.parquet")):
        for row in with_measures(df.select("text")).collect():
            assert tuple(row[m] for m in MEASURES) == plain_measures(row.text)
    assert with_measures(no_docs).count() == 0


def test_outliers_of_a_source_are_rejected(spark, tmp_path):
    usual = [(i, prose(i, 80 + i % 50), "en", "a") for i in range(150)]
    broken = [(1000, "***&&& " * 3 + " ".join(f"w{i}%%%" for i in range(90)), "en", "a"), (1001, None, None, None),
              (1002, prose(7, 9), "en", "a"), (1003, "same five words come again " * 20, "en", "a")]
    path = str(tmp_path / "d")
    spark.createDataFrame(usual + broken, "doc_id long, text string, lang string, source string").write.parquet(path)
    docs = spark.read.parquet(path)
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.quality_verdicts(docs).collect()}
    assert [got[i] for i in (1000, 1001, 1002, 1003)] == [(False, False), (True, False), (True, False), (True, False)]
    assert all(got[i] == (False, True) for i in range(150))
    assert quality_rules.keep_good(docs).count() == 150


def test_copies_of_one_text_do_not_make_others_outliers(spark, tmp_path):
    # Invented texts: ten in eleven documents are copies of one with short words.
    copy = " ".join("ab cd ef gh ij kl mn op qr st uv wx yz".split()[i * i % 13] + str(i) for i in range(90))
    usual = [(i, prose(i, 80 + i % 50), "en", "ab"[i % 2]) for i in range(300)]
    copies = [(1000 + i, copy, "en", "ab"[i % 2]) for i in range(3000)]
    path = str(tmp_path / "d")
    spark.createDataFrame(usual + copies, "doc_id long, text string, lang string, source string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert quality_rules.keep_good(docs).where("doc_id < 1000").count() == 300
    verdicts = quality_rules.quality_verdicts(docs)
    assert verdicts.count() == 3300 and verdicts.where("doc_id < 1000 and kept").count() == 300


def plain_estimate(x, rng):
    """The smallest determinant over many starts at single rows, and its mean."""
    best = (np.inf, None)
    for _ in range(40):
        mean, inverse = x[rng.integers(len(x))], np.diag(1 / np.square(quality_rules.SPREAD))
        for _ in range(10):
            off = x - mean
            near = x[np.argsort(np.einsum("ni,ij,nj->n", off, inverse, off))[:int(len(x) * quality_rules.CLOSEST)]]
            spread = np.cov(near.T, bias=True) * quality_rules.WIDEN + np.diag(np.square(quality_rules.SPREAD))
            mean, inverse = near.mean(0), np.linalg.inv(spread)
        best = min(best, (np.linalg.slogdet(spread)[1], mean.tolist()))
    return best


def test_estimates_withstand_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(2)
    # Invented measures: a fifth of the texts has long words and many symbols and repeats.
    n = 2_000
    words = rng.integers(100, 800, n)
    bad = np.arange(n) % 5 == 0
    chars = words * np.where(bad, 9, rng.normal(5, 0.1, n))
    columns = [range(n), words, chars, chars * np.where(bad, 0.05, 0), np.where(bad, 12, 0),
               words * np.where(bad, 0.15, rng.uniform(0, 0.01, n))]
    measured = spark.createDataFrame(list(zip(*[np.asarray(c).astype(int).tolist() for c in columns])),
                                     "text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    measured = measured.selectExpr("*", "'en' as lang", "'s' as source")
    model = quality_rules.estimates(measured).where("key like '2 %'").first()
    x = np.array([list(r) for r in measured.select(*quality_rules.statistics()).collect()])
    determinant, mean = plain_estimate(x, rng)
    assert abs(-np.linalg.slogdet(np.array(model.inverse[:16]).reshape(4, 4))[1] - determinant) < 0.2
    assert np.abs((np.array(model["mean"]) - mean) / quality_rules.SPREAD).max() < 0.1
    kept = {r.text_hash for r in quality_rules.judge(measured, quality_rules.models_by_group(measured)).where("kept").collect()}
    assert kept == set(np.flatnonzero(~bad).tolist())


def test_unknown_languages_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    texts = ["La mattina seguente il ragazzo uscì di casa prima dell'alba e si avviò lungo la strada del villaggio.",
             "Утром мальчик вышел из дома и пошёл по дороге в деревню, где его ждали друзья.",
             "Następnego ranka chłopiec wyszedł z domu przed świtem i ruszył drogą prowadzącą do wsi.",
             "翌朝、少年は夜明け前に家を出て、村へ続く道を歩き始めた。古い教会の近くで友人たちが待っていた。"]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(texts)], docs.schema)
    kept = language_cnn.keep_known(docs.unionByName(more))
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * docs.where("text rlike '\\\\p{L}'").count()


def test_quality_of_odd_tables(docs, no_docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 1, 3)").count() == 4
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_language_on_held_out_texts(spark, sf001, docs, no_docs):
    found = language_cnn.document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95
    network = language_cnn.fit_languages(docs)
    got = {r.doc_id: r.lang_pred for r in language_cnn.with_language(docs.select("doc_id", "text"), network).collect()}
    assert all(got[i] == "und" for i in (4, 5, 6, 13)) and got[0] in ("en", "de")
    kept = language_cnn.keep_known(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (4, 5, 6, 13)").count() == 0
    assert language_cnn.keep_known(no_docs).count() == 0


def test_texts_stay_when_no_language_is_labelled(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_cnn.keep_known(unlabelled)
    assert kept.columns == docs.columns
    assert kept.count() == docs.where("text rlike '\\\\p{L}'").count() > 0
    assert kept.where("text is null or doc_id in (4, 5, 6, 13)").count() == 0


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    # Invented texts, two of them with many copies.
    texts = [(prose(i, 90, lang), lang) for lang in ("en", "de") for i in range(40)]
    rows = texts + [texts[0]] * 400 + [texts[1]] * 400
    learned = []
    monkeypatch.setattr(language_cnn.ByteNetwork, "fit", lambda self, batch, labels: learned.extend(labels))
    language_cnn.fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert [learned.count(k) for k in (0, 1)] == [20 * language_cnn.WINDOWS_PER_TEXT] * 2


def test_toxicity_on_held_out_labels(spark, sf001, docs, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.groupBy("toxic", "predicted").count().collect()}
    # A few texts are labelled toxic without a toxic word, which nobody could predict.
    assert counts.get((1, 1), 0) >= 0.7 * (counts.get((1, 1), 0) + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.03 * counts[0, 0]
    none = toxicity.learn(docs, labels.limit(0))
    assert {r.score for r in toxicity.with_toxicity(docs.select("doc_id", "text"), none).collect()} == {0.0}
    assert toxicity.with_toxicity(no_docs.select("text"), none).count() == 0


def test_folding_and_exceptions():
    # Made-up insults in disguise.
    assert toxicity.fold("1d10t") == toxicity.fold("IDIOT") == toxicity.fold("іdіоt") == toxicity.fold("ídiot")
    lexicon = toxicity.Lexicon({toxicity.fold(w).strip(): 4.0 for w in ("trash", "idiot")}, curve=(1.0, 1.0, -3.0), fitted=True)
    found = toxicity.measure(pa.array(["a trash can", "you trash", "idiot idiot", "", None]), lexicon.automaton())
    assert (found[:, 0] > 0).tolist() == [False, True, True, False, False]


def plain_weight(text, lexicon):
    """Looks at every word with every entry; the text is folded already."""
    words = text.split()
    spared = {i + k for phrase in lexicon.exceptions for n in [len(phrase.split())]
              for i in range(len(words)) if words[i:i + n] == phrase.split() for k in range(n)}
    return sum(max([lexicon.weights.get(w, 0), *[x for b, x in lexicon.beginnings.items() if w.startswith(b)]])
               for i, w in enumerate(words) if i not in spared)


def test_matches_equal_a_plain_search():
    # Invented words: entries that begin alike, and phrases that share a word.
    lexicon = toxicity.Lexicon({"abab": 2.0, "ba": 1.0, "abba": 5.0}, ("ba abab", "abab b", "a ba a"),
                               beginnings={"aba": 1.5, "ab": 0.5, "bab": 3.0})
    rng = np.random.default_rng(4)
    texts = [" ".join("".join(rng.choice(list("ab"), rng.integers(1, 5))) for _ in range(30)) for _ in range(200)]
    automaton = lexicon.automaton()
    for text in texts:
        assert np.isclose(sum(toxicity.toxic_words(f" {text} ", automaton).values()), plain_weight(text, lexicon))
    found = toxicity.measure(pa.array(texts), automaton)[:, 0]
    assert np.allclose(found, [np.log1p(plain_weight(t, lexicon)) for t in texts])


def test_other_forms_and_harmless_phrases_are_learned(spark):
    # Made-up insult "grumpel" in several forms; "grumpel bird" is a harmless animal.
    toxic = [f"{prose(i, 20)} grumpel{'abcdefgh'[i % 8]} {prose(i + 500, 5)}" for i in range(80)]
    clean = [prose(1000 + i, 25) + (" the grumpela bird sings" if i % 8 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 80) as toxic")
    lexicon = toxicity.learn(docs, labels)
    assert "grumpei" in lexicon.beginnings and "grump" not in lexicon.beginnings
    assert "grumpeia bird" in lexicon.exceptions and not any("grumpeib" in e for e in lexicon.exceptions)
    asked = ["you grumpels are here", "a grumpela bird is here", "nothing of the kind"]
    scores = toxicity.scores(toxicity.measure(pa.array(asked), lexicon.automaton()), lexicon)
    assert scores[0] > 0.7 and scores[1] == scores[2] < 0.3


def test_network_equals_plain_loops():
    network = language_cnn.ByteNetwork(["de", "en"], seed=3)
    texts = ["über den Fluß", "the river", "x" * 300]
    batch, owner, _ = language_cnn.windows(pa.array(texts))
    vectors, filters, offset, last, last_offset = network.p
    for row, got in zip(batch, network.shares(batch)):
        best = []
        for f in range(filters.shape[1]):
            width = language_cnn.WIDTHS[f // language_cnn.FILTERS]
            weights = filters[:width * language_cnn.VECTOR, f].reshape(width, -1)
            best.append(max(sum(vectors[row[i + k]] @ weights[k] for k in range(width))
                            for i in range(len(row) - max(language_cnn.WIDTHS) + 1)))
        answer = np.exp(np.maximum(np.array(best) + offset, 0) @ last + last_offset)
        assert np.allclose(got, answer / answer.sum(), atol=1e-4)
    assert owner.tolist() == [0, 1, 2, 2]

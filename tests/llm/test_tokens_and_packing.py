from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from relframe.llm import bin_completion, id_matrices, transducer
from relframe.llm.pieces import token_pieces
from relframe.llm.tokens import default_tokenizer, tokenizer

PATH = default_tokenizer()


def library_ids(text):
    return tokenizer(PATH).library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_librarys():
    texts = ["Don't I'LL 'S a_b 3.14$ ***", "İstanbul Σας ÀÉ", "a\x1cb c é", "x" * 300, None, "",
             "<|endoftext|>a <|startoftext|>", "é" * 40, "\U0001F600 ok\r\nnext"]
    ids, counts = tokenizer(PATH).encode(pa.array(texts))
    for text, own in zip(texts, np.split(ids, np.cumsum(counts)[:-1])):
        assert own.tolist() == library_ids(text)


def test_automaton_finds_exactly_its_words(tmp_path):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))).encode() for _ in range(200)})
    path = transducer.compile_words(words, [np.array([i, i + 1]) for i in range(len(words))])
    assert len(path["final"]) < sum(map(len, words)) / 2  # suffixes are shared
    (tmp_path / "lexicon").write_bytes(transducer.packed(path))
    lexicon = transducer.Lexicon(str(tmp_path / "lexicon"))
    asked = [*words, b"d", b"abcabcabc", b""]
    found = lexicon.find(pa.array([w.decode() for w in asked]))
    assert found.tolist() == [words.index(w) if w in words else -1 for w in asked]


def test_encode_and_decode(spark, docs, no_docs):
    lexicon = transducer.compile_lexicon(spark, transducer.frequent_words(docs, PATH, most=20), PATH)
    both = transducer.decode(transducer.encode(docs, PATH, lexicon), PATH)
    expected = Counter()
    for row in docs.collect():
        ids = library_ids(row.text)
        expected[row.doc_id, tuple(ids), tokenizer(PATH).library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded)
                   for r in both.collect()) == expected
    empty = transducer.compile_lexicon(spark, transducer.frequent_words(no_docs, PATH), PATH)
    assert transducer.encode(no_docs, PATH, empty).count() == 0


def test_only_frequent_words_reach_the_driver(spark):
    # Invented words: the first occurs once, the next twice, and so on, in many partitions.
    names = [a + b for a in "bcdfgh" for b in "aeiouyaeio"]
    names = [f"{n}{'x' * (k % 10 > 5)}" for k, n in enumerate(names)]
    texts = [(i, " ".join(names[i:])) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(20)
    words = transducer.frequent_words(docs, PATH, most=10)
    assert 5 <= len(words) <= 10 and all(n in "".join(words) for n in names[-4:])
    tied = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert transducer.frequent_words(tied, PATH, most=2) == []


def fewest(lengths, capacity):
    best = [len(lengths)]

    def go(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + lengths[i] <= capacity:
                go(i + 1, [*bins[:j], bins[j] + lengths[i], *bins[j + 1:]])
        go(i + 1, [*bins, lengths[i]])

    go(0, [])
    return best[0]


def test_bin_completion_is_optimal_on_small_sets():
    rng = random.Random(1)
    for _ in range(120):
        lengths = sorted((rng.randint(15, 70) for _ in range(rng.randint(1, 11))), reverse=True)
        bins = bin_completion.complete_bins(lengths, 100)
        assert sorted(s for b in bins for s in b) == sorted(lengths)
        assert max(map(sum, bins)) <= 100 and len(bins) == fewest(lengths, 100)


def test_bin_completion_reaches_sequences_that_best_fit_filled_well():
    lengths = [1400, 1396, 1300] * 600
    bins = bin_completion.complete_bins(lengths, 4096)
    assert len(bins) == 600 and {sum(b) for b in bins} == {4096}
    assert sorted(s for b in bins for s in b) == sorted(lengths)


def test_packing_places_every_piece_without_gaps(docs, no_docs):
    packed = bin_completion.pack(token_pieces(docs, PATH, 256, 1), 256).collect()
    places, held = defaultdict(list), defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
        held[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        parts = sorted(p for i, p in enumerate(sorted(held[row.doc_id])) if row.doc_id != 3 or i % 2 == 0)
        assert [t for _, _, ids in parts for t in ids] == [*library_ids(row.text), 1]
    assert bin_completion.pack(token_pieces(no_docs, PATH, 256, 1), 256).count() == 0


@pytest.mark.parametrize("capacity", [64, 4096])
def test_id_matrix_gives_back_every_document(docs, no_docs, capacity):
    held = defaultdict(list)
    for r in id_matrices.id_matrix(docs, PATH, capacity).collect():
        ids = np.frombuffer(r.input_ids, "<u4")
        assert len(ids) == capacity and r.segment_ends[0] == 0 and r.position_resets == r.segment_ends[:-1]
        for doc, piece, a, b in zip(r.doc_ids, r.pieces, r.segment_ends, r.segment_ends[1:]):
            held[doc].append((piece, ids[a:b].tolist()))
    for row in docs.where("doc_id is not null and doc_id != 3").collect():
        assert [t for _, ids in sorted(held[row.doc_id]) for t in ids] == [*library_ids(row.text), 1]
    assert id_matrices.id_matrix(no_docs, PATH).count() == 0


def test_rows_that_wait_are_limited(spark, monkeypatch):
    monkeypatch.setattr(id_matrices, "GATHER_TOKENS", 2_000)
    monkeypatch.setattr(id_matrices, "MOST_WAITING", 500)
    waited = []
    place = id_matrices.place
    monkeypatch.setattr(id_matrices, "place", lambda lengths, capacity: waited.append(int(lengths.sum())) or place(lengths, capacity))
    monkeypatch.setattr("relframe.llm.pieces.ENCODE_BYTES", 1_000)
    # Two texts never fit in one row.
    batch = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(["word " * 60] * 400)], ["doc_id", "text"])

    class Docs:
        schema = spark.createDataFrame([], "doc_id long, text string").schema

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return list(run(iter([batch])))

    monkeypatch.setattr(id_matrices.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    made = id_matrices.id_matrix(Docs(), PATH, 100)
    assert sorted(d for b in made for row in b.column("doc_ids").to_pylist() for d in row) == list(range(400))
    assert len(waited) > 5 and max(waited) < 2_000 + 500 + 1_000


def test_room_tree_equals_a_plain_search():
    rng = np.random.default_rng(5)
    for capacity in (7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        rooms = []
        for piece in sorted(range(300), key=lambda i: -lengths[i]):
            fits = [room for room in rooms if room >= lengths[piece]]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - lengths[piece])
        rows = id_matrices.place(lengths, capacity)
        assert sorted(capacity - lengths[r].sum() for r in rows) == sorted(rooms)
        assert sorted(piece for r in rows for piece in r) == list(range(300))

"""Language identification with a convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Every byte has a small vector; filters that
span two, three and four bytes slide over them, the strongest answer of each filter in the
window is kept, and a softmax over these gives the languages' shares.  A text's prediction is
the mean over all its windows, weighted by their lengths, so whole texts count.

The network is fitted in numpy on windows from a sample of the labelled texts, at most
``SAMPLE`` different ones for each language however large the corpus is.  Prediction runs in Arrow batches.
A null text, or one without a letter, is ``und`` with score 0, and so is every text if there
is no labelled one to learn from.

The network knows no other languages than those it learned and always picks one.  So a text
can also be held against the sequences of three letters seen in the sample of its predicted
language.  How many of them are usual there is measured on every fifth text of the sample,
which is left out of the sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import table_path
from .files import unused
from .text import slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 4
SAMPLE = 1_500
WINDOWS_PER_TEXT = 3
PASSES = 6
BATCH = 64
UNKNOWN = "und"
# A text is in no known language if it has so many sequences of three letters and knows fewer
# than this part of what nearly all texts of its predicted language know.
LEAST_SEQUENCES = 20
LEAST_KNOWN = 0.75
SLOTS = 1 << 17
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive windows of all texts, padded with zero bytes; the text each belongs to,
    and its length.  An empty text has one empty window."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(1, np.uint8)
    sizes = np.diff(offsets)
    per_text = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(texts)), per_text)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = offsets[owner] + number * WINDOW
    lengths = np.minimum(WINDOW, offsets[owner + 1] - starts)
    at = starts[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < lengths[:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0), owner, lengths


def letter_sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each three neighbouring letters, of either case, and the text that they are in."""
    batch, owner, _ = windows(texts)
    data = batch.astype(np.uint32) | (((batch >= 65) & (batch <= 90)) * np.uint32(32))
    letters = LETTER[batch]
    row, at = np.nonzero(letters[:, :-2] & letters[:, 1:-1] & letters[:, 2:])
    code = data[row, at] << np.uint32(16) | data[row, at + 1] << np.uint32(8) | data[row, at + 2]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1), owner[row]


def known_part(seen: np.ndarray, texts: pa.Array, lang: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each text's letter sequences that ``seen`` has for its language, and their number."""
    slot, owner = letter_sequences(texts)
    n = np.bincount(owner, minlength=len(texts))
    return np.bincount(owner, seen[lang[owner], slot], len(texts)) / np.maximum(n, 1), n


class ByteNetwork:
    """Byte vectors, filters of several widths, max pooling and softmax."""

    def __init__(self, classes: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        span, filters = max(WIDTHS), FILTERS * len(WIDTHS)
        self.classes = classes
        # Narrower filters have zeros at the end, so one product serves all widths.
        self.mask = np.zeros((span, VECTOR, filters), np.float32)
        for k, width in enumerate(WIDTHS):
            self.mask[:width, :, k * FILTERS:(k + 1) * FILTERS] = 1
        self.mask = self.mask.reshape(span * VECTOR, filters)
        self.p = [rng.normal(0, 0.5, (256, VECTOR)), rng.normal(0, 0.3, self.mask.shape) * self.mask,
                  np.zeros(filters), rng.normal(0, 0.1, (filters, len(classes))), np.zeros(len(classes))]
        self.p = [x.astype(np.float32) for x in self.p]
        self.seen, self.least_known = np.zeros((len(classes), SLOTS), bool), 0.0

    def note_sequences(self, texts: pa.Array, labels: np.ndarray, apart: np.ndarray) -> None:
        """Learn which letter sequences each language has, and how many texts ``apart`` know."""
        slot, owner = letter_sequences(texts)
        learned = ~apart[owner]
        self.seen[labels[owner[learned]], slot[learned]] = True
        known, n = known_part(self.seen, texts, labels)
        known = known[apart & (n >= LEAST_SEQUENCES)]
        self.least_known = LEAST_KNOWN * float(np.quantile(known, 0.01)) if len(known) else 0.0

    def _patches(self, batch: np.ndarray) -> np.ndarray:
        vectors = self.p[0][batch]
        span = max(WIDTHS)
        steps = batch.shape[1] - span + 1
        return np.concatenate([vectors[:, k:k + steps] for k in range(span)], 2)

    def shares(self, batch: np.ndarray) -> np.ndarray:
        """Each class's probability for each window."""
        out = []
        for at in range(0, len(batch), BATCH):
            answers = self._patches(batch[at:at + BATCH]) @ self.p[1]
            out.append(np.maximum(answers.max(1) + self.p[2], 0) @ self.p[3] + self.p[4])
        return softmax(np.concatenate(out))

    def fit(self, batch: np.ndarray, labels: np.ndarray, passes: int = PASSES, rate: float = 0.01) -> None:
        rng = np.random.default_rng(1)
        first, second = [np.zeros_like(x) for x in self.p], [np.zeros_like(x) for x in self.p]
        weight = len(labels) / np.bincount(labels, minlength=len(self.classes)).clip(1) / len(self.classes)
        step, total = 0, passes * -(-len(batch) // BATCH)
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(batch)), -(-len(batch) // BATCH)):
                step += 1
                for x, g, a, b in zip(self.p, self._slopes(batch[rows], labels[rows], weight), first, second):
                    a += 0.1 * (g - a)
                    b += 0.01 * (g * g - b)
                    fast = rate * (1 - step / (total + 1))
                    x -= fast * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-6)

    def _slopes(self, batch: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted cross entropy; only each filter's best place has one."""
        patches = self._patches(batch)
        answers = patches @ self.p[1]
        best = answers.argmax(1)
        top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + self.p[2]
        pooled = np.maximum(top, 0)
        wrong = softmax(pooled @ self.p[3] + self.p[4])
        wrong[np.arange(len(labels)), labels] -= 1
        wrong *= (weight[labels] / len(labels))[:, None]
        back = (wrong @ self.p[3].T) * (top > 0)
        taken = np.take_along_axis(patches, best[:, :, None], 1)
        on_filters = np.einsum("bf,bfk->kf", back, taken) * self.mask
        on_patches = back[:, :, None] * self.p[1].T
        on_vectors = np.zeros_like(self.p[0])
        for k in range(max(WIDTHS)):
            at = np.take_along_axis(batch, best + k, 1)
            np.add.at(on_vectors, at, on_patches[:, :, k * VECTOR:(k + 1) * VECTOR])
        return [on_vectors, on_filters, back.sum(0), pooled.T @ wrong, wrong.sum(0)]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample: int = SAMPLE) -> ByteNetwork | None:
    """Learn from at most ``sample`` different texts of each language, picked by hash from all."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text rlike '\\\\p{L}' and lang is not null").withColumn("hash", F.xxhash64("text"))
    counts = {r.lang: r["count"] for r in
              labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for name, n in counts.items():
        # Somewhat more than needed, as the number under a share of the hashes varies.
        share = F.when(F.col("lang") == name, 1.2 * sample / n).otherwise(share)
    # Windows start anywhere in the text, also where the hash of text and number says.
    start = lambda k: 1 + F.pmod(F.xxhash64("text", k), F.greatest(F.char_length("text") - WINDOW // 2, F.lit(1)))
    parts = F.transform(F.sequence(F.lit(1), F.lit(WINDOWS_PER_TEXT)),
                        lambda k: F.substring("text", start(k).cast("int"), F.lit(WINDOW)))
    place = F.pmod("hash", F.lit(1 << 40))
    picked = labelled.where(place < share * (1 << 40)).select("lang", "hash", parts.alias("parts")).distinct()
    number = F.row_number().over(Window.partitionBy("lang").orderBy(place, "hash"))
    rows = (picked.withColumn("number", number).where(F.col("number") <= sample)
            .select("lang", (F.col("number") % 5 == 0).alias("apart"), F.explode("parts").alias("part")).toPandas())
    rows = rows.sort_values(["lang", "part"])
    classes = sorted(counts)
    network = ByteNetwork(classes)
    batch, owner, _ = windows(pa.array(rows["part"]))
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(first):
        labels = np.searchsorted(classes, rows["lang"].to_numpy(str))
        network.fit(batch[first], labels)
        network.note_sequences(pa.array(rows["part"]), labels, rows["apart"].to_numpy(bool))
    return network


def predict(network: ByteNetwork | None, texts: pa.Array, strict: bool = False) -> tuple[pa.Array, np.ndarray]:
    """Language and score of each text; with ``strict``, ``und`` also for texts unlike all
    that was learned."""
    if network is None or not len(texts):
        return pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts))
    batch, owner, lengths = windows(texts)
    shares = network.shares(batch) * np.maximum(lengths, 1)[:, None]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    shares = np.add.reduceat(shares, first, 0)
    shares /= shares.sum(1, keepdims=True)
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if strict:
        part, n = known_part(network.seen, texts, shares.argmax(1))
        known = known & ((n < LEAST_SEQUENCES) | (part >= network.least_known))
    lang = pa.array(network.classes).take(pa.array(shares.argmax(1)))
    score = np.where(known, shares.max(1), 0.0)
    return pc.if_else(pa.array(known), lang, UNKNOWN), score.clip(0, 1)


def with_language(docs: DataFrame, network: ByteNetwork | None, text: str = "text",
                  lang: str = "lang_pred", score: str = "score", strict: bool = False) -> DataFrame:
    """Add the predicted language and its score, as :func:`predict` gives them."""
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(lang, T.StringType()),
                           T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(at)):
                found, sure = predict(network, texts, strict)
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, found, pa.array(sure, pa.float64())],
                                                 schema.names)

    return docs.mapInArrow(run, schema)


def keep_known(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without the texts in no language that the labels in ``lang`` teach.  If they
    teach none, every text with a letter stays."""
    network = fit_languages(docs, text, lang)
    if network is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found, score = unused(docs, "_found"), unused(docs, "_score")
    named = with_language(docs, network, text, found, score, strict=True)
    return named.where(F.col(found) != UNKNOWN).select(*docs.columns)


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row is kept from learning: a fixed part of all, by checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is never learned from."""
    docs = spark.read.parquet(table_path(root, "documents"))
    apart = held_out("doc_id", 4, 2)
    network = fit_languages(docs.where(~apart))
    return with_language(docs.select("doc_id", apart.alias("held_out"), "text"), network).drop("text")

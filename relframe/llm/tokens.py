"""Token ids of whole batches of texts, equal to those of the ``tokenizers`` library.

The tokenizer files meant here cut texts at white space and punctuation, fold case and
merge byte pairs up to the end of a word.  White space never reaches a token, so a batch
is cut at spaces, each distinct piece is encoded once, and the ids are put back by
position.  Plain pieces (Latin letters, digits, punctuation) are merged here, many words
at a time; any other piece goes to the library itself.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Longer words are left to the library, whose merging does not slow down with length.
LONGEST = 48
PLAIN = r"^[\n\t!-~À-ÖØ-öø-ÿ]*$"
SMALL = "".join(c for c in map(chr, range(0x100)) if c.islower() and c not in "ªµº")
MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairTable:
    """Merge ranks and results by pair of ids, in a hash table of numpy arrays."""

    SIZE = 1 << 19

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray):
        keys = left.astype(np.int64) << 20 | right
        self.keys = np.full(self.SIZE + 64, -1, np.int64)
        self.values = np.zeros(self.SIZE + 64, np.int64)
        waiting, ranks = keys, np.arange(len(keys))
        self.probes = 0
        while len(waiting):  # each pass puts what finds its next place free
            at = self._place(waiting) + self.probes
            free = self.keys[at] < 0
            _, firsts = np.unique(np.where(free, at, -1 - np.arange(len(at))), return_index=True)
            put = firsts[free[firsts]]
            self.keys[at[put]] = waiting[put]
            self.values[at[put]] = ranks[put] << 20 | made[ranks[put]]
            stay = np.ones(len(waiting), bool)
            stay[put] = False
            waiting, ranks = waiting[stay], ranks[stay]
            self.probes += 1

    def _place(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(45)).astype(np.int64)

    def look(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """rank << 20 | merged id for each pair, or ``NONE``."""
        keys = (left.astype(np.int64) << 20 | right).ravel()
        at = self._place(keys)
        found = np.where(self.keys[at] == keys, self.values[at], NONE)
        open_ = np.flatnonzero((found == NONE) & (self.keys[at] >= 0))
        for k in range(1, self.probes):
            if not len(open_):
                break
            here = self.keys[at[open_] + k]
            hit = here == keys[open_]
            found[open_[hit]] = self.values[at[open_[hit]] + k]
            open_ = open_[~hit & (here >= 0)]
        return found.reshape(left.shape)


NONE = np.int64(1) << 50


class WordTokenizer:
    """Encodes and decodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        vocabulary, merges = held["model"]["vocab"], held["model"]["merges"]
        self.specials = [t["content"] for t in held["added_tokens"]]
        self.end = held["model"]["end_of_word_suffix"]
        pattern = next(p["pattern"]["Regex"] for p in held["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.split = regex.compile(pattern)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.pairs = PairTable(ids[:, 0], ids[:, 1], ids[:, 2])
        letters = byte_letters()
        self.inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int32)
        self.last = np.array([vocabulary[letters[b] + self.end] for b in range(256)], np.int32)
        strings = [""] * (max(max(vocabulary.values()), *(t["id"] for t in held["added_tokens"])) + 1)
        for token, i in vocabulary.items():
            strings[i] = token
        for token in held["added_tokens"]:
            strings[token["id"]] = token["content"]
        self.strings = pa.array(strings)

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words of at most ``LONGEST`` bytes: all ids, and counts per word."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8) if len(words) else np.zeros(0, np.uint8)
        sizes = np.diff(offsets)
        counts = np.zeros(len(words), np.int64)
        order = np.argsort(sizes, kind="stable")
        rows_done, ids_done = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            length = int(sizes[rows[0]]) if len(rows) else 0
            for part in np.array_split(rows, len(rows) * length // 400_000 + 1) if length else []:
                spell = data[offsets[part][:, None] + np.arange(length)]
                ids = self.inner[spell]
                ids[:, -1] = self.last[spell[:, -1]]
                for of, made in self._merged(ids):
                    counts[part[of]] = made.shape[1]
                    rows_done.append(part[of])
                    ids_done.append(made)
        starts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(counts, out=starts[1:])
        out = np.zeros(starts[-1], np.int32)
        for rows, made in zip(rows_done, ids_done):
            out[starts[rows][:, None] + np.arange(made.shape[1])] = made
        return out, counts

    def _merged(self, ids: np.ndarray):
        """Merge the pair of lowest rank in every row until none is left.

        Yields the numbers of finished rows with their ids; rows of one call are equally
        long, and each pass shortens every row that is left by one.
        """
        of = np.arange(len(ids))
        if ids.shape[1] > 1:
            found = self.pairs.look(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1 and len(of):
            best = found.argmin(1)
            rows = np.arange(len(of))
            value = found[rows, best]
            over = value == NONE
            if over.any():
                yield of[over], ids[over]
                more = ~over
                of, ids, found, best, value = of[more], ids[more], found[more], best[more], value[more]
                rows = np.arange(len(of))
            width = ids.shape[1]
            keep = np.arange(width - 1)
            ids = np.take_along_axis(ids, keep + (keep > best[:, None]), 1)
            ids[rows, best] = value & 0xFFFFF
            if width == 2:
                break
            keep = np.arange(width - 2)
            found = np.take_along_axis(found, keep + (keep >= best[:, None]), 1)
            right = best < width - 2
            found[rows[right], best[right]] = self.pairs.look(
                ids[rows[right], best[right]], ids[rows[right], best[right] + 1])
            left = best > 0
            found[rows[left], best[left] - 1] = self.pairs.look(
                ids[rows[left], best[left] - 1], ids[rows[left], best[left]])
        if len(of):
            yield of, ids

    def words_of(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Cut distinct pieces into words: the words, words per piece, and which pieces
        must go to the library instead (their count is 0)."""
        plain = pc.match_substring_regex(pieces, PLAIN)
        for special in self.specials:
            plain = pc.and_(plain, pc.invert(pc.match_substring(pieces, special)))
        lowered = pc.utf8_lower(pieces).cast(pa.large_string())
        # Most pieces are letters, then perhaps a run of punctuation, which is one word.
        head, tail = pc.utf8_rtrim(lowered, MARKS), pc.utf8_ltrim(lowered, SMALL)
        sizes = [pc.binary_length(x).to_numpy(zero_copy_only=False) for x in (lowered, head, tail)]
        plain = plain.to_numpy(zero_copy_only=False)
        simple = plain & (sizes[1] + sizes[2] == sizes[0]) & (np.maximum(*sizes[1:]) <= LONGEST)
        has_head, has_tail = simple & (sizes[1] > 0), simple & (sizes[2] > 0)
        counts = has_head.astype(np.int64) + has_tail
        rest = np.flatnonzero(plain & ~simple)
        find, library, cut = self.split.findall, ~plain, []
        for row, text in zip(rest.tolist(), lowered.take(pa.array(rest)).to_pylist()):
            words = find(text)
            if max(map(len, words), default=0) * 2 > LONGEST:
                library[row] = True
            else:
                counts[row] = len(words)
                cut.extend(words)
        starts = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=starts[1:])
        source = np.full(starts[-1], -1, np.int64)
        source[starts[:-1][has_head]] = np.flatnonzero(has_head)
        source[starts[1:][has_tail] - 1] = len(pieces) + np.flatnonzero(has_tail)
        source[source < 0] = 2 * len(pieces) + np.arange(len(cut))
        both = pa.concat_arrays([head, tail, pa.array(cut, pa.large_string())])
        return both.take(pa.array(source)), counts, np.flatnonzero(library)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words (all ids, and counts per word)."""
        return self.merge(words)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces without spaces (all ids, and counts per piece)."""
        words, per_piece, library = self.words_of(pieces)
        coded = words.dictionary_encode()
        ids, sizes = self.encode_words(coded.dictionary)
        ids, sizes = gather(ids, sizes, coded.indices.to_numpy())
        owner = np.repeat(np.arange(len(pieces)), per_piece)
        counts = np.bincount(owner, sizes, len(pieces)).astype(np.int64)
        if len(library):
            own = [np.array(e.ids, np.int32) for e in self.library.encode_batch(
                pieces.take(pa.array(library)).to_pylist(), add_special_tokens=False)]
            counts[library] = [len(x) for x in own]
            starts = np.cumsum(counts) - counts
            out = np.zeros(counts.sum(), np.int32)
            fixed = np.zeros(len(out), bool)
            for row, made in zip(library, own):
                out[starts[row]:starts[row] + len(made)] = made
                fixed[starts[row]:starts[row] + len(made)] = True
            out[~fixed] = ids
            ids = out
        return ids, counts

    def count_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The distinct words of texts that need no help of the library, and how often
        each occurs."""
        pieces = pc.value_counts(pc.list_flatten(pieces_of(texts)))
        words, per_piece, _ = self.words_of(pieces.field("values"))
        coded = words.dictionary_encode()
        times = np.repeat(pieces.field("counts").to_numpy(), per_piece)
        counts = np.bincount(coded.indices.to_numpy(), times, len(coded.dictionary))
        return coded.dictionary, counts.astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one after the other, and their count per text."""
        parts = pieces_of(texts)
        per_text = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        coded = pc.list_flatten(parts).dictionary_encode()
        ids, sizes = self.encode_pieces(coded.dictionary)
        ids, sizes = gather(ids, sizes, coded.indices.to_numpy())
        total = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=total[1:])
        limits = np.zeros(len(per_text) + 1, np.int64)
        np.cumsum(per_text, out=limits[1:])
        return ids, np.diff(total[limits])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each run of ids, as the library writes it: tokens set apart by spaces."""
        offsets = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(counts, out=offsets[1:])
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), self.strings.take(pa.array(ids)))
        return pc.binary_join(lists, " ")


def pieces_of(texts: pa.Array) -> pa.Array:
    """Each text cut at spaces and line feeds; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


def gather(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` (``sizes`` long) in another order, repeats allowed."""
    starts = np.cumsum(sizes) - sizes
    taken = sizes[order]
    shift = starts[order] - (np.cumsum(taken) - taken)
    return values[np.repeat(shift, taken) + np.arange(taken.sum())], taken


_loaded: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once per Python process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

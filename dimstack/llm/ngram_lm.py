"""A bigram language model in a log-frequency Bloom filter.

Word and word-pair counts of the training texts are rounded down to levels on a
logarithmic scale, and a Bloom filter gets one entry for each level up to a
gram's own. A count is read by asking for level after level until one is missing.
Probabilities mix those of pairs and single words.

The filter is cut into parts by gram hash, and their number grows with the texts.
No worker holds more than one part: slices of texts send each part their distinct
grams and get back the levels, so every gram is in the model at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import WIDE_SLICE_BYTES, mix, texts_of, whole_groups
from dimstack.sources.warehouse import new_run_dir, stage

LEVEL_BASE = 1.5
PROBES = 4
BITS_PER_ENTRY = 10
PART_BYTES = 16 << 20
"""Text for each part of the filter."""
PAIR_WEIGHT = 0.15
"""Share of the pair model in a probability."""

END = np.uint64(0x5851F42D4C957F2D)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every row's word hashes with the end token after them, and where each row starts."""
    texts = texts_of(column, fold_case=True)
    return np.insert(texts.hashes, texts.words[1:], END), texts.words + np.arange(len(texts.words))


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    before[offsets[:-1]] = END
    return mix(before * np.uint64(0x2545F4914F6CDD1D) + tokens)


def _level(n: np.ndarray) -> np.ndarray:
    return np.where(n > 0, 1 + np.floor(np.log(np.maximum(n, 1)) / math.log(LEVEL_BASE) + 1e-9), 0).astype(np.uint8)


def level_count(levels: np.ndarray) -> np.ndarray:
    """The count that a level stands for: the middle of the whole numbers that it holds; 0 for level 0."""
    low = np.ceil(LEVEL_BASE ** (np.maximum(levels, 1) - 1.0) - 1e-6)
    high = np.maximum(low, np.ceil(LEVEL_BASE ** np.maximum(levels, 1.0) - 1e-6) - 1)
    return np.where(levels > 0, (low + high) / 2, 0.0)


def _places(grams: np.ndarray, level: int | np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Bit by bit, the places within its part that an entry sets."""
    x = mix(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    step = (x >> np.uint64(32)) | np.uint64(1)
    for i in range(PROBES):
        yield (x + np.uint64(i) * step) % np.uint64(bits)


class LogFrequencyFilter:
    """A Bloom filter that gives back the levels of the grams it was made of."""

    def __init__(self, grams: np.ndarray, levels: np.ndarray):
        self.held = np.zeros(max(1024, int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for place in _places(grams[levels >= level], level, len(self.held)):
                self.held[place.astype(np.int64)] = True

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each gram, 0 if it has none."""
        found = np.zeros(len(grams), np.uint8)
        left, level = np.arange(len(grams)), 1
        while len(left):
            there = np.ones(len(left), bool)
            for place in _places(grams[left], level, len(self.held)):
                there &= self.held[place.astype(np.int64)]
            left = left[there]
            found[left] = level
            level += 1
        return found


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """All rows of one key at a time, of rows sorted by it."""
    for part in whole_groups(batches, key):
        keys = part[key].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            yield part.slice(start, end - start)


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of the values between each two edges."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))])


def _joined(column: pa.Array, kind: type | str) -> tuple[np.ndarray, np.ndarray]:
    """What _cut has cut, and the edges."""
    pieces = column.to_pylist()
    edges = np.cumsum([0, *map(len, pieces)]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(pieces), kind), edges


def _short(grams: np.ndarray) -> np.ndarray:
    """The upper six bytes of each hash. Pairs that these confuse are far fewer than those that the filter does."""
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).view("V6").ravel()


def _long(grams: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(grams), 8), np.uint8)
    whole[:, 2:] = grams.view(np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _add_up(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams, their total counts, and where each given gram stands among them."""
    distinct, which = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(which, n, minlength=len(distinct)).astype(np.int64), which


def _read_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part and slice, exact counts and levels of its words and levels of its pairs.

    A part's first row also has the part's share of the tokens, words and rounded counts.
    """
    for group in _groups(batches, "part"):
        (words, word_at), (pairs, pair_at) = _joined(group["words"], np.uint64), _joined(group["pairs"], "V6")
        words, word_n, word_of = _add_up(words, _joined(group["word_n"], np.uint32)[0])
        pairs, pair_n, pair_of = _add_up(_long(pairs), _joined(group["pair_n"], np.uint32)[0])
        levels = _level(word_n)
        held = LogFrequencyFilter(np.concatenate([words, pairs]), np.concatenate([levels, _level(pair_n)]))
        first = np.arange(len(group)) == 0
        yield pa.RecordBatch.from_arrays(
            [group["slice"], group["part"], _cut(word_n[word_of], word_at), _cut(held.levels(words)[word_of], word_at),
             _cut(held.levels(pairs)[pair_of], pair_at), pa.array(first * word_n.sum()), pa.array(first * (word_n > 0).sum()),
             pa.array(first * level_count(levels.astype(np.int64)).sum())],
            ["slice", "part", "exact", "single", "pair", "tokens", "vocabulary", "rounded"])


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. A text's
    tokens are its words, letter case ignored, and one end; ``n_known`` of them occur
    in training texts. ``base_score`` is that of single words with exact counts and
    half a count added to each, ``score`` that of the model. Null texts count as
    empty. An empty table gives an empty result; without training texts every
    token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(train, F.lit(False)).alias("train"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    # By content, so that a slice has the same texts whenever it is put together.
    texts = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // WIDE_SLICE_BYTES)))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "slice"):
            tokens, offsets = _tokens(group["text"])
            learnt = np.repeat(group["train"].to_numpy(zero_copy_only=False), np.diff(offsets))
            columns = []
            for found, packed in ((tokens, np.asarray), (_pairs(tokens, offsets), _short)):
                distinct, n, _ = _add_up(found, learnt)
                part = (distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)  # rises with the hash
                edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                columns += [_cut(packed(distinct), edges), _cut(n.astype(np.uint32), edges)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts)), pa.array(np.full(parts, group["slice"][0].as_py())), *columns],
                ["part", "slice", "words", "word_n", "pairs", "pair_n"])

    levels = stage(texts.repartition("slice").sortWithinPartitions("slice")
                   .mapInArrow(grams, "part long, slice long, words binary, word_n binary, pairs binary, pair_n binary")
                   .repartition("part").sortWithinPartitions("part")
                   .mapInArrow(_read_levels, "slice long, part long, exact binary, single binary, pair binary, "
                                             "tokens long, vocabulary long, rounded double"),
                   f"{new_run_dir(spark, 'ngram-lm')}/levels")
    train_tokens, vocabulary, rounded = (x or 0 for x in levels.agg(
        F.sum("tokens"), F.sum("vocabulary"), F.sum("rounded")).first())
    unseen = 0.5 * (vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "slice"):
            n = int(np.searchsorted(group["part"].to_numpy(), 0))
            own, read = group.slice(0, n), group.slice(n)
            tokens, offsets = _tokens(own["text"])
            distinct, which = np.unique(tokens, return_inverse=True)
            pair_of = np.unique(_pairs(tokens, offsets), return_inverse=True)[1]
            exact = _joined(read["exact"], np.int64)[0]
            single = level_count(_joined(read["single"], np.uint8)[0].astype(np.int64))
            pair = level_count(_joined(read["pair"], np.uint8)[0].astype(np.int64))[pair_of]

            count = single[which]
            before = np.concatenate([[0.0], count[:-1]])
            before[offsets[:-1]] = single[np.searchsorted(distinct, END)]
            alone = (count + 0.5) / (rounded + unseen)
            follows = np.minimum(1, np.divide(pair, before, out=np.zeros(len(pair)), where=before > 0))
            chance = np.log10(np.where(before > 0, PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone, alone))
            base = np.log10((exact + 0.5) / (train_tokens + unseen))[which]
            yield pa.RecordBatch.from_arrays(
                [own["doc_id"], pa.array(np.diff(offsets)), pa.array(np.add.reduceat((exact > 0)[which].astype(np.int64), offsets[:-1])),
                 pa.array(np.full(n, train_tokens, np.int64)), pa.array(np.add.reduceat(base, offsets[:-1])),
                 pa.array(np.add.reduceat(chance, offsets[:-1]))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (texts.select("slice", F.lit(-1).cast("long").alias("part"), "doc_id", "text")
            .unionByName(levels.select("slice", "part", "exact", "single", "pair"), allowMissingColumns=True)
            .repartition("slice").sortWithinPartitions("slice", "part")
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))

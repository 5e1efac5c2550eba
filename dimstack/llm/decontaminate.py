"""Benchmark items found in training texts by BM25 with block-max pruning.

The benchmark is small and becomes an inverted index whose postings lie in blocks
of items, with the largest weight of every term kept for the whole index and for
each block. Every passage of every text is a query. Passages whose terms can't
reach the threshold even at their largest weights are skipped, then blocks that
can't, and only what remains is scored in full. A hit counts as a leak when the
passage holds the item's question and its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import distinct, shingle_hashes, slices, texts_of

THRESHOLD = 0.6
"""Least BM25 score of a passage, as a share of what the item's own text would score."""
OVERLAP = 0.75
"""Least share of the question's five-word shingles, and of the answer's words, that the passage must hold."""
ANSWER_WORDS = 4
"""An item's last words are taken as its answer where it isn't given apart."""
BLOCK = 16
PART_BYTES = 8 << 20
"""Text in one index. A larger benchmark makes more of them, each searched in a step of its own."""
K1, B = 1.2, 0.75


class Bm25Index:
    """Postings of the items' words, cut into blocks of BLOCK items, with weights scaled so that an item scores 1 itself."""

    def __init__(self, ids: list[int], column: pa.Array):
        texts = texts_of(column, fold_case=True)
        sizes = np.diff(texts.words)
        self.ids, self.window = np.array(ids, np.int64), int(max(2, sizes.max(initial=0)))
        item = np.repeat(np.arange(len(ids)), sizes)
        self.terms, term = np.unique(texts.hashes, return_inverse=True)
        pairs, tf = np.unique(term * len(ids) + item, return_counts=True)
        self.post_term, self.post_item = np.divmod(pairs, max(1, len(ids)))
        df = np.bincount(self.post_term, minlength=len(self.terms))
        idf = np.log1p((len(ids) - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes / max(1.0, sizes.mean() if len(sizes) else 1.0))
        weight = idf[self.post_term] * tf * (K1 + 1) / (tf + norm[self.post_item])
        self.weight = weight / np.bincount(self.post_item, weight, minlength=len(ids))[self.post_item]
        self.starts = np.searchsorted(self.post_term, np.arange(len(self.terms) + 1))
        self.top = np.maximum.reduceat(self.weight, self.starts[:-1]) if len(self.terms) else self.weight
        self.blocks = -(-len(ids) // BLOCK)
        keys = self.post_term * self.blocks + self.post_item // BLOCK
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.block_term, self.block_id = np.divmod(keys[firsts], max(1, self.blocks))
        self.block_top = np.maximum.reduceat(self.weight, firsts) if len(firsts) else self.weight
        self.block_starts = np.searchsorted(self.block_term, np.arange(len(self.terms) + 1))

        # What verification compares: each item's question as shingles, its answer as words.
        shingles, offsets = texts.windows(5, short=True)
        self.items = []
        for i in range(len(ids)):
            words = texts.hashes[texts.words[i] : texts.words[i + 1]]
            own = shingles[offsets[i] : offsets[i + 1]]
            question = own[: max(1, len(own) - ANSWER_WORDS)]
            self.items.append((min(5, len(words)), np.unique(question), np.unique(words[-ANSWER_WORDS:])))

    def search(self, passage: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """All (passage, item) with a score of THRESHOLD or more, given the distinct terms of n passages."""
        able = np.bincount(passage, self.top[term], minlength=n) >= THRESHOLD
        passage, term = passage[able[passage]], term[able[passage]]
        # By block: add up the largest weights that each block has for the passage's terms.
        at, counts = expand(self.block_starts, term)
        cells = np.repeat(passage * self.blocks, counts) + self.block_id[at]
        may_hold = np.bincount(cells, self.block_top[at], minlength=n * self.blocks) >= THRESHOLD
        left = may_hold.reshape(n, -1).any(1)[passage] if self.blocks else np.zeros(len(passage), bool)
        passage, term = passage[left], term[left]
        # In full: the postings of the blocks that are left.
        at, counts = expand(self.starts, term)
        owner, item = np.repeat(passage, counts), self.post_item[at]
        held = may_hold[owner * self.blocks + item // BLOCK]
        found, which = np.unique(owner[held] * len(self.ids) + item[held], return_inverse=True)
        found = found[np.bincount(which, self.weight[at[held]], minlength=len(found)) >= THRESHOLD]
        return np.divmod(found, max(1, len(self.ids)))


def expand(starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all entries of the lists ``which``, one list after another, and each list's length."""
    counts = starts[which + 1] - starts[which]
    ends = np.cumsum(counts)
    return np.repeat(starts[which] - ends + counts, counts) + np.arange(counts.sum()), counts


def _leaks(index: Bm25Index, column: pa.Array) -> Iterator[tuple[int, int]]:
    """(row, item number) of every verified leak."""
    texts = texts_of(column, fold_case=True)
    if not len(texts.starts) or not len(index.terms):
        return
    place = np.searchsorted(index.terms, texts.hashes)
    place[place == len(index.terms)] = 0
    at = np.flatnonzero(index.terms[place] == texts.hashes)
    term, row = place[at], np.searchsorted(texts.words, at, "right") - 1
    # Passages of two item lengths that start every item length: one holds any copied item whole.
    per_row = np.diff(texts.words) // index.window + 1
    first = np.cumsum(per_row) - per_row
    step = (at - texts.words[row]) // index.window + first[row]
    before = step > first[row]
    passage, term = np.concatenate([step, step[before] - 1]), np.concatenate([term, term[before]])
    able = np.bincount(passage, index.top[term], minlength=per_row.sum()) >= THRESHOLD
    pairs = distinct(passage[able[passage]] * len(index.terms) + term[able[passage]])
    passages, items = index.search(*np.divmod(pairs, len(index.terms)), per_row.sum())
    for p, item in zip(passages.tolist(), items.tolist()):
        r = int(np.searchsorted(first, p, "right")) - 1
        start = (p - first[r]) * index.window
        n, question, answer = index.items[item]
        words = texts.hashes[texts.words[r] + start : min(texts.words[r + 1], texts.words[r] + start + 2 * index.window)]
        if np.isin(question, shingle_hashes(words, min(n, len(words)))).mean() >= OVERLAP and np.isin(answer, words).mean() >= OVERLAP:
            yield r, item


def _indexes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[Broadcast[Bm25Index]]:
    """The benchmark's index in parts of about PART_BYTES of text, each sent to the workers by itself."""
    rows = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    ids, texts, held = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        held += len(row["text"])
        if held > PART_BYTES:
            yield benchmark.sparkSession.sparkContext.broadcast(Bm25Index(ids, pa.array(texts, pa.string())))
            ids, texts, held = [], [], 0
    yield benchmark.sparkSession.sparkContext.broadcast(Bm25Index(ids, pa.array(texts, pa.string())))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """``doc_id, item_ids``: every document that holds benchmark items, with the sorted distinct items.

    Letter case is ignored. Null and empty texts hold nothing, and items without a
    word or an id are found nowhere. An item of under five words is found where
    all its words stand in a row. Rows that share an id are one document. Either
    table may be empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def search(index: Broadcast[Bm25Index]) -> DataFrame:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (s for b in batches for s in slices(b)):
                hits = list(_leaks(index.value, part["text"]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array([row for row, _ in hits], pa.int64())),
                     pa.array([int(index.value.ids[item]) for _, item in hits], pa.int64())], ["doc_id", "item_id"])
        return texts.mapInArrow(found, "doc_id long, item_id long")

    hits = reduce(DataFrame.unionByName, map(search, _indexes(benchmark, item_col, text_col)))
    return hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    place = docs.columns.index(text_col)

    def without(left: DataFrame, index: Broadcast[Bm25Index]) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (s for b in batches for s in slices(b, place)):
                kept = np.ones(len(part), bool)
                kept[[row for row, _ in _leaks(index.value, part.column(place))]] = False
                yield part.filter(pa.array(kept))
        return left.mapInArrow(clean, docs.schema)

    return reduce(without, _indexes(benchmark, item_col, text_col), docs)

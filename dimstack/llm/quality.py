"""Quality rules as a short-circuit cascade.

Each rule looks at texts and says which to reject. A bounded sample shows what a
rule costs and how much it rejects; rules then run in falling order of rejections
per second, each only on the texts that all earlier ones kept. The order changes
the cost, never the verdict, since a text is kept only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import SPACE, Texts, slices, texts_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

SAMPLE_ROWS = 500
"""Texts that the costs and rejection rates are measured on."""

Rule = Callable[[Texts], np.ndarray]
"""Takes texts, returns True for each to reject."""


def _per_row(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Number of True flags between each two row bounds."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[rows])


def word_count(texts: Texts) -> np.ndarray:
    return np.diff(texts.words)


def word_chars(texts: Texts) -> np.ndarray:
    """Code points that stand in words."""
    return _per_row(~SPACE[texts.data] & (texts.data & 0xC0 != 0x80), texts.rows)


def symbols(texts: Texts) -> np.ndarray:
    """Characters that mark up text or separate fields rather than belong to prose."""
    return _per_row(SYMBOLS[texts.data], texts.rows)


def _seen_before(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """True where an equal value stands earlier in the same row."""
    order = np.lexsort((values, row))
    again = np.zeros(len(values), bool)
    again[order[1:]] = (values[order[1:]] == values[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    return again


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    edge = np.zeros(len(texts.data) + 1, bool)
    edge[np.flatnonzero(texts.data == 10) + 1] = edge[texts.rows] = True
    starts = np.flatnonzero(edge)
    starts, ends = starts[:-1], starts[1:].copy()
    ends -= texts.data[ends - 1] == 10
    wordy = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[wordy], ends[wordy]
    row = np.searchsorted(texts.rows, starts, "right") - 1
    again = _seen_before(texts.hash_spans(starts, ends), row)
    return np.bincount(row[again], minlength=len(texts.rows) - 1)


def repeated_words(texts: Texts, n: int = 3) -> np.ndarray:
    """Words in any n-word window that its text has twice or more, the first included."""
    windows, offsets = texts.windows(n)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((windows, row))
    same = (windows[order[1:]] == windows[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = (np.arange(len(windows)) + (texts.words[:-1] - offsets[:-1])[row])[twice]
    covered = np.zeros(len(texts.starts), bool)
    for i in range(n):
        covered[at + i] = True
    return _per_row(covered, texts.words)


RULES: dict[str, Rule] = {
    "few words": lambda t: word_count(t) < 50,
    "repeats itself": lambda t: 100 * repeated_words(t) > 50 * word_count(t),
    "symbols instead of prose": lambda t: 10 * symbols(t) > word_count(t),
    "words too short or long": lambda t: (word_chars(t) < 2 * word_count(t)) | (word_chars(t) > 20 * word_count(t)),
    "same lines again": lambda t: duplicate_lines(t) * 10 > word_count(t),
}


def plan_cascade(docs: DataFrame, rules: dict[str, Rule], text_col: str = "text",
                 sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules in falling order of rejections per second, measured on some texts."""
    rows = docs.select(F.col(text_col).alias("text")).sample(0.05, seed=1).limit(sample_rows).collect()
    sample = pa.array([r["text"] for r in rows], pa.string())
    worth = {}
    for name, rule in rules.items():
        texts, began = texts_of(sample), time.perf_counter()
        rejected = int(rule(texts).sum())
        worth[name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=worth.get, reverse=True)


def cascade(column: pa.Array, rules: list[Rule]) -> np.ndarray:
    """True for each text that no rule rejects; a rejected text costs no further rule anything."""
    left = np.arange(len(column))
    for rule in rules:
        if len(left):
            left = left[~rule(texts_of(column.take(pa.array(left))))]
    kept = np.zeros(len(column), bool)
    kept[left] = True
    return kept


def keep_good(docs: DataFrame, rules: dict[str, Rule] | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns.

    A null or empty text has no words and is rejected by the standard rules.
    Equal rows fare alike. An empty table stays empty.
    """
    rules = RULES if rules is None else rules
    ordered = [rules[name] for name in plan_cascade(docs, rules, text_col)]
    place = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                yield part.filter(pa.array(cascade(part.column(place), ordered)))

    return docs.mapInArrow(kept, docs.schema)


def quality_report(docs: DataFrame, rules: dict[str, Rule] | None = None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Measures and verdict of every text: one row per row of ``docs``.

    ``base_failed`` marks texts of under 50 words or with over half of the words in
    repeated three-word windows; ``kept`` is false for these, else the cascade's
    verdict. A null text counts as empty.
    """
    rules = RULES if rules is None else rules
    ordered = [rules[name] for name in plan_cascade(docs, rules, text_col)]
    counts = {"n_words": word_count, "word_chars": word_chars, "n_symbols": symbols,
              "n_dup_lines": duplicate_lines, "n_repeat_words": repeated_words}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            texts = texts_of(part["text"])
            found = {name: count(texts).astype(np.int64) for name, count in counts.items()}
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            passed = np.flatnonzero(~failed)
            kept = np.zeros(len(failed), bool)
            kept[passed] = cascade(part["text"].take(pa.array(passed)), ordered)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], **found, "base_failed": failed, "kept": kept})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(report, "doc_id long, " + ", ".join(f"{c} long" for c in counts)
                            + ", base_failed boolean, kept boolean")

"""Language identification by unigram models over a fixed vocabulary of word pieces.

A word can be cut into pieces in many ways. Its probability in a language is the
sum over all of them, which a forward pass from character to character adds up
without listing any. Piece probabilities are fitted by expectation maximisation
on a bounded sample of texts per language; whole texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import WIDE_SLICE_BYTES, Texts, slices, texts_of

LONGEST_PIECE = 8
"""Longest piece in bytes."""
ROUNDS = 3
SAMPLE_PER_LANGUAGE = 400
"""Texts of each language that the model is fitted on at most."""
OTHER_BYTE = 1e-7
"""Probability of a byte that no piece explains."""
UNKNOWN = "und"


def read_pieces(path: str) -> list[bytes]:
    """Distinct pieces of a vocabulary file in lower case, without word marks, control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    held = SentencePieceProcessor(model_file=path)
    pieces = (held.id_to_piece(i).replace("▁", "").encode().lower() for i in range(held.get_piece_size())
              if not (held.is_control(i) or held.is_unknown(i) or held.is_byte(i)))
    return sorted({p for p in pieces if 0 < len(p) <= LONGEST_PIECE})


class PieceTable:
    """Finds a span's piece by its hash, with one look into each of two tables."""

    def __init__(self, pieces: list[bytes]):
        texts = texts_of(pa.array([p.decode() for p in pieces], pa.string()), fold_case=True)
        self.hashes = np.append(texts.hash_spans(texts.rows[:-1], texts.rows[1:]), np.uint64(0))
        self.tables = [np.full(1 << 18, len(pieces), np.int32) for _ in range(2)]
        numbers = np.arange(len(pieces), dtype=np.int32)
        self.tables[0][self.hashes[:-1] >> np.uint64(46)] = numbers
        lost = numbers[self.tables[0][self.hashes[:-1] >> np.uint64(46)] != numbers]
        self.tables[1][self.hashes[lost] & np.uint64((1 << 18) - 1)] = lost

    def find(self, spans: np.ndarray) -> np.ndarray:
        """Piece numbers; the number of pieces where there is none."""
        first = self.tables[0][spans >> np.uint64(46)]
        second = self.tables[1][spans & np.uint64((1 << 18) - 1)]
        found = np.where(self.hashes[first] == spans, first, second)
        return np.where(self.hashes[found] == spans, found, len(self.hashes) - 1)


@dataclass
class LanguageModel:
    names: list[str]
    table: PieceTable
    chances: np.ndarray
    """Per language and piece; the last column, for no piece, is zero."""

    def spans(self, texts: Texts, starts: np.ndarray, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """(length, pieces) of the spans that close ``end`` bytes after the starts."""
        for length in range(1, min(end, LONGEST_PIECE) + 1):
            yield length, self.table.find(texts.hash_spans(starts + end - length, starts + end))

    def word_chances(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of words in each language, one row for each word.

        Words are handled from the longest to the shortest, so that each step works
        on those that go on; after every byte, probabilities are scaled to stay in range.
        """
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        out, scale = np.zeros((len(starts), len(self.names))), np.zeros(len(starts))
        recent = [np.ones((len(starts), len(self.names)))]  # forward sums of the last bytes, the newest first
        for end in range(1, int(sizes.max(initial=0)) + 1):
            going = int(np.searchsorted(-sizes, -end, "right"))
            now = OTHER_BYTE * recent[0][:going]
            for length, piece in self.spans(texts, starts[:going], end):
                some = np.flatnonzero(piece < len(self.table.hashes) - 1)
                now[some] += recent[length - 1][some] * self.chances.T[piece[some]]
            top = now.max(1)
            recent = [now / top[:, None], *[r[:going] / top[:, None] for r in recent[: LONGEST_PIECE - 1]]]
            scale[:going] += np.log(top)
            done = np.flatnonzero(sizes[:going] == end)
            out[order[done]] = np.log(np.maximum(recent[0][done], 1e-300)) + scale[done][:, None]
        return out

    def expected(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used over all segmentations of the words, weighted by ``times``."""
        chances, counts = self.chances[language], np.zeros(self.chances.shape[1])
        for size in np.unique(ends - starts).tolist():
            own = np.flatnonzero(ends - starts == size)
            lattice = {end: list(self.spans(texts, starts[own], end)) for end in range(1, size + 1)}
            forward, backward = [np.ones(len(own))], [np.zeros(len(own)) for _ in range(size)] + [np.ones(len(own))]
            for end in range(1, size + 1):
                forward.append(OTHER_BYTE * forward[-1] + sum(forward[end - n] * chances[p] for n, p in lattice[end]))
            for end in range(size, 0, -1):
                backward[end - 1] += OTHER_BYTE * backward[end]
                for n, p in lattice[end]:
                    backward[end - n] += backward[end] * chances[p]
            for end in range(1, size + 1):
                for n, p in lattice[end]:
                    share = forward[end - n] * chances[p] * backward[end] / forward[-1] * times[own]
                    counts += np.bincount(p, share, minlength=len(counts))
        counts[-1] = 0
        return counts

    def text_chances(self, column: pa.Array) -> np.ndarray:
        """Log probability of whole texts in each language."""
        texts = texts_of(column, fold_case=True)
        _, first, which = np.unique(texts.hashes, return_index=True, return_inverse=True)
        chances = self.word_chances(texts, texts.starts[first], texts.ends[first])[which]
        sums = np.concatenate([np.zeros((1, len(self.names))), np.cumsum(chances, 0)])
        return sums[texts.words[1:]] - sums[texts.words[:-1]]


def fit_languages(docs: DataFrame, learn: Column, pieces_path: str, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> LanguageModel:
    """Fit a model on rows where ``learn`` holds, at most SAMPLE_PER_LANGUAGE texts a language.

    Rows with a null text or language are left out. Which rows are used depends on
    their ids alone.
    """
    usable = docs.where(learn & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    chosen = usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    lowest = chosen.groupBy("lang").agg(F.count("*").alias("n")).withColumn(
        "share", F.lit(1.0 * SAMPLE_PER_LANGUAGE) / F.col("n"))
    part = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    shares = {r["lang"]: r["share"] for r in lowest.collect()}
    names = sorted(shares)
    sampled = usable.where(F.lit(False) if not names else part < F.element_at(
        F.create_map(*[F.lit(x) for name in names for x in (name, shares[name])]), F.col(lang_col)))
    rows = sampled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).toArrow()

    table = PieceTable(read_pieces(pieces_path))
    model = LanguageModel(names, table, np.ones((len(names), len(table.hashes))) / len(table.hashes))
    model.chances[:, -1] = 0
    for i, name in enumerate(names):
        texts = texts_of(rows.filter(pc.equal(rows["lang"], name))["text"].combine_chunks(), fold_case=True)
        _, first, times = np.unique(texts.hashes, return_index=True, return_counts=True)
        first, times = first[(keep := texts.ends[first] - texts.starts[first] <= 40)], times[keep]
        for _ in range(ROUNDS):
            counts = model.expected(texts, texts.starts[first], texts.ends[first], times, i) + 0.01
            counts[-1] = 0
            model.chances[i] = counts / counts.sum()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row; ``score`` is the language's share of the probability.

    ``lang_pred`` is ``und``, with score 0, if the text is null or has no letter, or
    if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for part in (s for b in batches for s in slices(b, size=WIDE_SLICE_BYTES)):
            lettered = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            names, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
            if held.names and lettered.any():
                chances = held.text_chances(part["text"])[lettered]
                best = chances.argmax(1)
                names[lettered] = np.array(held.names, object)[best]
                score[lettered] = 1 / np.exp(chances - chances.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(identified, "doc_id long, lang_pred string, score double"))

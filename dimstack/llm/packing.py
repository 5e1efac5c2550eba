"""Training sequences without padding that never mix documents.

Each document's token count is written in binary: full sequences first, then one
piece for each set bit below. Every piece is a sequence of its own and has a
power of two as length, so batches are drawn from buckets of equal length.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import SPACE, slices, texts_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary's tokenizer splits a text before it merges bytes."""

SPECIAL = {"<|endoftext|>": 50256}
"""Tokens that the vocabulary knows by name, which a text may write out."""
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as a sum of powers of two, none above ``longest``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


class ChunkTokenizer:
    """Token ids of whole texts by encoding each distinct chunk of a slice once.

    A chunk is a word with the white space before it. The byte-level split pattern
    never joins characters across the start of such a run, so the ids of a text
    are those of its chunks on end. For the same reason distinct chunks that start
    with white space and end with a word are encoded as one text, which the
    tokens' byte lengths then part again. The pattern also knows white space
    beyond ASCII; texts with such characters, or with a special token written out,
    are encoded whole.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each row's text."""
        whole = pc.fill_null(pc.match_substring_regex(column, "|".join([WIDE_SPACE, *map(re.escape, SPECIAL)])), False)
        texts = texts_of(pc.if_else(whole, "", column))
        edge = np.zeros(len(texts.data) + 1, bool)
        edge[texts.rows] = edge[texts.ends] = True  # white space after a row's last word is a chunk too
        edges = np.flatnonzero(edge)
        starts, ends = edges[:-1], edges[1:]
        hashes = texts.hash_spans(starts, ends)
        order = np.argsort(hashes)
        new = np.ones(len(order), bool)
        new[1:] = hashes[order[1:]] != hashes[order[:-1]]
        first = order[new]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1

        joins = SPACE[texts.data[starts[first]]] & ~SPACE[texts.data[ends[first] - 1]]
        rank = np.empty(len(first), np.int64)  # chunks to join come before the others
        rank[np.argsort(~joins, kind="stable")] = np.arange(len(first))
        some, lengths = first[joins], (ends - starts)[first[joins]]
        closes = np.cumsum(lengths)
        places = np.repeat(starts[some] - closes + lengths, lengths) + np.arange(lengths.sum())
        joined = np.array(self.encoding.encode_ordinary(texts.data[places].tobytes().decode()), np.uint32)
        token_ends = np.searchsorted(np.cumsum(self.sizes[joined]), closes, "right")
        alone = [self.encoding.encode_ordinary(texts.data[starts[i] : ends[i]].tobytes().decode())
                 for i in first[~joins].tolist()]
        flat = np.concatenate([joined, *[np.array(x, np.uint32) for x in alone]])
        sizes = np.concatenate([np.diff(token_ends, prepend=0), [len(x) for x in alone]]).astype(np.int64)

        which = rank[which]
        offsets = np.concatenate([[0], np.cumsum(sizes[which])])
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - offsets[:-1], sizes[which]) + np.arange(offsets[-1])
        ids, rows = flat[places], offsets[np.searchsorted(starts, texts.rows)].tolist()
        for i, wide in enumerate(whole.to_pylist()):
            yield (np.array(self.encoding.encode(column[i].as_py(), allowed_special="all"), np.uint32) if wide
                   else ids[rows[i] : rows[i + 1]])


def pack_pieces(docs: DataFrame, ranks_path: str, longest: int = 2048, end_id: int = 1,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``ranks_path`` is a byte-level vocabulary in rank form, readable on every executor. ``longest`` is a power
    of two. Every document ends with ``end_id``, so a null or empty text is that
    one token. Repeated rows are packed once each; an empty table gives no piece.
    ``sequence_id`` is unique, and its rest by 64 is the binary logarithm of the
    length: the bucket that a reader draws batches from.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(ranks_path)
        for part in (s for b in batches for s in slices(b)):
            rows = []
            for doc, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"])):
                own, at = np.append(ids, np.uint32(end_id)).astype("<u4"), 0
                for length in binary_lengths(len(own), longest):
                    rows.append((doc, at, length, zlib.crc32(own[at : at + length].tobytes()), len(own)))
                    at += length
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bucket = F.log2("length").cast("long")
    return texts.mapInArrow(pieces, PIECES).select(
        "*", (F.monotonically_increasing_id() * 64 + bucket).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

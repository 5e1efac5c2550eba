"""Product codes of vectors: every vector becomes one codebook index for each of its equal parts.

A codebook holds at most 64 entries, so a set of entries is one 64-bit mask. Per
dimension the entries' coordinates are sorted, and each place carries the mask of
all entries before it. The entries within a radius of a coordinate are then a slice,
found by two binary searches and one XOR; the AND over the dimensions leaves the few
entries in a box around the vector, whose exact distances are taken. A nearest entry
within the radius can't have a nearer one outside the box. Vectors without such an
entry are asked again with a wider radius.

Coordinates are integers, ``floor(256 * x)``, and so are all sums and distances:
results don't depend on the order of the rows or the number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.sources.warehouse import new_run_dir, stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
LARGEST = 1 << 23
"""Coordinates are held within this many steps of zero, so that no sum of squares leaves 64 bits."""


def usable(vector: str, length: int | None = None) -> Column:
    """True for a vector without null, infinite or NaN components, of the given length if there is one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) == length if length is not None else F.size(vector) > 0), F.lit(False))


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Integer coordinates as (vector, part, position); a length that 16 doesn't divide is filled up with zeros."""
    steps = np.clip(np.floor(vectors.astype(np.float64) * 256), -LARGEST, LARGEST).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, -steps.shape[1] % PARTS))).reshape(len(steps), PARTS, -1)


class Codebook:
    """The entries of one part, with the masks that find those near a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, 0)
        masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), masks])
        apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
        apart[np.diag_indices(len(entries))] = apart.max()
        self.radius = int(np.sqrt(np.median(apart.min(1)))) + 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each point the mask of the entries that are no further than the radius in any dimension."""
        found = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius)
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, side="right")
            found &= self.before[high, d] ^ self.before[low, d]
        return found

    def _closest(self, points: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry among those of each mask, the first of equally near ones; -1 if the mask is empty."""
        entry, distance = np.full(len(points), -1), np.full(len(points), np.iinfo(np.int64).max)
        rows = np.flatnonzero(masks)
        while len(rows):
            lowest = masks[rows] & (~masks[rows] + np.uint64(1))
            at = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            away = ((points[rows] - self.entries[at]) ** 2).sum(1)
            nearer = away < distance[rows]
            entry[rows[nearer]], distance[rows[nearer]] = at[nearer], away[nearer]
            masks[rows] ^= lowest
            rows = rows[masks[rows] != 0]
        return entry, distance

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry, the lower index of equally near ones."""
        entry, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        left, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(left):
            found, away = self._closest(points[left], self.within(points[left], radius))
            sure = (found >= 0) & (away <= radius * radius)
            entry[left[sure]], distance[left[sure]] = found[sure], away[sure]
            # An entry beyond the radius bounds the next one; where there is none, the box grows.
            radius = np.where(found >= 0, np.sqrt(away.astype(np.float64)).astype(np.int64) + 1, 4 * radius)[~sure]
            left = left[~sure]
        return entry, distance


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances as (vector, part), for entries given as (part, entry, position)."""
    pairs = [Codebook(own).nearest(points[:, p]) for p, own in enumerate(entries)]
    return np.stack([c for c, _ in pairs], 1), np.stack([d for _, d in pairs], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _improved(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean of the parts assigned to it; unused entries stay.

    Every task adds up its own rows. What reaches the driver is one sum for each number of the codebooks.
    """
    parts, size, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, parts * size), np.int64)
        for batch in batches:
            if len(batch):
                points = whole_steps(_matrix(batch["vector"]))
                slot = (assign(points, entries)[0] + np.arange(parts) * size).ravel()
                order = np.argsort(slot, kind="stable")
                used, first = np.unique(slot[order], return_index=True)
                total[:width, used] += np.add.reduceat(points.reshape(-1, width)[order], first).T
                total[width, used] += np.diff([*first, len(slot)])
        cells = np.flatnonzero(np.broadcast_to(total[width] > 0, total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "total"])

    found = (vectors.select("vector").mapInArrow(sums, "cell long, total long")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas())
    total = np.zeros((width + 1) * parts * size, np.int64)
    total[found["cell"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    total = total.reshape(width + 1, parts, size)
    means = total[:width] // np.maximum(total[width], 1)
    return np.where(total[width][:, :, None] > 0, means.transpose(1, 2, 0), entries)


def fit_codebooks(vectors: DataFrame) -> np.ndarray | None:
    """Codebooks as (part, entry, position) from ``id, vector``; None without vectors.

    They start as the parts of the 64 vectors with the smallest ids and follow the rows in two rounds.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).toPandas()
    if not len(first):
        return None
    entries = whole_steps(np.stack(first["vector"].to_list())).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        entries = _improved(vectors, entries)
    return entries


def codebooks_digest(entries: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, entries: np.ndarray) -> DataFrame:
    """``id, label, code, error``: the code's two hex digits for each part, and the summed squared distances."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, away = assign(whole_steps(_matrix(batch["vector"])), entries)
                text = np.frombuffer(found.astype(np.uint8).tobytes().hex().encode(), f"S{2 * PARTS}")
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["label"], pa.array(text.astype(str)), pa.array(away.sum(1))],
                    ["id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("id", "label", "vector").mapInArrow(
        codes, f"id {kinds['id']}, label {kinds['label']}, code string, error long")


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable vector.

    Left out are rows whose vector is null or empty, holds a null, infinite or NaN
    component, or has another length than the usable vector with the smallest id.
    Components beyond 32,768 count as that. Repeated ids keep a row each, and rows
    without an id are encoded but start no entry unless there are too few others.
    ``label_error`` sums the error over equal labels, nulls together. A table without
    usable vectors gives an empty result.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    first = rows.where(usable("vector")).orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    vectors = rows.where(usable("vector", first[0] if first else -1))
    entries = fit_codebooks(vectors)
    if entries is None:
        entries = np.zeros((PARTS, 1, 1), np.int64)
    run = new_run_dir(spark, "vector-codes")
    coded = stage(encode(vectors, entries), f"{run}/codes")
    # Written first, so that Spark knows the size of the sums and broadcasts them only if they are few.
    sums = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error")), f"{run}/label-errors")
    return (coded.join(sums.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")), "left")
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebooks_digest(entries)).alias("codebooks_sha256")))

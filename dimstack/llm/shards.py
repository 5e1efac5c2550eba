"""Shards of nearly equal size that never separate equal texts.

Texts are hashed onto a fixed number of ordered atoms, so equal texts share one.
A binary search finds the smallest capacity with which contiguous runs of atoms
fit the shards, a greedy pass checking each guess; then the order is cut there.
Only one row per atom reaches the driver, however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATOMS = 1 << 16
ROW_BYTES = 16
"""What a row costs besides its text."""


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First atom of every shard but the first, for the smallest possible largest shard.

    Among the cuts that keep to this capacity, each is taken next to its even
    share of the total, so the slack isn't all left to the last shard.
    """
    ends = [0, *accumulate(sizes)]
    total = ends[-1]

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == len(sizes)

    low, high = max([0, *sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    latest_need = [len(sizes)]  # from the last shard back: the earliest start that the rest can still hold
    for _ in range(shards - 1):
        latest_need.append(bisect_left(ends, ends[latest_need[-1]] - low))
    cuts, at = [], 0
    for k in range(1, shards):
        even = bisect_left(ends, total * k / shards)
        if even and total * k / shards - ends[even - 1] < ends[even] - total * k / shards:
            even -= 1
        at = min(max(even, latest_need[shards - k], at), reach(at, low))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus ROW_BYTES; slots count from 0 without
    gaps in each shard. A null text counts as empty. Repeated rows each get a slot
    of their own, and an empty table gives an empty result. One group of equal
    texts larger than an even share makes its shard that large.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).alias("atom"))
    atoms = rows.groupBy("atom").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).checkpoint()
    held = {r["atom"]: r["bytes"] for r in atoms.select("atom", "bytes").toLocalIterator()}
    cuts = minimax_cuts([held.get(a, 0) for a in range(ATOMS)], shards)

    # An atom with far more rows than most is numbered in several lanes.
    usual = atoms.agg(F.ceil(F.avg("n") * 4).alias("usual"))
    shard = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]), lambda c: c <= F.col("atom")))
    laned = (rows.join(atoms.crossJoin(F.broadcast(usual))
                       .select("atom", F.ceil(F.col("n") / F.col("usual")).alias("lanes")), "atom")
             .withColumn("lane", F.pmod(F.xxhash64("doc_id", "size"), F.col("lanes"))).drop("lanes"))
    lanes = laned.groupBy("atom", "lane").agg(F.count("*").alias("n")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("atom", "lane").rowsBetween(Window.unboundedPreceding, -1)
    first = lanes.select("atom", "lane", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("atom", "lane").orderBy("doc_id", "text_crc32", "size")
    return (laned.join(first, ["atom", "lane"])
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"),
                    (F.col("first") + F.row_number().over(order) - 1).alias("slot")))

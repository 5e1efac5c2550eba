"""Classes of near copies: documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets count as one. Sets are grouped by their lowest shingle hashes, and
in each group, sorted by size, only sets in the same band of sizes meet. A hashed
bitmap of each set bounds the overlap of two from above by a bit count, and what
passes is settled by intersecting the sorted hash arrays.

To keep large groups of copies from comparing all with all, every group first
compares its members with its most shared one; afterwards only members of
different classes are still compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.words import slices, sorted_sets, texts_of, whole_groups
from dimstack.operators.graph import bipartite_components
from dimstack.sources.warehouse import new_run_dir, shared_root, stage

WORDS = 5
PERCENT = 75
LOWEST = 24
"""Shingle hashes that a set is grouped by. Two sets of similarity s share none of their k lowest
with a chance below (1 - s) ** k, here 4e-15; sets of up to 90 shingles are grouped without any such chance."""

ROW = "_row_number"
BROADCAST_IDS = 1_000_000
"""Most document ids (8 MB) that are sent to every worker."""
TASK_LINKS = 1_000_000
"""Most links (16 MB) whose classes a single task finds."""


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return sorted_sets(*texts_of(column, fold_case=True).windows(WORDS, short=True))


def _lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), kind))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a hash of the whole set, its lowest hashes and its bitmap.

    The bitmap has two to four bits for each shingle, a power of two in all, and
    each shingle flips one bit.
    """
    for part in (s for b in batches for s in slices(b)):
        values, offsets = _sets(part["text"])
        sizes = np.diff(offsets)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values * values, dtype=np.uint64)])
        whole = np.diff(sums[offsets]) ^ (sizes.astype(np.uint64) << np.uint64(40))

        lows = np.minimum(LOWEST, sizes - -(-sizes * PERCENT // 100) + 1) * (sizes > 0)
        low_at = np.concatenate([[0], np.cumsum(lows)])
        low = values[np.repeat(offsets[:-1] - low_at[:-1], lows) + np.arange(low_at[-1])]

        bits = np.maximum(64, 1 << (np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1))
        starts = np.concatenate([[0], np.cumsum(bits)])
        row = np.repeat(np.arange(len(sizes)), sizes)
        places = starts[row] + (values >> np.uint64(20)).astype(np.int64) % bits[row]
        flips = np.packbits((np.bincount(places, minlength=starts[-1]) & 1).astype(bool), bitorder="little")
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(whole.view(np.int64), pa.int64()),
             _lists(low, low_at, pa.int64()), _lists(flips.view(np.uint64), starts // 64, pa.int64())],
            ["doc_id", "n_shingles", "whole", "low", "bits"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (s for b in batches for s in slices(b)):
        values, offsets = _sets(part["text"])
        yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(values, offsets, pa.int64())], ["doc_id", "shingles"])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values, and each list's start."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False).view(np.uint64), offsets.astype(np.int64)


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, words: np.ndarray,
             starts: np.ndarray) -> np.ndarray:
    """True for each pair (a, b) of bitmaps whose bit count leaves room for a link.

    Sets that differ in d shingles have bitmaps that differ in d bits at most. Of
    two lengths, the longer bitmap is folded onto the shorter.
    """
    able = np.zeros(len(a), bool)
    width_a, width_b = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
    for width in np.unique(np.minimum(width_a, width_b)).tolist():
        for some in np.array_split(chosen := np.flatnonzero(np.minimum(width_a, width_b) == width),
                                   1 + len(chosen) * width // 4_000_000):
            folded = []
            for side, wide in ((a[some], width_a[some]), (b[some], width_b[some])):
                bits = words[starts[side][:, None] + np.arange(width)]
                for fold in range(1, int((wide // width).max(initial=1))):
                    more = fold < wide // width
                    bits[more] ^= words[starts[side[more]][:, None] + fold * width + np.arange(width)]
                folded.append(bits)
            differ = np.bitwise_count(folded[0] ^ folded[1]).sum(1, dtype=np.int64)
            total = size_a[some] + size_b[some]
            # overlap <= (total - differ) / 2, and a link needs (100 + PERCENT) * overlap >= PERCENT * total
            able[some] = (100 + PERCENT) * (total - differ) >= 2 * PERCENT * total
    return able


def _met_before(a: np.ndarray, b: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """True for each pair that has one of the two rows' earlier keys in common."""
    met = np.zeros(len(a), bool)
    for some in np.array_split(np.arange(len(a)), 1 + len(a) // 50_000):
        met[some] = (earlier[a[some]][:, :, None] == earlier[b[some]][:, None, :]).any((1, 2))
    return met


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different classes within a group that sizes and bitmaps allow to be linked.

    Two sets that share several keys are paired under the first of these alone.
    """
    for part in whole_groups(batches, "key"):
        key, size, doc, group = (part[c].to_numpy(zero_copy_only=False) for c in ("key", "n_shingles", "doc", "class"))
        words, starts = _flat(part["bits"])
        keys, at = _flat(part["earlier"])
        earlier = np.arange(len(key) * LOWEST, dtype=np.uint64).reshape(-1, LOWEST)  # no two fillers are equal
        row = np.repeat(np.arange(len(key)), np.diff(at))
        earlier[row, np.arange(len(row)) + at[0] - at[row]] = keys[at[0] : at[-1]]
        left, step = np.arange(len(key)), 0
        while len(left):  # rows are sorted by size in their group: whatever is too large stays so further on
            step += 1
            left = left[left + step < len(key)]
            left = left[(key[left] == key[left + step]) & (100 * size[left] >= PERCENT * size[left + step])]
            a = left[group[left] != group[left + step]]
            a = a[may_link(a, a + step, size[a], size[a + step], words, starts)]
            a = a[~_met_before(a, a + step, earlier)]
            if len(a):
                low, high = np.minimum(doc[a], doc[a + step]), np.maximum(doc[a], doc[a + step])
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        a, at_a = _flat(part["bits_a"])
        b, at_b = _flat(part["bits_b"])
        n = len(part)
        starts = np.concatenate([at_a, at_b + len(a)])  # one entry between the two closes the first
        able = may_link(np.arange(n), np.arange(n) + n + 1, part["size_a"].to_numpy(), part["size_b"].to_numpy(),
                        np.concatenate([a, b]), starts)
        yield part.select(["a", "b"]).filter(pa.array(able))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        (a, at_a), (b, at_b) = _flat(part["set_a"]), _flat(part["set_b"])
        linked = np.zeros(len(part), bool)
        for i in range(len(part)):
            x, y = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
            if len(x) > len(y):
                x, y = y, x
            overlap = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            linked[i] = 100 * overlap >= PERCENT * (len(x) + len(y) - overlap)
        yield part.select(["a", "b"]).filter(pa.array(linked))


def small_side(ids: DataFrame) -> DataFrame:
    """The ids, to be broadcast if they are few enough; the table joined with them then isn't shuffled."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the candidate pairs that are linked, by their whole sets."""
    wanted = small_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .mapInArrow(_linked, "a long, b long").checkpoint())


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc, class`` of all links: every label falls to the least one that a link leads to, and then to that one's own."""
    parts = list(batches)
    if not sum(map(len, parts)):
        return
    docs, at = np.unique(np.concatenate([p[c].to_numpy() for c in ("a", "b") for p in parts]), return_inverse=True)
    a, b = at.reshape(2, -1)
    label, before = np.arange(len(docs)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        for end in (before[a], before[b], a, b):
            np.minimum.at(label, end, least)
        label = label[label]
    yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs[label])], ["doc", "class"])


def _classes(links: DataFrame) -> DataFrame:
    """``doc, class``: the smallest document that links lead to, for each linked document.

    Rounds of joins find the classes of any number of links. Where counting shows that
    they fit one task, that task does without the rounds' many small shuffles.
    """
    links = links.checkpoint()
    if links.count() <= TASK_LINKS:
        return links.coalesce(1).mapInArrow(_joined, "doc long, class long").checkpoint()
    members = links.select(F.explode(F.array("a", "b")).alias("member"), F.col("a").alias("group"))
    return bipartite_components(members).select(F.col("member").alias("doc"), F.col("component").alias("class"))


def near_copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Shingles are five words in a row, letter case ignored; a shorter text is one
    shingle. Two documents are linked from a similarity of 0.75 on, and
    ``component_id`` is the smallest id that links lead to. A null or empty text
    has no shingle and is linked to nothing. A row without an id takes the
    component of its text's copies, and null if there are none. An empty table
    gives an empty result.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = texts.mapInArrow(_signatures, "doc_id long, n_shingles long, whole long, low array<long>, "
                                           "bits array<long>").checkpoint()
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("whole")
            .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n_shingles"),
                 F.first("low").alias("low"), F.first("bits").alias("bits")).checkpoint())

    # Every set against the most shared set of each of its groups.
    entries = sets.select("doc", "n_shingles", F.explode("low").alias("key"))
    groups = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(groups, "key").checkpoint()
    fame = shared.groupBy("doc").agg(F.sum("n").alias("fame"))
    hubs = (shared.join(fame, "doc").groupBy("key")
            .agg(F.max(F.struct("fame", "doc", "n_shingles")).alias("hub")).select("key", "hub.doc", "hub.n_shingles"))
    stars = (shared.join(hubs.toDF("key", "hub", "hub_size"), "key")
             .where((F.col("doc") != F.col("hub"))
                    & (100 * F.least("n_shingles", "hub_size") >= PERCENT * F.greatest("n_shingles", "hub_size")))
             .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct())
    signs = sets.select("doc", "n_shingles", "bits")
    stars = (stars.join(signs.toDF("a", "size_a", "bits_a"), "a").join(signs.toDF("b", "size_b", "bits_b"), "b")
             .mapInArrow(_stars, "a long, b long").checkpoint())
    links = _links(stars, texts)
    classes = _classes(links)

    # Whatever is still apart, within each group.
    apart = (shared.select("key", "doc").join(classes, "doc", "left")
             .withColumn("class", F.coalesce("class", "doc")).checkpoint())
    mixed = apart.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    pairs = (apart.join(mixed.select("key"), "key", "left_semi").join(sets.select("doc", "n_shingles", "bits", "low"), "doc")
             .withColumn("earlier", F.filter("low", lambda x: x < F.col("key"))).drop("low")
             .repartition("key").sortWithinPartitions("key", "n_shingles")
             .mapInArrow(_tiles, "a long, b long").distinct().join(stars, ["a", "b"], "left_anti").checkpoint())
    # Links between classes, each pair of classes once, however many of their members are linked.
    ends = _links(pairs, texts)
    for side in ("a", "b"):
        ends = ends.join(classes.toDF(side, "to"), side, "left").withColumn(side, F.coalesce("to", side)).drop("to")
    joint = _classes(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    joined = (sets.join(classes, "doc", "left").select("whole", F.coalesce("class", "doc").alias("first"))
              .join(joint.toDF("first", "class"), "first", "left")
              .select("whole", F.coalesce("class", "first").alias("component")))
    return (signed.select("doc_id", "n_shingles", "whole").join(joined, "whole", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies, with all its columns: the one with the smallest id.

    Rows without a text are no copies of anything and stay. Where ids are missing or
    repeat, the rows are written once more with numbers; of rows with the smallest id one
    stays, and one without an id only where no copy has any. An empty table gives an
    empty result.
    """
    odd = docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1))
    if not odd.limit(1).count():
        copies = near_copy_classes(docs, id_col, text_col).where("doc_id != component_id").select(F.col("doc_id").alias(id_col))
        return docs.join(small_side(copies.distinct()), id_col, "left_anti").select(*docs.columns)
    rows = stage(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{new_run_dir(docs.sparkSession, 'rows')}/numbered")
    first = F.min(F.struct(F.col(id_col).isNull(), id_col, ROW))[ROW]
    kept = (near_copy_classes(rows, ROW, text_col).withColumnRenamed("doc_id", ROW).join(rows.select(ROW, id_col), ROW)
            .groupBy("component_id").agg(first.alias(ROW)))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)

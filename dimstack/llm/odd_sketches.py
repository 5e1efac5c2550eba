"""Near copies by MinHash samples that are folded into odd sketches.

Of each document's set of word shingles, the smallest value under each of many hash
functions is a sample; two sets agree in a sample as often as they are similar.

* Bands of samples are keys: documents with a key in common are compared.
* An odd sketch is a bitmap in which every sample flips one bit. Samples that agree
  cancel out in the XOR of two sketches, so few bits left mean a high similarity, and
  their number tells it within a few hundredths.
* What the sketches leave is settled on the whole shingle sets.

Equal sets count as one. A large group is first compared with one of its members, the
most shared one. Then the sketches tell which members of different classes are near each
other, and all that are connected so meet in tiles with their whole sets. What the tasks
return are the pairs that join rows, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstack.llm.near_copies import small_side
from dimstack.llm.words import mix, slices, sorted_sets, texts_of, whole_groups
from dimstack.operators.graph import bipartite_components
from dimstack.sources.warehouse import new_run_dir, stage

WORDS = 3
PERCENT = 85
BANDS, ROWS = 48, 8
"""Two sets at the threshold share none of 48 keys with a chance of (1 - 0.85 ** 8) ** 48, 2 in ten million."""
BITS = 1024
MARGIN = 0.12
"""How far a sketch may put a linked pair below the threshold: over five times the estimate's standard deviation there."""
TILE = 2000
"""Members of a group in each half of a tile, whose sketches are compared at once."""
TILE_SHINGLES = 1 << 20
"""Shingles in each half of a tile whose whole sets are compared."""

_SAMPLES = BANDS * ROWS
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, _SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64))


def most_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ, on average."""
    return int(BITS / 2 * (1 - math.exp(-4 * _SAMPLES * (1 - similarity) / BITS)))


MOST_BITS = most_bits(PERCENT / 100 - MARGIN)


def samples(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of each set under every hash function; ``starts`` are those of sets that aren't empty."""
    high, low = (values >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32)
    found = np.empty((len(starts), _SAMPLES), np.uint32)
    for i in range(_SAMPLES):
        found[:, i] = np.minimum.reduceat((high * _FACTORS[i] ^ low) * _FACTORS[-1 - i], starts)
    return found


def odd_sketches(found: np.ndarray) -> np.ndarray:
    """One bitmap for each row of samples, as 64-bit words."""
    bits = (mix(found + _SALTS) % np.uint64(BITS)).astype(np.int64) + np.arange(len(found))[:, None] * BITS
    odd = np.bincount(bits.ravel(), minlength=len(found) * BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64).reshape(len(found), BITS // 64)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """A list column with the given rows where ``present`` is true and empty lists elsewhere."""
    offsets = np.concatenate([[0], np.cumsum(present * rows.shape[1])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows.ravel()))


def _whole_hashes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A hash of 128 bits for each whole set."""
    halves = []
    for spread in (values * values * values, mix(values)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread, dtype=np.uint64)])
        halves.append(np.diff(sums[offsets]))
    both = np.ascontiguousarray(np.stack(halves, 1))
    return pa.Array.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(both)]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit hash of the whole set, the keys of its bands and its odd sketch."""
    for part in (s for b in batches for s in slices(b)):
        values, offsets = sorted_sets(*texts_of(part["text"], fold_case=True).windows(WORDS, short=True))
        sizes = np.diff(offsets)
        some = sizes > 0
        found = samples(values, offsets[:-1][some]).astype(np.uint64)
        keys = mix((mix(found + _SALTS)).reshape(-1, BANDS, ROWS).sum(2, dtype=np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(sizes, pa.int64()),
             _whole_hashes(values, offsets),
             _lists(keys, some), _lists(odd_sketches(found).view(np.int64), some)],
            ["doc_id", "n_shingles", "whole", "keys", "sketch"])


def _near(i: int, rivals: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Those of the rivals whose sizes and sketches allow a link with row i."""
    rivals = rivals[100 * np.minimum(size[rivals], size[i]) >= PERCENT * np.maximum(size[rivals], size[i])]
    return rivals[np.bitwise_count(sketch[rivals] ^ sketch[i]).sum(1, dtype=np.int64) <= MOST_BITS]


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return list(zip(edges, edges[1:]))


def _flat_sketches(part: pa.RecordBatch) -> np.ndarray:
    return part["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(part), -1)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a tile that may be linked with another class: ``b``, their class, and ``a``, one that it is connected with."""
    for part in whole_groups(batches, "tile"):
        tile, size, doc, group, probe = (part[c].to_numpy(zero_copy_only=False)
                                         for c in ("tile", "n_shingles", "doc", "class", "probe"))
        sketch, joined, met = _flat_sketches(part), group.copy(), np.zeros(len(part), bool)
        for start, end in _runs(tile):
            own = joined[start:end]
            for i in (start + np.flatnonzero(probe[start:end])).tolist():
                near = _near(i, start + np.flatnonzero(group[start:end] != group[i]), size, sketch)
                if len(near):
                    met[i] = met[near] = True
                    own[np.isin(own, joined[near])] = joined[i]
        yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in (joined, group, doc)], ["a", "b", "doc"])


def _links_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that join all linked classes of a tile, by the whole sets."""
    for part in whole_groups(batches, "tile"):
        values, offsets = sorted_sets(*texts_of(part["text"], fold_case=True).windows(WORDS, short=True))
        own_text = _whole_hashes(values, offsets).to_numpy(False) == part["whole"].to_numpy(False)
        tile, doc, group, probe = (part[c].to_numpy(zero_copy_only=False) for c in ("tile", "doc", "class", "probe"))
        size, sketch, group, links = np.diff(offsets), _flat_sketches(part), group.copy(), []
        for start, end in _runs(tile):
            words, at = np.unique(values[offsets[start] : offsets[end]], return_inverse=True)
            held, first = np.zeros(len(words), bool), offsets[start : end + 1] - offsets[start]
            for i in (start + np.flatnonzero(probe[start:end] & own_text[start:end])).tolist():
                near = _near(i, start + np.flatnonzero((group[start:end] != group[i]) & own_text[start:end]), size, sketch)
                if not len(near):
                    continue
                own = at[first[i - start] : first[i - start + 1]]
                held[own] = True
                overlap = np.array([np.count_nonzero(held[at[first[j] : first[j + 1]]]) for j in (near - start).tolist()])
                held[own] = False
                near = near[100 * overlap >= PERCENT * (size[near] + size[i] - overlap)]
                classes, one = np.unique(group[near], return_index=True)
                links += [(doc[i], doc[j]) for j in near[one].tolist()]
                group[start:end][np.isin(group[start:end], classes)] = group[i]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets, not both empty, are linked."""
    overlap = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum()) if len(a) else 0
    return 100 * overlap >= PERCENT * (len(a) + len(b) - overlap)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each group's texts the first is ``a``'s; the others that are linked with it."""
    hub, held = None, []
    for part in (s for b in batches for s in slices(b)):
        values, offsets = sorted_sets(*texts_of(part["text"], fold_case=True).windows(WORDS, short=True))
        found = []
        for i, (a, b) in enumerate(zip(part["a"].to_pylist(), part["b"].to_pylist())):
            other = values[offsets[i] : offsets[i + 1]]
            if b is None:  # several texts only if rows share the id
                hub, held = a, [*(held if a == hub else []), other]
            elif any(_similar(own, other) for own in held):
                found.append((a, b))
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the written pairs ``a, b`` whose whole sets are linked.

    The text of ``a`` goes wherever texts are compared with it, dealt over many tasks if they are many.
    """
    dealt = pairs.withColumn("deal", F.pmod(F.hash("b"), F.lit(4096)))
    wanted = (dealt.select(F.col("b").alias("doc_id"), "a", "b", "deal")
              .unionByName(dealt.select(F.col("a").alias("doc_id"), "a", F.lit(None).cast("long").alias("b"), "deal").distinct()))
    texts = texts.join(small_side(wanted.select("doc_id").distinct()), "doc_id", "left_semi")
    return (texts.join(wanted, "doc_id").select("a", "deal", "b", "text").repartition("a", "deal")
            .sortWithinPartitions("a", "deal", F.col("b").asc_nulls_first()).mapInArrow(_linked, "a long, b long"))


def _classes(links: DataFrame) -> DataFrame:
    """``doc, class``: the smallest document that links lead to, for each linked document."""
    members = links.select(F.explode(F.array("a", "b")).alias("member"), F.col("a").alias("group"))
    return bipartite_components(members).select(F.col("member").alias("doc"), F.col("component").alias("class"))


def _stars(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Every set with the most shared set of each of its groups, where the sketches allow a link."""
    fame = shared.groupBy("doc").agg(F.sum("members").alias("fame"))
    hubs = shared.join(fame, "doc").groupBy("key").agg(F.max(F.struct("fame", "doc")).alias("hub")).select("key", "hub.doc")
    pairs = shared.join(hubs.toDF("key", "a"), "key").where("doc != a").select("a", F.col("doc").alias("b")).distinct()
    sketches = sets.select("doc", "sketch")
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .where(differ <= MOST_BITS).select("a", "b"))


def _tiles(members: DataFrame, key: str, weight: str, room: int) -> DataFrame:
    """``doc, class, probe, tile``: the members of each group with several classes, dealt into tiles.

    Any two members of different classes meet in a tile, and one of them is a probe there.
    Members of a group's largest class are no probes, as they need not meet each other. A
    tile holds members of twice ``room`` in weight or so, however large its group.
    """
    largest = (members.groupBy(key, "class").agg(F.sum(weight).alias("weight"))
               .groupBy(key).agg(F.max(F.struct("weight", "class")).alias("most"), F.sum("weight").alias("all"),
                                 F.count("*").alias("classes")).where("classes > 1"))
    blocks, probe_blocks = F.ceil(F.col("all") / room), F.ceil((F.col("all") - F.col("most.weight")) / room)
    block, probe_block = F.pmod(F.hash("doc"), blocks), F.pmod(F.xxhash64("doc"), probe_blocks)
    probe = F.col("class") != F.col("most.class")
    places = F.transform(F.sequence(F.lit(0).cast("long"), probe_blocks - 1), lambda p: F.struct(p.alias("p"), block.alias("b")))
    more = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.struct(probe_block.alias("p"), b.alias("b")))
    return (members.join(largest, key)
            .select(key, "doc", "class", probe.alias("probe"), probe_block.alias("own"),
                    F.explode(F.when(probe, F.array_union(places, more)).otherwise(places)).alias("at"))
            .select("doc", "class", (F.col("probe") & (F.col("at.p") == F.col("own"))).alias("probe"),
                    F.xxhash64(key, "at.p", "at.b").alias("tile")))


def _in_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.repartition("tile").sortWithinPartitions("tile")


def sketch_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    Shingles are three words in a row, letter case ignored; a shorter text is one shingle.
    Two documents are linked from a similarity of 0.85 on, ``component_id`` is the smallest
    id that links lead to, and the document with that id is kept. A null or empty text has
    no shingle and is linked to nothing. Repeated rows have the same component. A row
    without an id takes the component of its text's copies, null if there are none, and
    isn't kept. Of rows that share an id, each takes the component of its own text. A text of any length is one set. An empty table gives an empty result.
    """
    run = new_run_dir(docs.sparkSession, "odd-sketches")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, whole binary, keys array<long>, sketch array<long>"),
                   f"{run}/signatures")
    sets = stage(signed.where("n_shingles > 0 and doc_id is not null").groupBy("whole")
                 .agg(F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("n_shingles", "keys", "sketch")]),
                 f"{run}/sets")
    entries = sets.select("doc", F.explode("keys").alias("key"))
    groups = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stage(entries.join(groups, "key"), f"{run}/shared")

    links = stage(_confirmed(stage(_stars(shared, sets), f"{run}/stars"), texts), f"{run}/links")
    classes = _classes(links)
    members = shared.select("key", "doc", F.lit(1).alias("one")).join(classes, "doc", "left").withColumn("class", F.coalesce("class", "doc"))
    near = stage(_in_tiles(_tiles(members, "key", "one", TILE).join(sets.select("doc", "n_shingles", "sketch"), "doc"))
                 .mapInArrow(_neighbours, "a long, b long, doc long").distinct(), f"{run}/near")
    around = _classes(near.select("a", "b").distinct()).toDF("class", "around")
    around = (near.select("doc", F.col("b").alias("class")).distinct().join(around, "class")
              .join(sets.select("doc", "n_shingles"), "doc"))
    tiles = _tiles(around, "around", "n_shingles", TILE_SHINGLES).join(sets.select("doc", "whole", "sketch"), "doc")
    wanted = texts.join(small_side(near.select(F.col("doc").alias("doc_id")).distinct()), "doc_id", "left_semi")
    more = _in_tiles(wanted.join(tiles, wanted["doc_id"] == tiles["doc"])).mapInArrow(_links_in_tiles, "a long, b long")
    classes = _classes(links.unionByName(stage(more, f"{run}/more-links")))

    named = sets.join(classes, "doc", "left").select("whole", F.coalesce("class", "doc").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "whole").join(named, "whole", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept")))

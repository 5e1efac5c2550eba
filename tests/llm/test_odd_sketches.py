"""Near copies by odd sketches against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from dimstack.llm import odd_sketches
from dimstack.llm.odd_sketches import sketch_classes

SCHEMA = "doc_id long, text string, key string, class int"


def plain_classes(rows):
    sets, parent = {}, {}
    for doc, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
        parent[doc] = doc

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {x: (len(sets[x]), root(x), root(x) == x) for x in sets}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: bases and copies with some words changed, many of them close to the threshold, and odd rows."""
    rng, rows = random.Random(2), []
    for _ in range(14):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([2, 9, 60, 200]))]
        for _ in range(rng.choice([1, 3, 25])):
            own = list(base)
            for _ in range(rng.randrange(0, 1 + len(own) // 25)):
                own[rng.randrange(len(own))] = f"changed{rng.randrange(99)}"
            rows.append(" ".join(own))
    rows += [None, "", " \n", rows[0].upper(), rows[0], "long " * 300_000, "one", "ONE"]
    return [(i, t, "clash", 1) for i, t in enumerate(rows)]


@pytest.mark.parametrize("tile", [2000, 4])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, copies, tile):
    monkeypatch.setattr(odd_sketches, "TILE", tile)
    monkeypatch.setattr(odd_sketches, "TILE_SHINGLES", 100 * tile)
    found = sketch_classes(spark.createDataFrame(copies, SCHEMA).repartition(4)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == plain_classes(copies)


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    text = " ".join(map(str, range(40)))
    table = spark.createDataFrame([(5, text, "", 1), (5, text, "", 1), (3, text + " more", "", 1), (None, text, "", 1),
                                   (None, "alone", "", 1), (None, None, "", 1)], SCHEMA)
    found = sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in sketch_classes(table).collect())
    assert found == sorted([("5", "3", False)] * 2 + [("3", "3", True), ("None", "3", False)] + [("None", "None", False)] * 2)
    assert sketch_classes(table.where("doc_id < 0")).collect() == []


def test_sketches_tell_high_similarities_within_a_few_hundredths():
    rng = np.random.default_rng(1)
    for similarity in (0.8, 0.85, 0.9):
        for _ in range(20):
            pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
            common = int(len(pool) * similarity)
            rest = (len(pool) - common) // 2
            a, b = pool[: common + rest], np.concatenate([pool[:common], pool[common + rest :]])
            found = odd_sketches.odd_sketches(odd_sketches.samples(np.concatenate([a, b]), np.array([0, len(a)])).astype(np.uint64))
            bits = int(np.bitwise_count(found[0] ^ found[1]).sum())
            assert odd_sketches.most_bits(similarity + 0.1) <= bits <= odd_sketches.most_bits(similarity - 0.1)

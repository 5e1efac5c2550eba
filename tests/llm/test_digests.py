"""The corpus manifest and vector codes against plain versions of themselves."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimstack.llm import manifest
from dimstack.llm.vector_codes import compress_vectors

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc, source, lang, n_chars, text):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)]
    return sha("".join(values))


def climb(nodes):
    """Root of some nodes, and each one's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                proofs[i].append(nodes[place ^ 1])
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], proofs


def plain_manifest(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append(r[:5])
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
    built = {lang: climb([leaf(*r) for r in trees[lang]]) for lang in order}
    root, above = climb([built[lang][0] for lang in order])
    found = []
    for lang, upper in zip(order, above):
        for r, path in zip(trees[lang], built[lang][1]):
            broken = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
            found.append((r[0], leaf(*r), built[lang][0], root, sha("".join(path + upper)), not broken))
    return found


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # small blocks make several tiers
    rng, rows = random.Random(5), []
    for i in range(70):
        lang = rng.choice(["en", "en", "en", "é", "z", None])
        rows.append((i, rng.choice(["a", None]), lang, rng.choice([None, i]), rng.choice([None, "", "té xt", "y" * i]), "x", 1))
    rows += [rows[3], rows[3], (None, None, None, None, None, None, None), (None, "b", "only", 5, "one", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = manifest.audit_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 0).collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found),
                  key=key) == sorted(plain_manifest(rows), key=key)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    docs = spark.createDataFrame([(4, "a", "en", 3, "abc", None, None)], DOCS)
    assert manifest.audit_documents(docs.where("doc_id < 0"), F.lit(False)).collect() == []
    one = manifest.audit_documents(docs, F.lit(False)).first()
    assert one["leaf"] == one["root"] == one["folded_root"] and one["proof_sha256"] == sha("")


def test_positions_in_a_log_follow_from_level_and_number():
    for leaves in range(1, 40):
        levels = (leaves - 1).bit_length()
        log = manifest.append_log([f"{i}" for i in range(leaves)], levels)
        nodes, seen = [f"{i}" for i in range(leaves)], 0
        for level in range(levels + 1):
            assert nodes == [log[manifest.place(level, i, leaves)] for i in range(len(nodes))]
            seen += len(nodes)
            nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        assert seen == len(log)


def plain_codes(rows):
    """Codes, errors and codebook digest by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.array([[int(np.floor(np.float64(np.float32(x)) * 256)) for x in r[1]] for r in kept]).reshape(len(kept), 16, -1)
    books = points[:64].copy()

    def nearest():
        away = ((points[:, None] - books[None]) ** 2).sum(3)
        return away.argmin(1), away.min(1)

    for _ in range(2):
        codes, _ = nearest()
        for part in range(16):
            for entry in range(len(books)):
                members = points[codes[:, part] == entry, part]
                if len(members):
                    books[entry, part] = members.sum(0) // len(members)
    codes, away = nearest()
    digest = sha(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()))
    labels = {}
    for r, error in zip(kept, away.sum(1)):
        labels[r[2]] = labels.get(r[2], 0) + int(error)
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(error), labels[r[2]], digest)
            for r, code, error in zip(kept, codes, away.sum(1))}


@pytest.mark.parametrize("count, width", [(400, 64), (30, 16), (90, 32)])
def test_vector_codes_equal_a_comparison_with_every_entry(spark, count, width):
    rng = np.random.default_rng(count)
    centres = rng.normal(0, 0.3, (12, width))
    rows = [(i * 3, (centres[i % 12] + rng.normal(0, 0.05, width)).tolist(), int(i % 5) or None) for i in range(count)]
    rows += [(5000 + i, rows[0][1], 1) for i in range(20)] + [(7000, [90.0] * width, 2), (7001, [-70.5] * width, None)]
    rows += [(5, None, 1), (7, [None] * width, 1), (8, [float("nan")] * width, 1), (11, [float("inf")] * width, 1), (13, [], 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<float>, label int, code string")
    found = {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"])
             for r in compress_vectors(table.repartition(5)).collect()}
    assert found == plain_codes(rows)


def test_no_usable_vector_gives_no_code(spark):
    table = spark.createDataFrame([(1, None, 1), (2, [], 1)], "vec_id long, embedding array<float>, label int")
    assert compress_vectors(table).collect() == []
    assert compress_vectors(table.where("vec_id < 0")).collect() == []

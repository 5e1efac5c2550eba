"""A Merkle manifest of a table: one digest for all its rows, and for every row a proof that it is among them.

The rows of each group are the leaves of a tree, and the groups' roots are the leaves
of one more. Two neighbours make a parent, and a last node without a neighbour has a
parent of its own, so all leaves of a tree stand equally deep.

A tree is built in blocks that start at multiples of a power of two. Each block is
built alone and appends its nodes to a log as they are complete, children before
parents. Where a node stands in that log follows from its level and number alone
(``place``), so a proof reads its siblings by position. The blocks' last nodes are the
leaves of the next, smaller tier of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.sources.warehouse import new_run_dir, stage

LEVELS = 10
"""Levels of a full block, which has 1,024 leaves."""


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def place(level: int, number: int, leaves: int) -> int:
    """Position of a node in the log of a block with so many leaves.

    Before leaf j the log has every subtree that ends before it, 2 j - popcount(j) nodes
    in all. A node comes as many places after its last leaf as it has levels.
    """
    last = min((number + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete."""
    log: list[str] = []
    for last, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            number = last >> level
            if number & 1:
                node = digest(log[place(level, number - 1, len(leaves))] + node)
            elif last == len(leaves) - 1:
                node = digest(node)
            else:
                break  # its right neighbour is still to come
            log.append(node)
    return log


def siblings(log: list[str], leaf: int, leaves: int, levels: int) -> list[str]:
    """What joins a leaf on its way up the block, one entry a level.

    An entry is the sibling's digest after ``<`` if it stands on the left and ``>`` if on the
    right, and empty where a node has no sibling.
    """
    path = []
    for level in range(levels):
        other = leaf >> level ^ 1
        path.append("><"[leaf >> level & 1] + log[place(level, other, leaves)] if other << level < leaves else "")
    return path


def fold(node: str, path: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for step in path:
        node = digest(step[1:] + node if step.startswith("<") else node + step[1:])
    return node


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value as text, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """The rows with their ``number`` from 0 within their group and the group's ``size``.

    Rows are sorted over all tasks, so a group may be of any size; what is added up per
    group is one count for each task.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    placed = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_at", F.monotonically_increasing_id()), folder)
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    by_group = Window.partitionBy("_group")
    runs = (placed.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run"))
            .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
            .withColumn("_before", F.sum("_rows").over(by_group.orderBy("_run")) - F.col("_rows"))
            .withColumn("size", F.sum("_rows").over(by_group)))
    return (placed.join(runs, (F.col("_task") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("number", F.col("_at") - F.col("_first") + F.col("_before")).select(*rows.columns, "number", "size"))


def _logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logs = [append_log([leaf["node"] for leaf in leaves], levels)
                for leaves, levels in zip(batch["leaves"].to_pylist(), batch["levels"].to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.list_(pa.string()))],
                                         [*batch.schema.names, "log"])


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in df.schema), *more])


def _tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The written logs of all blocks from the leaves up: ``tree, block, size, levels, leaves, log``, a table for each tier.

    ``nodes`` has ``tree, number, size, node, item``; an item is whatever belongs to a leaf.
    """
    tiers: list[DataFrame] = []
    while True:
        blocks = (nodes.groupBy("tree", F.shiftright("number", LEVELS).alias("block"))
                  .agg(F.first("size").alias("size"), F.collect_list(F.struct("number", "node", "item")).alias("leaves"))
                  .withColumn("levels", F.when(F.col("size") > 1, F.least(F.lit(LEVELS), F.length(F.bin(F.col("size") - 1)))).otherwise(0))
                  .withColumn("leaves", F.array_sort("leaves", lambda a, b: (a["number"] - b["number"]).cast("int"))))
        tiers.append(stage(blocks.mapInArrow(_logs, _schema(blocks, "log array<string>")), f"{folder}-{len(tiers)}"))
        if not tiers[-1].where("block > 0").limit(1).count():
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("number"), F.ceil(F.col("size") / (1 << LEVELS)).alias("size"),
                                 F.element_at("log", -1).alias("node"), F.lit(None).cast("string").alias("item"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            tree, above, top, levels = (batch[c][i] for c in ("tree", "above", "top", "levels"))
            leaves, log, upper = batch["leaves"][i].values, batch["log"][i].as_py(), above.as_py()
            paths = [siblings(log, j, len(leaves), levels.as_py()) + upper for j in range(len(leaves))]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(tree, len(leaves)), pa.repeat(top, len(leaves)), leaves, pa.array(paths, pa.list_(pa.string()))],
                ["tree", "top", "leaf", "path"])


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, top, leaf, path`` of every leaf, from ``tree, top, path`` of each tree's root."""
    above = above.withColumn("number", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        upper = above.select(F.col("tree").alias("_tree"), "top", F.col("number").alias("_number"), F.col("path").alias("above"))
        rows = (tier.join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_number")))
                .select("tree", "top", "above", "levels", "leaves", "log"))
        leaf = tier.schema["leaves"].dataType.elementType.simpleString()
        above = rows.mapInArrow(_paths, f"tree string, top string, leaf {leaf}, path array<string>")
        above = above.withColumn("number", F.col("leaf.number"))
    return above.drop("number")


@dataclass
class Manifest:
    """The digest of all rows (null without rows), and the logs of both kinds of tree."""

    root: str | None
    groups: list[DataFrame]
    rows: list[DataFrame]

    def proofs(self) -> DataFrame:
        """``group, subroot, item, leaf, path`` of every row; the path leads past the group's root to that of all."""
        spark = self.rows[0].sparkSession
        start = spark.createDataFrame([("all", self.root, [])], "tree string, top string, path array<string>")
        groups = _descend(self.groups, start).select(F.col("leaf.item.group").alias("tree"), F.col("leaf.node").alias("top"), "path")
        return _descend(self.rows, groups).select(F.col("tree").alias("group"), F.col("top").alias("subroot"),
                                                  "leaf.item", F.col("leaf.node").alias("leaf"), "path")


def build_manifest(leaves: DataFrame, order: str) -> Manifest:
    """The manifest of ``group, leaf, item``, each group's leaves in rising order of a field of ``item``.

    Rows that are equal in it follow their digests. Null groups are one group, the first.
    """
    run = new_run_dir(leaves.sparkSession, "manifest")
    rows = leaves.select(F.col("group").alias("tree"), F.col("leaf").alias("node"), "item", F.col(f"item.{order}").alias("_order"))
    rows = _tiers(numbered(rows, "tree", ["_order", "node"], f"{run}/rows"), f"{run}/row-blocks")
    roots = rows[-1].select(F.lit("all").alias("tree"), F.element_at("log", -1).alias("node"),
                            F.struct(F.col("tree").alias("group")).alias("item"), F.col("tree").alias("_order"))
    groups = _tiers(numbered(roots, "tree", ["_order"], f"{run}/groups"), f"{run}/group-blocks")
    top = groups[-1].select(F.element_at("log", -1)).first()
    return Manifest(top and top[0], groups, rows)


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch["path"].to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in batch.schema.names if c != "path"),
             pa.array([digest("".join(step[1:] for step in path)) for path in paths], pa.string()),
             pa.array([fold(leaf, path) for leaf, path in zip(batch["claimed"].to_pylist(), paths)], pa.string())],
            [*(c for c in batch.schema.names if c != "path"), "proof_sha256", "folded_root"])


def check_proofs(rows: DataFrame) -> DataFrame:
    """Instead of ``path``, the digest of all siblings in it and the root that the leaf in ``claimed`` leads to."""
    return rows.mapInArrow(_folded, _schema(rows.drop("path"), "proof_sha256 string", "folded_root string"))


def audit_documents(docs: DataFrame, altered: Column) -> DataFrame:
    """Prove every document against the manifest of all, after ``n_chars`` was raised by one where ``altered`` is true.

    Leaves are digests of doc_id, source, lang, n_chars and text, in trees by language. Any
    of them may be null: a row without a doc_id comes first in its tree, and a null n_chars
    can't be raised, so its proof holds. Repeated rows are leaves each. A text of any length
    is hashed whole, by Spark. An empty table gives an empty result.
    """
    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    count = F.col("n_chars").cast("long")
    leaves = docs.select(F.col("lang").alias("group"), leaf(count).alias("leaf"),
                         F.struct("doc_id", F.when(altered, leaf(count + 1)).alias("altered")).alias("item"))
    manifest = build_manifest(leaves, "doc_id")
    claims = manifest.proofs().select("item.doc_id", "leaf", "subroot", F.coalesce("item.altered", "leaf").alias("claimed"), "path")
    root = F.lit(manifest.root).cast("string")
    return check_proofs(claims).select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                                       (F.col("folded_root") == root).alias("verified"))

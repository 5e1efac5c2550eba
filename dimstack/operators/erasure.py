"""Removing all rows of given entities from written tables, history included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dimstack.operators.versions import VersionedTable


class NotErased(RuntimeError):
    """An entity that was to be erased still has rows."""


def erase(table: VersionedTable, entities: DataFrame, column: str) -> Row:
    """Write the table without the entities; only partitions that hold any of them are written anew.

    ``entities`` has one column of ids, as ``column`` of the table has them. Rows with a
    null id stay. Returns ``rows_before, rows_erased, rows_kept, entities_erased``. When
    nothing is left to erase, the table stays as it is. Superseded folders still hold the
    rows until the storage drops them (see ``VersionedTable.superseded``).
    """
    ids = entities.toDF(column).where(F.col(column).isNotNull()).distinct()
    marked = table.read().join(ids.withColumn("_erased", F.lit(True)), column, "left")
    part = F.col(table.partition) if table.partition else F.lit(None).cast("int")
    found = marked.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count("_erased").alias("erased")).collect()
    before, erased = sum(r["rows"] for r in found), sum(r["erased"] for r in found)
    entities_erased = 0
    if erased:
        entities_erased = table.read().select(column).join(ids, column, "left_semi").distinct().count()
        parts = [r["part"] for r in found if r["erased"]] if table.partition else None
        table.replace(table.read(parts).join(ids, column, "left_anti"), parts, gathered=True)
        if table.read().join(ids, column, "left_semi").limit(1).count():
            raise NotErased(f"{table.place} still has rows of erased entities")
    return Row(rows_before=before, rows_erased=erased, rows_kept=before - erased, entities_erased=entities_erased)

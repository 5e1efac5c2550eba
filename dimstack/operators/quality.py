"""Keys, domains, deduplication and table comparison.

These are the checks a database would enforce with primary keys and enum types,
re-expressed as DataFrame jobs, plus the keep-one-row-per-key step that every
clean table needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import any_null, key_text


class KeyViolation(ValueError):
    """A table holds a repeated or null key."""


class DomainViolation(ValueError):
    """A column holds a value outside its declared domain."""


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``.

    Written as ``row_number() == 1`` so Spark plans a group limit on both sides
    of the exchange: each map task forwards at most one row per key, so a key
    repeated millions of times costs no more shuffle than a unique one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that repeat or contain a null, with their row counts.

    Columns: the key columns, ``key_text``, ``reason`` ('null' or 'duplicate'),
    ``row_count``. A null key is only ever reported as 'null'.
    """
    grouped = (df.groupBy(*[F.col(k) for k in keys])
               .agg(F.count(F.lit(1)).alias("row_count")))
    has_null = any_null(keys)
    return (grouped
            .where(has_null | (F.col("row_count") > 1))
            .withColumn("key_text", key_text(keys))
            .withColumn("reason", F.when(has_null, F.lit("null")).otherwise(F.lit("duplicate"))))


def assert_unique_key(df: DataFrame, keys: Sequence[str], table: str = "table") -> None:
    """Fail when ``keys`` repeat or contain a null in ``df``.

    Only the key columns are read; the check is one aggregation job.
    """
    bad = key_violations(df.select(*keys), keys).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['key_text']} ({r['reason']}, {r['row_count']} rows)" for r in bad)
        raise KeyViolation(f"{table}: key ({', '.join(keys)}) violated: {shown}")


def domain_violations(df: DataFrame, column: str, values: Sequence[str] | None = None,
                      pattern: str | None = None, null_allowed: bool = False) -> DataFrame:
    """Values of ``column`` outside a domain, with counts.

    The domain is a list of allowed values or a regular expression that must
    match the whole text; comparison is exact. Columns: ``value``, ``row_count``.
    """
    c = F.col(column)
    ok = F.lit(True)
    if values is not None:
        ok = ok & c.isin(list(values))
    if pattern is not None:
        ok = ok & c.rlike(pattern)
    bad = c.isNull() if not null_allowed else F.lit(False)
    bad = bad | (c.isNotNull() & ~ok)
    return (df.where(bad).groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def assert_in_domain(df: DataFrame, column: str, values: Sequence[str], table: str = "table") -> None:
    bad = domain_violations(df.select(column), column, values).limit(5).collect()
    if bad:
        raise DomainViolation(f"{table}.{column}: values outside the domain: "
                              + ", ".join(repr(r["value"]) for r in bad))


def row_digest(df: DataFrame) -> Column:
    """128 bits that stand for a whole row, so that repeated rows can be counted without keeping their texts.

    Each value is followed by whether it is null, as hashes skip nulls.
    """
    told = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*told).alias("a"), F.xxhash64(F.lit(1), *told).alias("b"))


def table_diff(a: DataFrame, b: DataFrame, left: str = "left_only", right: str = "right_only") -> DataFrame:
    """Rows of ``a`` and ``b`` beyond their count in the other, nulls equal to nulls.

    One output row per surplus copy, with a leading ``side`` column.
    """
    cols = a.columns
    b = b.select(*cols)
    return (a.exceptAll(b).select(F.lit(left).alias("side"), *cols)
            .unionByName(b.exceptAll(a).select(F.lit(right).alias("side"), *cols)))

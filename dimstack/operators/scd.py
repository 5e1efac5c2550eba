"""Slowly changing dimensions: type 2 in full and incremental form, types 0, 1 and 3.

Change detection always compares null-safely, so a value that becomes null
(or stops being null) is a change, and equal nulls are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.functions.columns import null_safe_equal_all


def change_streaks(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str]) -> DataFrame:
    """Adds ``_changed`` (0 on an entity's first row, 1 when a tracked value differs
    from the previous row's) and ``_streak``, its running sum.

    Both windows share one partitioning and ordering, so Spark sorts once.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev_equal = null_safe_equal_all([F.lag(c, 1).over(w) for c in tracked], [F.col(c) for c in tracked])
    first = F.lag(F.lit(1), 1).over(w).isNull()
    changed = F.when(first | ~prev_equal, 1).otherwise(0)
    return (df.withColumn("_changed", changed)
            .withColumn("_streak", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def scd2_backfill(df: DataFrame, keys: Sequence[str], period: str, tracked: Sequence[str],
                  start: str, end: str, as_of_col: str, as_of) -> DataFrame:
    """Collapse per-period rows up to ``as_of`` into one row per streak of equal values.

    ``start`` and ``end`` are the first and last period of the streak, inclusive.
    """
    upto = df.where(F.col(period) <= F.lit(as_of))
    streaks = change_streaks(upto, keys, period, tracked)
    return (streaks.groupBy(*keys, "_streak")
            .agg(*[F.first(c).alias(c) for c in tracked],
                 F.min(period).alias(start), F.max(period).alias(end))
            .select(*keys, *tracked, start, end, F.lit(as_of).alias(as_of_col)))


def classify_changes(open_rows: DataFrame, today: DataFrame, keys: Sequence[str],
                     tracked: Sequence[str]) -> DataFrame:
    """One full outer join of the open rows with today's values, with a ``change_class``.

    Classes: unchanged, changed, new (only today), absent (only an open row).
    Today's tracked values come out as ``_t_<col>``; the open row's columns keep
    their names under the alias ``o``.
    """
    o = open_rows.withColumn("_open", F.lit(True)).alias("o")
    t = today.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tracked], F.lit(True).alias("_in_today")).alias("t")
    j = o.join(t, on=list(keys), how="full")
    same = null_safe_equal_all([F.col(f"o.{c}") for c in tracked], [F.col(f"_t_{c}") for c in tracked])
    cls = (F.when(F.col("_open").isNotNull() & F.col("_in_today").isNotNull(),
                  F.when(same, "unchanged").otherwise("changed"))
           .when(F.col("_in_today").isNotNull(), "new")
           .otherwise("absent"))
    return j.withColumn("change_class", cls)


def scd2_step(scd: DataFrame, today: DataFrame, keys: Sequence[str], tracked: Sequence[str],
              start: str, end: str, as_of_col: str, as_of, distinct: bool = True) -> DataFrame:
    """Advance a type-2 table from ``as_of - 1`` to ``as_of`` with today's values.

    Closed rows (end before ``as_of - 1``) pass through without a shuffle.
    An open row whose values equal today's extends its end to ``as_of``; a
    changed entity keeps its old row and gains ``[as_of, as_of]``; a new
    entity gets ``[as_of, as_of]``; an open row whose entity is absent today
    is kept as it is. All rows are stamped with ``as_of``.
    """
    prev = as_of - 1
    closed = scd.where(F.col(end) < F.lit(prev))
    open_rows = scd.where(F.col(end) == F.lit(prev))
    j = classify_changes(open_rows, today, keys, tracked)
    old_row = F.struct(*[F.col(f"o.{c}").alias(c) for c in tracked],
                       F.col(f"o.{start}").alias(start), F.col(f"o.{end}").alias(end))
    extended = F.struct(*[F.col(f"o.{c}").alias(c) for c in tracked],
                        F.col(f"o.{start}").alias(start), F.lit(as_of).alias(end))
    fresh = F.struct(*[F.col(f"_t_{c}").alias(c) for c in tracked],
                     F.lit(as_of).alias(start), F.lit(as_of).alias(end))
    cls = F.col("change_class")
    rows = (F.when(cls == "unchanged", F.array(extended))
            .when(cls == "changed", F.array(old_row, fresh))
            .when(cls == "new", F.array(fresh))
            .otherwise(F.array(old_row)))
    advanced = j.select(*keys, F.inline(rows))
    out = (closed.select(*keys, *tracked, start, end)
           .unionByName(advanced.select(*keys, *tracked, start, end))
           .withColumn(as_of_col, F.lit(as_of)))
    return out.distinct() if distinct else out


def scd2_open_ended(df: DataFrame, keys: Sequence[str], order: str, tracked: Sequence[str],
                    start: str = "start_date", end: str = "end_date", current: str = "is_current") -> DataFrame:
    """Type-2 versions over ordered snapshots with half-open ``[start, end)`` validity.

    A version starts at the first snapshot and wherever the tracked values
    differ from the previous snapshot present; it ends where the next version
    starts, and the last version has a null end.
    """
    streaks = change_streaks(df, keys, order, tracked).where(F.col("_changed") == 1)
    w = Window.partitionBy(*keys).orderBy(start)
    return (streaks.select(*keys, *tracked, F.col(order).alias(start))
            .withColumn(end, F.lead(start, 1).over(w))
            .withColumn(current, F.col(end).isNull()))


def latest_values(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str],
                  non_null: bool = True) -> list[Column]:
    """Aggregate expressions: each attribute from the latest row by ``order``.

    With ``non_null`` the latest row where that attribute is not null; ties on
    ``order`` go to the greatest value.
    """
    out = []
    for a in attrs:
        s = F.struct(F.col(order).alias("o"), F.col(a).alias("v"))
        if non_null:
            s = F.when(F.col(a).isNotNull(), s)
        out.append(F.max(s)["v"].alias(a))
    return out


def scd_type0(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str],
              first_col: str) -> DataFrame:
    """First recorded values, kept forever: the attributes of the earliest row."""
    first = F.min(F.struct(F.col(order).alias("_o"), *[F.col(a).alias(a) for a in attrs])).alias("_f")
    return df.groupBy(*keys).agg(first).select(*keys, F.col("_f._o").alias(first_col),
                                                *[F.col(f"_f.{a}").alias(a) for a in attrs])


def scd_type1(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str], as_of,
              as_of_col: str) -> DataFrame:
    """Latest values only, nulls included, from rows up to an explicit cutoff."""
    last = F.max(F.struct(F.col(order).alias("_o"), *[F.col(a).alias(a) for a in attrs])).alias("_l")
    return (df.where(F.col(order) <= F.lit(as_of)).groupBy(*keys).agg(last)
            .select(*keys, F.col("_l._o").alias(as_of_col), *[F.col(f"_l.{a}").alias(a) for a in attrs]))


def scd_type3(df: DataFrame, keys: Sequence[str], order: str, attr: str,
              original: str, current: str, changed_at: str) -> DataFrame:
    """Original value, current value and when the value last changed (null if never)."""
    streaks = change_streaks(df, keys, order, [attr])
    change_time = F.when((F.col("_changed") == 1) & (F.col("_streak") > 1), F.col(order))
    return (streaks.groupBy(*keys)
            .agg(F.min(F.struct(F.col(order).alias("o"), F.col(attr).alias("v")))["v"].alias(original),
                 F.max(F.struct(F.col(order).alias("o"), F.col(attr).alias("v")))["v"].alias(current),
                 F.max(change_time).alias(changed_at)))


def join_as_of(facts: DataFrame, versions: DataFrame, keys: Sequence[str], at: Column,
               start: str, end: str, attrs: Sequence[str]) -> DataFrame:
    """Attach to each fact the version valid at ``at``: ``start <= at`` and (end null or at < end).

    An equi-join on the entity key with the validity range as a residual
    predicate; a left join keeps facts without a valid version.
    """
    f = facts.withColumn("_at", at).alias("f")
    v = versions.select(*keys, start, end, *[F.col(a).alias(f"_v_{a}") for a in attrs]).alias("v")
    cond = [F.col(f"f.{k}") == F.col(f"v.{k}") for k in keys]
    cond.append(F.col(f"v.{start}") <= F.col("f._at"))
    cond.append(F.col(f"v.{end}").isNull() | (F.col("f._at") < F.col(f"v.{end}")))
    j = f.join(v, on=cond, how="left")
    return j.select("f.*", *[F.col(f"_v_{a}").alias(a) for a in attrs]).drop("_at")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matching keys take the update's row, new keys are inserted, the rest kept."""
    cols = target.columns
    kept = target.join(updates.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(updates.select(*cols))

"""Cumulative tables: one row per entity and period carrying its history in an array.

Two routes build the same snapshots:

* :func:`cumulate_step` advances the table by one period from the previous
  snapshot and that period's rows (joined to the snapshot on the entity key);
* :func:`snapshot_spine` builds all periods at once: one aggregation per entity
  collects its per-period rows (bounded by the number of periods), and every
  snapshot is read off that array, so the whole backfill costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_period(df: DataFrame, period: str) -> DataFrame:
    """Earliest period present, where a cumulation starts (one row, column ``first_period``)."""
    return df.agg(F.min(period).alias("first_period"))


def cumulate_step(prev: DataFrame | None, today: DataFrame, keys: Sequence[str], *,
                  attrs: Sequence[str], history: str, today_items: str,
                  derive: Mapping[str, str], steady: Sequence[str] = (), spark=None) -> DataFrame:
    """Advance a cumulative table by one period.

    ``prev`` is the snapshot of the period before (``None`` on the first run);
    ``today`` holds one row per entity present in the period, with ``attrs`` and
    an array column ``today_items`` of the period's history elements.

    Attributes take today's value, else yesterday's; the history grows by
    today's elements or is carried. ``derive`` maps each remaining output
    column to a SQL expression over the new row, which may use ``history`` and
    the flag ``_present`` (the entity has rows today). Those named in ``steady``
    change only with the history, so an absent entity keeps yesterday's value.

    Known entities and new ones are two joins rather than one full outer join:
    while a period's rows are few enough to broadcast, the snapshot with its long
    histories stays where it is stored, and only its keys are looked up for new entities.
    """
    spark = spark or today.sparkSession
    keep = ", ".join(f"`{c}`" for c in (*keys, *attrs, history))
    fresh = (f"SELECT {', '.join(f't.`{c}`' for c in (*keys, *attrs))}, "
             f"t.`{today_items}` AS `{history}`, true AS _present FROM {{today}} t")
    derived = ", ".join(f"{expr} AS `{name}`" for name, expr in derive.items())
    if prev is None:
        return spark.sql(f"SELECT {keep}, {derived} FROM ({fresh})", today=today)
    on = " AND ".join(f"t.`{k}` = p.`{k}`" for k in keys)
    present = f"t.`{keys[0]}` IS NOT NULL"
    cols = [*(f"p.`{k}`" for k in keys), *(f"coalesce(t.`{c}`, p.`{c}`) AS `{c}`" for c in attrs),
            f"CASE WHEN NOT ({present}) THEN p.`{history}` "
            f"WHEN p.`{history}` IS NULL THEN t.`{today_items}` "
            f"ELSE concat(p.`{history}`, t.`{today_items}`) END AS `{history}`",
            f"{present} AS _present", *(f"p.`{c}` AS `_last_{c}`" for c in steady)]
    known = f"SELECT {', '.join(cols)} FROM {{prev}} p LEFT JOIN {{today}} t ON {on}"
    carried = ", ".join(f"CASE WHEN _present THEN {expr} ELSE `_last_{name}` END AS `{name}`" if name in steady
                        else f"{expr} AS `{name}`" for name, expr in derive.items())
    return spark.sql(f"SELECT {keep}, {carried} FROM ({known}) UNION ALL "
                     f"SELECT {keep}, {derived} FROM ({fresh} LEFT ANTI JOIN {{prev}} p ON {on})",
                     today=today, prev=prev)


def snapshot_spine(per_entity: DataFrame, elements: str, period_field: str, lo: int, hi: int,
                   period_out: str) -> DataFrame:
    """Explode one row per entity into one row per period from its first period to ``hi``.

    The first period is the smallest ``period_field`` among the elements, no
    earlier than ``lo``; an entity whose first period lies after ``hi`` gets no
    row (the range is filtered before the series is built, so it never counts down).
    Adds ``period_out`` and ``_upto``: the elements with period <= that period.
    """
    first = F.greatest(F.array_min(F.transform(F.col(elements), lambda x: x[period_field])), F.lit(lo))
    return (per_entity
            .where(first <= F.lit(hi))
            .withColumn(period_out, F.explode(F.sequence(first, F.lit(hi))))
            .withColumn("_upto", F.filter(F.col(elements), lambda x: x[period_field] <= F.col(period_out))))


def last_non_null(elements: Column, field: str) -> Column:
    """``field`` of the last element where it is not null (null when none)."""
    return F.try_element_at(F.filter(elements, lambda x: x[field].isNotNull()), F.lit(-1))[field]


def unnest_history(df: DataFrame, keys: Sequence[str], history: str) -> DataFrame:
    """One row per history element, its fields as columns; empty histories give no row."""
    return df.select(*keys, F.inline(F.col(history)))


def pack_periods(df: DataFrame, keys: Sequence[str], period: str, cols: Sequence[str],
                 packed: str, count_col: str | None = None) -> DataFrame:
    """Entity x period rows packed into one array per entity, ascending by period.

    The inverse is :func:`unnest_history`. The array holds every row of the
    entity, so it is as large as the entity's periods: pack only bounded ranges.
    """
    element = F.struct(F.col(period).alias(period), *[F.col(c).alias(c) for c in cols])
    out = df.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias(packed))
    if count_col:
        out = out.withColumn(count_col, F.size(packed))
    return out


def improvement_top_k(df: DataFrame, key: str, history: str, field: str, k: int,
                      first_alias: str, last_alias: str, ratio_alias: str) -> DataFrame:
    """First and last value of a history field, their ratio, and the ``k`` highest ratios.

    A zero first value counts as 1. Null ratios rank above all numbers, ties by
    key ascending. The ratio is computed in double and returned as float.
    """
    first = F.try_element_at(F.col(history), F.lit(1))[field]
    last = F.try_element_at(F.col(history), F.lit(-1))[field]
    den = F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    ratio = (last.cast("double") / den).cast("float")
    return (df.select(key, first.alias(first_alias), last.alias(last_alias), ratio.alias(ratio_alias))
            .orderBy(F.col(ratio_alias).desc_nulls_first(), F.col(key).asc())
            .limit(k))


def growth_states(active: DataFrame, keys: Sequence[str], period: str, hi, step_days: bool = False) -> DataFrame:
    """Growth-accounting state per entity and period, from first activity to ``hi``.

    ``active`` has one row per entity and period in which it was active (any
    repeats are removed here). States: new, retained, churned, resurrected,
    stale. Works on integer periods, or on dates when ``step_days`` is set.

    Each state depends only on activity in the period and the one before, and
    whether the entity was active earlier, which the spine answers per row
    from the entity's sorted activity array (bounded by the number of periods).
    """
    act = active.select(*keys, F.col(period).alias("_p")).distinct()
    per = act.groupBy(*keys).agg(F.sort_array(F.collect_list("_p")).alias("_acts"))
    first = F.col("_acts")[0]
    one = F.expr("INTERVAL 1 DAY") if step_days else F.lit(1)
    spine = (per.where(first <= F.lit(hi))
             .withColumn("p", F.explode(F.sequence(first, F.lit(hi), one) if step_days
                                        else F.sequence(first, F.lit(hi)))))
    prev = F.col("p") - one if not step_days else F.date_sub(F.col("p"), 1)
    now_active = F.array_contains("_acts", F.col("p"))
    prev_active = F.array_contains("_acts", prev)
    state = (F.when(now_active & (F.col("p") == first), "new")
             .when(now_active & prev_active, "retained")
             .when(~now_active & prev_active, "churned")
             .when(now_active, "resurrected")
             .otherwise("stale"))
    return spine.select(*keys, F.col("p").alias(period), state.alias("state"))

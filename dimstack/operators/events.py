"""Event-log operators: interval joins, sessions, funnels and growth accounting.

Time-range conditions between events of one user are written as equi-joins
on (user, time bucket) plus a residual range predicate, with the bucket as
wide as the range. A user with a huge share of all events is then spread over
many join keys instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide time bucket holding ``ts`` (a timestamp without time zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(seconds)).cast("long")


def within_after(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                 seconds: int) -> DataFrame:
    """Rows of ``left`` with a row of ``right`` of the same ``key`` whose time lies in
    [left_ts, left_ts + seconds], both ends included (a semi join).

    Each left row looks into the bucket of its own time. Right rows stand in their
    own bucket and in the one before, so the two buckets that a range can touch
    are covered and no left row comes back twice.
    """
    width = max(int(seconds), 1)
    own = _bucket(F.col(right_ts), width)
    lb = left.withColumn("_b", _bucket(F.col(left_ts), width))
    rb = right.select(F.col(key).alias("_rk"), F.col(right_ts).alias("_rt"), F.explode(F.array(own, own - 1)).alias("_rb"))
    cond = ((lb[key] == rb["_rk"]) & (lb["_b"] == rb["_rb"]) & (rb["_rt"] >= lb[left_ts])
            & (rb["_rt"] <= lb[left_ts] + F.expr(f"INTERVAL {width} SECONDS")))
    return lb.join(rb, cond, "left_semi").drop("_b")


def sessionize(events: DataFrame, user: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
               aggs: list[Column] | None = None) -> DataFrame:
    """Sessions per user: a new session starts after more than ``gap_seconds`` of inactivity.

    Work is split by (user, time bucket): gaps are found inside each bucket
    with a window, and sessions crossing bucket borders are stitched from one
    small row per bucket. A user with most of the events is thus spread over
    its buckets. Returns ``user, session_start, session_end`` and ``aggs``.
    """
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    e = events.withColumn("_bk", _bucket(F.col(ts), bucket_seconds))
    w = Window.partitionBy(user, "_bk").orderBy(ts)
    e = (e.withColumn("_prev", F.lag(ts, 1).over(w))
         .withColumn("_local_new", F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap)))
    local_start = F.max(F.when(F.col("_local_new"), F.col(ts))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    e = e.withColumn("_lstart", local_start)
    # One row per (user, bucket): first and last event, first and last local session start.
    b = e.groupBy(user, "_bk").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                   F.max("_lstart").alias("_last_start"))
    wb = Window.partitionBy(user).orderBy("_bk")
    b = b.withColumn("_prev_last", F.lag("_last", 1).over(wb))
    b = b.withColumn("_continues", F.col("_prev_last").isNotNull() & (F.col("_first") <= F.col("_prev_last") + gap))
    # A bucket "breaks" unless it is one local session that continues the previous bucket.
    b = b.withColumn("_breaks", ~(F.col("_continues") & (F.col("_last_start") == F.col("_first"))))
    carried = F.max(F.when(F.col("_breaks"), F.col("_last_start"))).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_carried", F.when(F.col("_continues"), carried))
    j = e.join(b.select(user, "_bk", "_first", "_carried"), [user, "_bk"])
    start = F.when((F.col("_lstart") == F.col("_first")) & F.col("_carried").isNotNull(),
                   F.col("_carried")).otherwise(F.col("_lstart"))
    s = j.withColumn("session_start", start)
    return s.groupBy(user, "session_start").agg(F.max(ts).alias("session_end"), *(aggs or []))


def daily_spine(lo: str, hi: str, spark) -> DataFrame:
    """One row per date ``lo..hi`` inclusive (column ``day``)."""
    return spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))).alias("day"))

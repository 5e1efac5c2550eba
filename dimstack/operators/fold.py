"""Period-by-period loads that may be stopped and resumed.

A cumulative table depends on its own previous period, so a backfill over many
periods runs one Spark job per period, in order. :func:`fold_periods` drives
such a load over a partitioned Parquet table:

* the previous period's partition is read back from storage, which also cuts
  the lineage, so the plan of every step stays one join deep;
* each step's output is key-checked, then written over its own partition only;
* a marker per finished period records progress. A stopped load resumes at the
  first period without a marker and recomputes every period after it, since
  those depend on it; a period is never skipped. A load that starts over keeps
  markers of its own, so one stopped midway isn't taken as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimstack.operators.quality import assert_unique_key
from dimstack.sources.warehouse import (folder_bytes, list_names, overwrite_partition, partition_text,
                                        path_exists, read_partition, touch, partition_dir)

PROGRESS = "_progress"
FILE_BYTES = 1 << 20


class MissingPeriod(RuntimeError):
    """A step was asked to run before the period it builds on exists."""


def progress_dir(table: str) -> str:
    return f"{table.rstrip('/')}/{PROGRESS}"


def latest_load(spark: SparkSession, table: str) -> str | None:
    """Folder with the markers of the last load that was started, None before the first."""
    loads = sorted(n for n in list_names(spark, progress_dir(table)) if n.startswith("load-"))
    return f"{progress_dir(table)}/{loads[-1]}" if loads else None


def start_load(spark: SparkSession, table: str) -> str:
    """Begin a load with no finished period; markers of earlier loads no longer count."""
    last = latest_load(spark, table)
    folder = f"{progress_dir(table)}/load-{int(last.rpartition('-')[2]) + 1 if last else 1:06d}"
    touch(spark, f"{folder}/started")
    return folder


def completed(spark: SparkSession, table: str) -> set[str]:
    """Periods of ``table`` that the latest load recorded as finished."""
    last = latest_load(spark, table)
    return {n[:-len(".done")] for n in list_names(spark, last) if n.endswith(".done")} if last else set()


def mark_done(spark: SparkSession, table: str, period) -> None:
    touch(spark, f"{latest_load(spark, table) or start_load(spark, table)}/{partition_text(period)}.done")


def partition_ready(spark: SparkSession, table: str, column: str, period) -> bool:
    return path_exists(spark, f"{partition_dir(table, column, period)}/_SUCCESS")


def run_step(spark: SparkSession, table: str, schema: T.StructType, column: str, period, previous,
             step: Callable[[DataFrame | None, object], DataFrame], keys: Sequence[str],
             name: str, check_key: bool = True) -> None:
    """Run one period: read the previous partition, build, check the key, overwrite this partition.

    The result isn't cached between the key check and the write: the check joins
    only the key columns, and the write can then adapt its number of tasks and
    files to the data. ``step`` is evaluated twice, so it should read stored tables.
    A step that needn't shuffle the previous partition adds a file for the new rows each
    time; neighbouring tasks are joined so that files don't get ever more and smaller.
    """
    prev = None
    if previous is not None:
        if not partition_ready(spark, table, column, previous):
            raise MissingPeriod(f"{name}: period {partition_text(previous)} has no snapshot; "
                                f"it must be built before {partition_text(period)}")
        prev = read_partition(spark, table, schema, column, previous)
    out = step(prev, period).select(*[f.name for f in schema.fields])
    if check_key:
        assert_unique_key(out, list(keys), f"{name} {partition_text(period)}")
    if prev is not None:
        out = out.coalesce(1 + folder_bytes(spark, partition_dir(table, column, previous)) // FILE_BYTES)
    overwrite_partition(out, table, column, period)
    mark_done(spark, table, period)


def fold_periods(spark: SparkSession, table: str, schema: T.StructType, column: str,
                 periods: Sequence, step: Callable[[DataFrame | None, object], DataFrame],
                 keys: Sequence[str], name: str, resume: bool = True,
                 stop_after=None, check_key: bool = True) -> list:
    """Apply ``step`` to every period in order; returns the periods run in this call.

    ``step(prev, period)`` gets the previous period's snapshot (``None`` for the
    first period of the range) and returns the new one. With ``check_key`` each
    result is checked for unique, non-null ``keys`` before it is written. With ``resume`` the
    load continues at the first period not recorded as finished. ``stop_after``
    ends the run after that period, as an interrupted run would.
    """
    periods = list(periods)
    if not resume:
        start_load(spark, table)
    done = completed(spark, table)
    start = 0
    while start < len(periods) and partition_text(periods[start]) in done:
        start += 1
    ran = []
    for i in range(start, len(periods)):
        previous = periods[i - 1] if i > 0 else None
        run_step(spark, table, schema, column, periods[i], previous, step, keys, name, check_key)
        ran.append(periods[i])
        if stop_after is not None and partition_text(periods[i]) == partition_text(stop_after):
            break
    return ran

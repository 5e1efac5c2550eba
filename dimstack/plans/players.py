"""The cumulative ``players`` table and its type-2 dimension ``player_scd``.

``player_seasons`` delivers one row per player and season, with repeats and
namesakes. A player is ``player_name`` exactly as given. Per season the kept
row is the greatest by (gp, pts, reb, ast), nulls lowest; exact repeats are
one row. Every snapshot ``current_season = S`` holds one row per player seen
in any season up to S, with the whole history in ``season_stats``.

Two routes build snapshots, and they agree row for row:

* :func:`advance_players` runs the season step one season after another and
  writes one partition per season (the way a daily or seasonal load runs);
* :func:`player_snapshots` computes any set of snapshots in one job from one
  aggregation per player; it serves every query that only reads snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import SCORING_THRESHOLDS, strip_space, tier, tier_sql
from dimstack.operators import cumulative as cum
from dimstack.operators import scd
from dimstack.operators.fold import MissingPeriod, fold_periods, partition_ready, run_step
from dimstack.operators.quality import assert_unique_key, table_diff
from dimstack.operators.versions import table_of
from dimstack.sources.tables import read_source, source_path
from dimstack.sources.warehouse import (new_run_dir, overwrite_partition, read_partition, read_slice, read_table,
                                        source_stamp, stage, stage_once)

FIRST_SEASON = 1996
LAST_SEASON = 2022
ATTRS = ("height", "college", "country", "draft_year", "draft_round", "draft_number")
STAT_FIELDS = ("season", "gp", "pts", "reb", "ast")

SEASON_STATS = T.ArrayType(T.StructType([
    T.StructField("season", T.IntegerType()), T.StructField("gp", T.IntegerType()),
    T.StructField("pts", T.FloatType()), T.StructField("reb", T.FloatType()),
    T.StructField("ast", T.FloatType())]))

PLAYERS_SCHEMA = T.StructType(
    [T.StructField("player_name", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ATTRS]
    + [T.StructField("season_stats", SEASON_STATS),
       T.StructField("scoring_class", T.StringType()),
       T.StructField("years_since_last_season", T.IntegerType()),
       T.StructField("current_season", T.IntegerType()),
       T.StructField("is_active", T.BooleanType())])

PLAYER_SCD_SCHEMA = T.StructType([
    T.StructField("player_name", T.StringType()), T.StructField("scoring_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("start_season", T.IntegerType()),
    T.StructField("end_season", T.IntegerType()), T.StructField("current_season", T.IntegerType())])

PLAYER_COLUMNS = [f.name for f in PLAYERS_SCHEMA.fields]
SCD_COLUMNS = [f.name for f in PLAYER_SCD_SCHEMA.fields]
SCD_TRACKED = ("scoring_class", "is_active")


# ----------------------------------------------------------------- season rows

def player_season_rows(raw: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """One row per (player_name, season) in ``lo..hi``: the kept row of that season.

    The kept row is the greatest struct of (gp, pts, reb, ast, then the other
    columns), which is "greatest by gp, pts, reb, ast, nulls lowest" with a
    deterministic tie-break. Alongside come ``max_<attr>``: each attribute's
    greatest non-null value over all rows of the season, repeats included.
    """
    rest = [c for c in ("team_abbreviation", "age", "weight", "netrtg") + ATTRS]
    order = F.struct(*[F.col(c) for c in ("gp", "pts", "reb", "ast", *rest)])
    kept = F.max(order).alias("_kept")
    return (raw.where((F.col("season") >= lo) & (F.col("season") <= hi) & F.col("player_name").isNotNull())
            .groupBy("player_name", "season")
            .agg(kept, *[F.max(a).alias(f"max_{a}") for a in ATTRS])
            .select("player_name", "season",
                    *[F.col(f"_kept.{c}").alias(c) for c in ("gp", "pts", "reb", "ast", *ATTRS)],
                    *[f"max_{a}" for a in ATTRS]))


def stats_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in STAT_FIELDS])


# ---------------------------------------------------------------- season step

def _derive(season: int) -> dict[str, str]:
    last = "try_element_at(season_stats, -1)"
    years = f"CAST({season} - {last}.season AS INT)"
    return {"scoring_class": tier_sql(f"{last}.pts", SCORING_THRESHOLDS),
            "years_since_last_season": years,
            "current_season": f"CAST({season} AS INT)",
            "is_active": f"{years} = 0"}


def player_step(prev: DataFrame | None, rows: DataFrame, season: int,
                max_inactive: int | None = None) -> DataFrame:
    """Snapshot of ``season`` from the previous snapshot and the kept rows of ``season``.

    With ``max_inactive`` a player whose years since the last season would
    exceed it is dropped; if they play again they re-enter as a new player.
    """
    today = rows.where(F.col("season") == season).selectExpr(
        "player_name", *ATTRS,
        f"array(struct({', '.join(STAT_FIELDS)})) AS _items")
    out = cum.cumulate_step(prev, today, ["player_name"], attrs=ATTRS, history="season_stats",
                            today_items="_items", derive=_derive(season))
    if max_inactive is not None:
        out = out.where(F.col("years_since_last_season") <= max_inactive)
    return out


def advance_players(spark: SparkSession, rows: DataFrame, table: str, lo: int = FIRST_SEASON,
                    hi: int = LAST_SEASON, resume: bool = True, stop_after: int | None = None,
                    max_inactive: int | None = None, stored: str | None = None) -> list[int]:
    """Run the season step for every season ``lo..hi`` in order over ``table``.

    Writes one partition ``current_season=S`` per season, each checked for a
    unique, non-null player_name first. Resumes after the last finished season.
    ``stored`` is the folder that holds ``rows`` by season, if there is one: each step
    then opens its own season only.
    """
    def step(prev: DataFrame | None, season: int) -> DataFrame:
        return player_step(prev, read_slice(rows, stored, "season", season) if stored else rows, season, max_inactive)
    return fold_periods(spark, table, PLAYERS_SCHEMA, "current_season", range(lo, hi + 1), step,
                        ["player_name", "current_season"], "players", resume=resume, stop_after=stop_after)


# --------------------------------------------------------- snapshots at once

def player_snapshots(rows: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON,
                     static: str = "latest", only: int | None = None) -> DataFrame:
    """Snapshots ``current_season = lo..hi`` (or only ``only``) in one job.

    One aggregation per player collects the kept season rows (at most one per
    season of the range); each snapshot row filters that array to seasons up to
    its own. ``static='latest'`` takes each attribute's latest non-null value as
    of the snapshot, which is what the season step does; ``static='max'`` takes
    its greatest value over all the player's rows of the range.
    """
    element = F.struct(*[F.col(c) for c in STAT_FIELDS], *[F.col(a) for a in ATTRS])
    per = rows.groupBy("player_name").agg(
        F.sort_array(F.collect_list(element)).alias("_all"),
        *[F.max(f"max_{a}").alias(f"max_{a}") for a in ATTRS])
    if only is not None:
        snap = cum.snapshot_spine(per, "_all", "season", only, only, "current_season")
    else:
        snap = cum.snapshot_spine(per, "_all", "season", lo, hi, "current_season")
    upto = F.col("_upto")
    last = F.try_element_at(upto, F.lit(-1))
    years = (F.col("current_season") - last["season"]).cast("int")
    attrs = ([cum.last_non_null(upto, a).alias(a) for a in ATTRS] if static == "latest"
             else [F.col(f"max_{a}").alias(a) for a in ATTRS])
    return snap.select(
        "player_name", *attrs,
        F.transform(upto, lambda x: F.struct(*[x[c].alias(c) for c in STAT_FIELDS])).cast(SEASON_STATS).alias("season_stats"),
        tier(last["pts"], SCORING_THRESHOLDS).alias("scoring_class"),
        years.alias("years_since_last_season"),
        F.col("current_season").cast("int").alias("current_season"),
        (years == 0).alias("is_active"))


def player_states(rows: DataFrame, lo: int = FIRST_SEASON, hi: int = LAST_SEASON) -> DataFrame:
    """(player_name, current_season, scoring_class, is_active) of every snapshot, without the arrays."""
    snaps = player_snapshots(rows, lo, hi)
    return snaps.select("player_name", "current_season", "scoring_class", "is_active")


def prune_inactive_snapshot(rows: DataFrame, season: int, max_inactive: int,
                            lo: int = FIRST_SEASON) -> DataFrame:
    """The ``season`` snapshot of a table that drops players inactive for more than ``max_inactive``.

    Equivalent to running the season step with pruning from ``lo``: a gap of
    more than ``max_inactive + 1`` seasons between two played seasons drops
    the player, and the later season starts a new stint. The snapshot holds the
    current stint of each player still within the limit.
    """
    played = rows.where((F.col("season") >= lo) & (F.col("season") <= season))
    from pyspark.sql import Window
    w = Window.partitionBy("player_name").orderBy("season")
    stint = F.sum(F.when(F.col("season") - F.lag("season", 1).over(w) > max_inactive + 1, 1)
                  .otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    with_stint = played.withColumn("_stint", stint)
    last_stint = with_stint.withColumn("_last", F.max("_stint").over(Window.partitionBy("player_name")))
    current = last_stint.where(F.col("_stint") == F.col("_last")).drop("_stint", "_last")
    snap = player_snapshots(current, lo, season, only=season)
    return snap.where(F.col("years_since_last_season") <= max_inactive)


# -------------------------------------------------------------- type-2 table

def player_scd_backfill_df(states: DataFrame, as_of: int) -> DataFrame:
    return scd.scd2_backfill(states, ["player_name"], "current_season", SCD_TRACKED,
                             "start_season", "end_season", "current_season", as_of).select(*SCD_COLUMNS)


def player_scd_step_df(prev_scd: DataFrame, snapshot: DataFrame, as_of: int) -> DataFrame:
    today = snapshot.select("player_name", *SCD_TRACKED)
    return scd.scd2_step(prev_scd, today, ["player_name"], SCD_TRACKED, "start_season", "end_season",
                         "current_season", as_of, distinct=True).select(*SCD_COLUMNS)


def write_scd_partition(df: DataFrame, table: str, as_of: int) -> None:
    assert_unique_key(df, ["player_name", "start_season"], f"player_scd {as_of}")
    overwrite_partition(df, table, "current_season", as_of)


# ==================================================================== queries

def _rows(spark: SparkSession, sf_dir: str, hi: int = LAST_SEASON) -> DataFrame:
    return player_season_rows(read_source(spark, sf_dir, "player_seasons"), FIRST_SEASON, hi)


def _staged_rows(spark: SparkSession, sf_dir: str, run: str, hi: int = LAST_SEASON) -> DataFrame:
    """The kept season rows, written once partitioned by season, so each step reads one folder."""
    return stage(_rows(spark, sf_dir, hi), f"{run}/player_season_rows", "season")


def players_cumulative_step(spark: SparkSession, sf_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Advance the players table season by season from 1996 to ``season``; the last snapshot."""
    run = new_run_dir(spark, "players")
    advance_players(spark, _staged_rows(spark, sf_dir, run, season), f"{run}/players", FIRST_SEASON, season,
                    stored=f"{run}/player_season_rows")
    return read_table(spark, f"{run}/players", PLAYERS_SCHEMA).where(F.col("current_season") == season)


def players_sequential_backfill(spark: SparkSession, sf_dir: str, last: int = LAST_SEASON) -> DataFrame:
    """Fill every season from 1996 to ``last`` one after another; the whole table.

    Called again after a stop, it goes on at the first season that isn't complete.
    """
    table = table_of(spark, sf_dir, "players", PLAYERS_SCHEMA, "current_season")
    load = table.open_load(f"{source_stamp(spark, source_path(sf_dir, 'player_seasons'))}\nto {last}")
    stored = load.replace("/load=", "/season-rows-")
    rows = stage_once(_rows(spark, sf_dir, last), stored, "season")
    advance_players(spark, rows, load, FIRST_SEASON, last, stored=stored)
    return table.publish(load)


def players_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All snapshots 1996..2022 in one job, static attributes as each player's maximum."""
    table = table_of(spark, sf_dir, "players_at_once", PLAYERS_SCHEMA, "current_season", ["player_name", "current_season"])
    return table.replace(player_snapshots(_rows(spark, sf_dir), static="max"))


def _snapshot(spark: SparkSession, sf_dir: str, season: int = LAST_SEASON) -> DataFrame:
    return player_snapshots(_rows(spark, sf_dir, season), FIRST_SEASON, season, only=season)


def players_history_unnest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2022 snapshot flattened to one row per player and season of its history."""
    return cum.unnest_history(_snapshot(spark, sf_dir), ["player_name"], "season_stats")


def players_improvement_top10(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten players whose latest points per game improved most over their first season."""
    return cum.improvement_top_k(_snapshot(spark, sf_dir), "player_name", "season_stats", "pts", 10,
                                 "first_pts", "latest_pts", "improvement_ratio")


def recent_form(snapshot: DataFrame, season: int, n: int) -> DataFrame:
    """Games, mean and peak points over the last ``n`` seasons of each history.

    Reads only the snapshot's arrays: no shuffle, no regrouping of the source.
    """
    recent = F.filter("season_stats", lambda x: x["season"] > F.lit(season - n))
    pts = F.filter(F.transform(recent, lambda x: x["pts"]), lambda p: p.isNotNull())
    total_gp = F.aggregate(recent, F.lit(0).cast("long"),
                           lambda acc, x: acc + F.coalesce(x["gp"].cast("long"), F.lit(0).cast("long")))
    sum_pts = F.aggregate(pts, F.lit(0.0).cast("double"), lambda acc, p: acc + p.cast("double"))
    return snapshot.select(
        "player_name",
        F.size(recent).cast("int").alias("seasons_played"),
        total_gp.alias("total_gp"),
        F.when(F.size(pts) > 0, sum_pts / F.size(pts)).alias("mean_pts"),
        F.array_max(pts).alias("peak_pts"))


def players_recent_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per player, seasons, games, mean and peak points in 2020..2022 from the 2022 history."""
    return recent_form(_snapshot(spark, sf_dir), LAST_SEASON, 3)


def players_prune_inactive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """2022 snapshot of a players table that stops carrying players inactive over five seasons."""
    return prune_inactive_snapshot(_rows(spark, sf_dir), LAST_SEASON, 5).select(*PLAYER_COLUMNS)


def tier_transitions(snaps: DataFrame, lo: int) -> DataFrame:
    """Moves between scoring classes from each snapshot to the next.

    The class at S-1 is read from the S snapshot's own history (the last
    element up to S-1), so no self-join of snapshots is needed.
    """
    before = F.filter("season_stats", lambda x: x["season"] <= F.col("current_season") - 1)
    first = F.col("season_stats")[0]["season"]
    from_class = F.when(first <= F.col("current_season") - 1,
                        tier(F.try_element_at(before, F.lit(-1))["pts"], SCORING_THRESHOLDS)).otherwise(F.lit("new"))
    return (snaps.where(F.col("current_season") > lo)
            .groupBy(F.col("current_season").alias("season"), from_class.alias("from_class"),
                     F.col("scoring_class").alias("to_class"))
            .agg(F.count(F.lit(1)).alias("players")))


def player_tier_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of players per (season, class before, class now), 1997..2022."""
    return tier_transitions(player_snapshots(_rows(spark, sf_dir)), FIRST_SEASON)


def players_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New, retained, churned, resurrected and stale players per season."""
    raw = read_source(spark, sf_dir, "player_seasons")
    active = raw.where((F.col("season") >= FIRST_SEASON) & (F.col("season") <= LAST_SEASON)
                       & F.col("player_name").isNotNull()).select("player_name", "season")
    states = cum.growth_states(active, ["player_name"], "season", LAST_SEASON)
    return states.groupBy("season", "state").agg(F.count(F.lit(1)).alias("players"))


def player_master_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One master row per trimmed player name with the latest known value of each attribute."""
    raw = read_source(spark, sf_dir, "player_seasons").withColumn("player_name", strip_space("player_name"))
    attrs = ("height", "weight", "college", "country", "draft_year", "draft_round", "draft_number")
    return (raw.where(F.col("player_name").isNotNull()).groupBy("player_name")
            .agg(*scd.latest_values(raw, ["player_name"], "season", attrs),
                 F.min("season").alias("first_season"), F.max("season").alias("last_season"),
                 F.count_distinct("season").cast("int").alias("seasons")))


def _scd_backfill_table(spark: SparkSession, rows: DataFrame, table: str, as_of: int) -> DataFrame:
    df = player_scd_backfill_df(player_states(rows, FIRST_SEASON, as_of), as_of)
    write_scd_partition(df, table, as_of)
    return read_partition(spark, table, PLAYER_SCD_SCHEMA, "current_season", as_of)


def player_scd_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 dimension of (scoring_class, is_active) as of 2022, in one full load."""
    table = new_run_dir(spark, "player_scd") + "/player_scd"
    return _scd_backfill_table(spark, _rows(spark, sf_dir), table, LAST_SEASON)


def scd_incremental_step(spark: SparkSession, players_table: str, scd_table: str, season: int) -> DataFrame:
    """Advance ``scd_table`` to ``season`` from its ``season - 1`` partition and the
    ``season`` players snapshot only; writes and returns the new partition."""
    for tbl, what in ((scd_table, "dimension"), (players_table, "players snapshot")):
        p = season - 1 if tbl == scd_table else season
        if not partition_ready(spark, tbl, "current_season", p):
            raise MissingPeriod(f"the {what} partition {p} is missing")
    prev = read_partition(spark, scd_table, PLAYER_SCD_SCHEMA, "current_season", season - 1)
    snap = read_partition(spark, players_table, PLAYERS_SCHEMA, "current_season", season)
    write_scd_partition(player_scd_step_df(prev, snap, season), scd_table, season)
    return read_partition(spark, scd_table, PLAYER_SCD_SCHEMA, "current_season", season)


def _incremental_setup(spark: SparkSession, sf_dir: str, season: int):
    run = new_run_dir(spark, "player_scd_incremental")
    players_table, scd_table = f"{run}/players", f"{run}/player_scd"
    rows = _rows(spark, sf_dir, season)
    _scd_backfill_table(spark, rows, scd_table, season - 1)
    overwrite_partition(player_snapshots(rows, FIRST_SEASON, season, only=season), players_table,
                        "current_season", season)
    return rows, players_table, scd_table


def player_scd_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance the dimension from as-of 2021 to 2022 with the 2022 snapshot only."""
    _, players_table, scd_table = _incremental_setup(spark, sf_dir, LAST_SEASON)
    return scd_incremental_step(spark, players_table, scd_table, LAST_SEASON)


def scd_rerun_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that differ between the full and the incremental load; empty when they agree."""
    rows, players_table, scd_table = _incremental_setup(spark, sf_dir, LAST_SEASON)
    inc = scd_incremental_step(spark, players_table, scd_table, LAST_SEASON)
    full = player_scd_backfill_df(player_states(rows, FIRST_SEASON, LAST_SEASON), LAST_SEASON)
    return table_diff(full, inc, "full_only", "incremental_only")


def scd2_change_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many players were unchanged, changed, new or absent from 2021 to 2022."""
    rows = _rows(spark, sf_dir)
    prev = player_scd_backfill_df(player_states(rows, FIRST_SEASON, LAST_SEASON - 1), LAST_SEASON - 1)
    open_rows = prev.where(F.col("end_season") == LAST_SEASON - 1)
    snap = player_snapshots(rows, only=LAST_SEASON).select("player_name", *SCD_TRACKED)
    classes = scd.classify_changes(open_rows, snap, ["player_name"], SCD_TRACKED)
    return classes.groupBy("change_class").agg(F.count(F.lit(1)).alias("players"))


def run_season(spark: SparkSession, rows: DataFrame, players_table: str, scd_table: str,
               season: int) -> DataFrame:
    """One season's load: the players step, then the type-2 step; a report of what was written.

    Refuses to start unless the previous season's snapshot and dimension
    partition exist. Only the ``season`` partitions are overwritten.
    """
    for tbl, what in ((players_table, "players snapshot"), (scd_table, "player_scd partition")):
        if not partition_ready(spark, tbl, "current_season", season - 1):
            raise MissingPeriod(f"the {what} of {season - 1} is missing")
    run_step(spark, players_table, PLAYERS_SCHEMA, "current_season", season, season - 1,
             lambda prev, s: player_step(prev, rows, s), ["player_name", "current_season"], "players")
    scd_incremental_step(spark, players_table, scd_table, season)
    counts = [("players", players_table, PLAYERS_SCHEMA), ("player_scd", scd_table, PLAYER_SCD_SCHEMA)]
    parts = [read_partition(spark, t, s, "current_season", season)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(season).alias("partition_value"), "row_count")
             for n, t, s in counts]
    return parts[0].unionByName(parts[1])


def season_run(spark: SparkSession, sf_dir: str, season: int = LAST_SEASON) -> DataFrame:
    """Entry point for one season, run on tables prepared up to the season before."""
    run = new_run_dir(spark, "season_run")
    players_table, scd_table = f"{run}/players", f"{run}/player_scd"
    rows = _rows(spark, sf_dir, season)
    prev = player_snapshots(rows, FIRST_SEASON, season - 1, only=season - 1)
    overwrite_partition(prev, players_table, "current_season", season - 1)
    _scd_backfill_table(spark, rows, scd_table, season - 1)
    return run_season(spark, rows, players_table, scd_table, season)


# ====================================================== reference SQL (DuckDB)
# Independent statements of what some queries return, over the raw tables
# registered as views under their own names. They take other routes than the
# Spark jobs (windows where the jobs filter arrays) and serve as test oracles.

KEPT_SEASON_ROWS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY player_name, season
    ORDER BY gp DESC NULLS LAST, pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST,
             team_abbreviation DESC NULLS LAST, age DESC NULLS LAST, weight DESC NULLS LAST,
             netrtg DESC NULLS LAST, height DESC NULLS LAST, college DESC NULLS LAST,
             country DESC NULLS LAST, draft_year DESC NULLS LAST, draft_round DESC NULLS LAST,
             draft_number DESC NULLS LAST) AS rn
  FROM player_seasons
  WHERE season BETWEEN 1996 AND 2022 AND player_name IS NOT NULL) r
WHERE rn = 1
"""

HISTORY_UNNEST_SQL = f"""
SELECT player_name, season, gp, pts, reb, ast FROM ({KEPT_SEASON_ROWS_SQL}) k
"""

IMPROVEMENT_TOP10_SQL = f"""
WITH k AS ({KEPT_SEASON_ROWS_SQL}),
ends AS (
  SELECT DISTINCT player_name,
    first_value(pts) OVER w AS first_pts, last_value(pts) OVER w AS latest_pts
  FROM k WINDOW w AS (PARTITION BY player_name ORDER BY season
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT player_name, first_pts, latest_pts,
  CAST(CAST(latest_pts AS DOUBLE) / CASE WHEN first_pts = 0 THEN 1 ELSE CAST(first_pts AS DOUBLE) END AS FLOAT)
    AS improvement_ratio
FROM ends ORDER BY improvement_ratio DESC NULLS FIRST, player_name LIMIT 10
"""

RECENT_FORM_SQL = f"""
WITH k AS ({KEPT_SEASON_ROWS_SQL}),
players AS (SELECT DISTINCT player_name FROM k),
recent AS (
  SELECT player_name, count(*) AS n, sum(gp) AS gp, avg(CAST(pts AS DOUBLE)) AS mean_pts, max(pts) AS peak
  FROM k WHERE season >= 2020 GROUP BY player_name)
SELECT p.player_name, CAST(coalesce(r.n, 0) AS INTEGER) AS seasons_played,
  CAST(coalesce(r.gp, 0) AS BIGINT) AS total_gp, r.mean_pts, r.peak AS peak_pts
FROM players p LEFT JOIN recent r USING (player_name)
"""

GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT player_name, season FROM player_seasons
           WHERE season BETWEEN 1996 AND 2022 AND player_name IS NOT NULL),
f AS (SELECT player_name, min(season) AS first FROM a GROUP BY player_name),
grid AS (SELECT f.player_name, f.first, s.season FROM f, range(1996, 2023) s(season) WHERE s.season >= f.first),
st AS (
  SELECT g.season,
    CASE WHEN cur.season IS NOT NULL AND g.season = g.first THEN 'new'
         WHEN cur.season IS NOT NULL AND prev.season IS NOT NULL THEN 'retained'
         WHEN cur.season IS NULL AND prev.season IS NOT NULL THEN 'churned'
         WHEN cur.season IS NOT NULL THEN 'resurrected'
         ELSE 'stale' END AS state
  FROM grid g
  LEFT JOIN a cur ON cur.player_name = g.player_name AND cur.season = g.season
  LEFT JOIN a prev ON prev.player_name = g.player_name AND prev.season = g.season - 1)
SELECT CAST(season AS INTEGER) AS season, state, count(*) AS players FROM st GROUP BY ALL
"""

MASTER_DATA_SQL = """
WITH p AS (SELECT trim(player_name, E' \t\n\r\x0B\f') AS player_name, * EXCLUDE (player_name) FROM player_seasons
           WHERE player_name IS NOT NULL)
SELECT player_name,
  arg_max(height, (season, height)) FILTER (WHERE height IS NOT NULL) AS height,
  arg_max(weight, (season, weight)) FILTER (WHERE weight IS NOT NULL) AS weight,
  arg_max(college, (season, college)) FILTER (WHERE college IS NOT NULL) AS college,
  arg_max(country, (season, country)) FILTER (WHERE country IS NOT NULL) AS country,
  arg_max(draft_year, (season, draft_year)) FILTER (WHERE draft_year IS NOT NULL) AS draft_year,
  arg_max(draft_round, (season, draft_round)) FILTER (WHERE draft_round IS NOT NULL) AS draft_round,
  arg_max(draft_number, (season, draft_number)) FILTER (WHERE draft_number IS NOT NULL) AS draft_number,
  min(season) AS first_season, max(season) AS last_season, CAST(count(DISTINCT season) AS INTEGER) AS seasons
FROM p GROUP BY player_name
"""

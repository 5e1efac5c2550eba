"""Jobs that join the fact tables with the histories kept beside them, or take them apart again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.operators.quality import assert_unique_key
from dimstack.plans import app_events, box_scores, players
from dimstack.sources.tables import read_source
from dimstack.sources.warehouse import new_run_dir, stage


def facts_with_class(facts: DataFrame, names: DataFrame, versions: DataFrame) -> DataFrame:
    """Every player-game fact with the scoring class that its player held in its season, null if there is none.

    ``names`` has one player_name per season and player_id; ``versions`` is the
    type-2 table of players by name.
    """
    held = versions.select(F.col("player_name").alias("_name"), "start_season", "end_season", "scoring_class")
    named = facts.join(names, ["season", "player_id"], "left")
    return (named.join(held, (F.col("player_name") == F.col("_name"))
                       & F.col("season").between(F.col("start_season"), F.col("end_season")), "left")
            .drop("_name", "start_season", "end_season"))


def player_scd_point_in_time_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Players, appearances and points per season and the scoring class held at the time."""
    facts = box_scores.box_score_facts(spark, sf_dir)
    season_of = box_scores.unique_games(read_source(spark, sf_dir, "games")).select("game_id", "season")
    names = (read_source(spark, sf_dir, "game_details").join(season_of, "game_id").groupBy("season", "player_id")
             .agg(F.max("player_name").alias("player_name")))
    joined = stage(facts_with_class(facts, names, players.player_scd_backfill(spark, sf_dir)),
                   new_run_dir(spark, "facts_with_class") + "/fct_game_details_classed")
    appearances = F.count_if(~F.col("did_not_play"))
    points = F.sum(F.coalesce("pts", F.lit(0)).cast("long"))
    return (joined.groupBy("season", "scoring_class")
            .agg(F.count_distinct("player_id").alias("players"), appearances.alias("appearances"), points.alias("total_pts"))
            .withColumn("pts_per_appearance", F.when(F.col("appearances") > 0, F.col("total_pts") / F.col("appearances"))))


def split_game_log(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(facts, teams, game sides): the narrow facts and the two dimensions that a widened log repeats."""
    facts = log.select("game_id", "player_id", "team_id", "pts", "seconds_played")
    teams = log.select("team_id", "team_abbreviation", "team_nickname", "team_city").distinct()
    sides = (log.groupBy("game_id", "team_id", "season", "game_date", "is_home", "opponent_team_id")
             .agg(F.count("*").alias("player_rows")))
    return facts, teams, sides


def player_game_log_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the widened log's facts, teams and game sides, check that they restore it, and return the sides."""
    run = new_run_dir(spark, "game_log_split")
    log = stage(box_scores.player_game_log_denormalized(spark, sf_dir), f"{run}/log")
    names = ("facts", "teams", "game_sides")
    facts, teams, sides = (stage(df, f"{run}/{name}") for df, name in zip(split_game_log(log), names))
    for df, keys, name in ((facts, ["game_id", "player_id"], names[0]), (teams, ["team_id"], names[1]),
                           (sides, ["game_id", "team_id"], names[2])):
        assert_unique_key(df, keys, name)
    restored = facts.join(sides, ["game_id", "team_id"]).join(teams, "team_id").select(*log.columns)
    if restored.exceptAll(log).limit(1).count() or log.exceptAll(restored).limit(1).count():
        raise ValueError("joining facts, teams and game sides does not restore the log")
    return sides


def period_range(periods: DataFrame, table: str) -> DataFrame:
    """First, last, distinct and missing periods of ``periods``, a single column of years or days."""
    (name, kind), = periods.dtypes
    distinct = periods.where(F.col(name).isNotNull()).distinct()
    first, last = F.min(name), F.max(name)
    span = F.date_diff(last, first) if kind == "date" else last - first
    return distinct.agg(first.cast("string").alias("first_period"), last.cast("string").alias("last_period"),
                        F.count("*").alias("periods"),
                        F.coalesce(span + 1 - F.count("*"), F.lit(0)).cast("long").alias("missing_periods")
                        ).select(F.lit(table).alias("table_name"), "*")


def cumulation_period_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where a backfill of each cumulative table starts and ends, and how many periods its source lacks."""
    days = app_events.app_facts(spark, sf_dir, "ts_server").where("user_id is not null").select("event_date")
    return reduce(DataFrame.unionByName, [
        period_range(read_source(spark, sf_dir, "player_seasons").select("season"), "player_seasons"),
        period_range(read_source(spark, sf_dir, "actor_films").select("year"), "actor_films"),
        period_range(days, "app_log")])

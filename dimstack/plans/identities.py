"""Linking players between sources that know them by name and by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import strip_space
from dimstack.operators.versions import table_of
from dimstack.plans.box_scores import unique_games
from dimstack.sources.tables import read_source


def link_players(seasons: DataFrame, details: DataFrame, games: DataFrame) -> DataFrame:
    """Each (player_name, season, team_abbreviation) with the player_id that the evidence leaves, if it is one.

    Evidence of the first level is a box score under the same name for the same team in
    that season, of the second one under the name alone. ``match_level`` says which level
    decided, and is ``ambiguous`` where it leaves several ids and ``none`` where there is no
    box score. ``candidates`` counts the ids under the name in the season.
    """
    team = F.col("team_abbreviation")
    asked = seasons.select(strip_space("player_name").alias("player_name"), "season", team).distinct()
    season = unique_games(games).select("game_id", "season")
    seen = (details.join(season, "game_id").where("player_id is not null")
            .select(strip_space("player_name").alias("player_name"), "season", team, "player_id").distinct())
    by_name = seen.groupBy("player_name", "season").agg(F.count_distinct("player_id").alias("candidates"), F.min("player_id").alias("name_id"))
    by_team = (seen.groupBy("player_name", "season", team.alias("_team"))
               .agg(F.count("*").alias("team_ids"), F.min("player_id").alias("team_id")))
    level = (F.when(F.col("candidates").isNull(), "none").when(F.col("team_ids") == 1, "team")
             .when(F.col("team_ids").isNull() & (F.col("candidates") == 1), "name").otherwise("ambiguous"))
    return (asked.join(by_name, ["player_name", "season"], "left").withColumnRenamed("player_name", "_name").withColumnRenamed("season", "_season")
            .join(by_team, (F.col("_name") == F.col("player_name")) & (F.col("_season") == F.col("season")) & team.eqNullSafe(F.col("_team")), "left")
            .withColumn("match_level", level)
            .select(F.col("_name").alias("player_name"), F.col("_season").alias("season"), team,
                    F.when(F.col("match_level") == "team", F.col("team_id")).when(F.col("match_level") == "name", F.col("name_id")).alias("player_id"),
                    "match_level", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))


def player_identity_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stats feed's players with their box-score ids; ambiguous ones are also written aside for review."""
    linked = link_players(*(read_source(spark, sf_dir, t) for t in ("player_seasons", "game_details", "games")))
    bridge = table_of(spark, sf_dir, "player_identity_bridge", linked.schema).replace(linked)
    table_of(spark, sf_dir, "player_identity_review", linked.schema).replace(bridge.where("match_level = 'ambiguous'"))
    return bridge


# ====================================================== reference SQL (DuckDB)

IDENTITY_BRIDGE_SQL = """
WITH asked AS (SELECT DISTINCT trim(player_name) AS n, season AS s, team_abbreviation AS t FROM player_seasons),
seen AS (SELECT DISTINCT trim(d.player_name) AS n, g.season AS s, d.team_abbreviation AS t, d.player_id AS id
  FROM game_details d JOIN games g USING (game_id)),
sets AS (SELECT a.*, (SELECT count(DISTINCT id) FROM seen b WHERE b.n = a.n AND b.s = a.s) AS b,
    (SELECT count(DISTINCT id) FROM seen b WHERE b.n = a.n AND b.s = a.s AND b.t IS NOT DISTINCT FROM a.t) AS a,
    (SELECT min(id) FROM seen b WHERE b.n = a.n AND b.s = a.s) AS b_id,
    (SELECT min(id) FROM seen b WHERE b.n = a.n AND b.s = a.s AND b.t IS NOT DISTINCT FROM a.t) AS a_id FROM asked a)
SELECT n AS player_name, s AS season, t AS team_abbreviation,
  CASE WHEN a = 1 THEN a_id WHEN a = 0 AND b = 1 THEN b_id END AS player_id,
  CASE WHEN a = 1 THEN 'team' WHEN b = 0 THEN 'none' WHEN a = 0 AND b = 1 THEN 'name' ELSE 'ambiguous' END AS match_level,
  b AS candidates FROM sets
"""

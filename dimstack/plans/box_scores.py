"""Basketball box scores: the player-game fact table, team records and the property graph.

Sources: ``games`` (one row per scheduled game, repeats possible),
``game_details`` (one row per game and rostered player, re-sent rows
possible) and ``teams`` (every team delivered twice).

Deduplication rules shared by every job here:

* a game is one row per ``game_id``: the greatest copy by (pts_home, pts_away,
  home_team_wins, home_team_id, visitor_team_id), nulls lowest;
* an appearance is one row per (game_id, player_id): the first copy by pts
  descending, then start_position, team_id, team_abbreviation ascending,
  nulls last;
* a team is one row per ``team_id`` (its copies are identical).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import seconds_from_minutes_text
from dimstack.operators import graph
from dimstack.operators.quality import assert_in_domain, keep_first
from dimstack.operators.versions import table_of
from dimstack.sources.tables import read_source
from dimstack.sources.warehouse import new_run_dir, read_table, shared_root, stage

VERTEX_TYPES = ("game", "player", "team")
EDGE_TYPES = ("plays_against", "shares_team", "plays_in", "plays_on")

FACT_SCHEMA = T.StructType([
    T.StructField("game_id", T.LongType()), T.StructField("player_id", T.LongType()),
    T.StructField("team_id", T.LongType()), T.StructField("game_date", T.DateType()),
    T.StructField("season", T.IntegerType()), T.StructField("is_starter", T.BooleanType()),
    T.StructField("did_not_play", T.BooleanType()), T.StructField("seconds_played", T.IntegerType()),
    T.StructField("pts", T.IntegerType()), T.StructField("reb", T.IntegerType()),
    T.StructField("ast", T.IntegerType()), T.StructField("plus_minus", T.IntegerType())])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

VERTEX_SCHEMA = T.StructType([T.StructField("identifier", T.StringType()),
                              T.StructField("type", T.StringType()),
                              T.StructField("properties", T.StringType())])
EDGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type", "properties")])
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]


# --------------------------------------------------------------- clean inputs

def unique_games(games: DataFrame) -> DataFrame:
    """One row per game_id: the greatest copy, nulls lowest."""
    first = ["pts_home", "pts_away", "home_team_wins", "home_team_id", "visitor_team_id"]
    rest = [c for c in games.columns if c not in first and c != "game_id"]
    kept = F.max(F.struct(*[F.col(c) for c in first + rest])).alias("_k")
    return games.groupBy("game_id").agg(kept).select("game_id", *[F.col(f"_k.{c}").alias(c) for c in first + rest])


def unique_teams(teams: DataFrame) -> DataFrame:
    """One row per team_id (copies of a team are identical; the greatest is taken)."""
    rest = [c for c in teams.columns if c != "team_id"]
    return (teams.groupBy("team_id").agg(F.max(F.struct(*rest)).alias("_k"))
            .select("team_id", *[F.col(f"_k.{c}").alias(c) for c in rest]))


def appearances(details: DataFrame) -> DataFrame:
    """One row per (game_id, player_id), the first copy by points and then position, team."""
    order = [F.col("pts").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in
                                                ("start_position", "team_id", "team_abbreviation", "player_name")]
    cols = ["game_id", "player_id", "player_name", "team_id", "team_abbreviation", "start_position", "pts"]
    return keep_first(details.select(*cols), ["game_id", "player_id"], order)


def memberships(details: DataFrame) -> DataFrame:
    """Players (members) and the games (groups) they appeared in."""
    return details.select(F.col("player_id").alias("member"), F.col("game_id").alias("group")).distinct()


# -------------------------------------------------------------------- facts

def clean_box_scores(details: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The player-game facts and the quarantined rows (kept copies with no game).

    Copies of a grain keep the first by pts descending, then every other
    column ascending, nulls last. Game date and season come from the game.
    """
    others = [c for c in details.columns if c not in ("game_id", "player_id", "pts")]
    order = [F.col("pts").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    kept = keep_first(details, ["game_id", "player_id"], order)
    g = unique_games(games).select("game_id", F.col("game_date_est").alias("game_date"), "season", F.lit(True).alias("_known"))
    j = kept.join(g, "game_id", "left")
    facts = j.where(F.col("_known")).select(
        "game_id", "player_id", "team_id", "game_date", "season",
        F.col("start_position").isNotNull().alias("is_starter"),
        F.col("min").isNull().alias("did_not_play"),
        seconds_from_minutes_text("min").alias("seconds_played"),
        "pts", "reb", "ast", "plus_minus")
    quarantine = (j.where(F.col("_known").isNull())
                  .select(*details.columns, F.lit("game_id not in games").alias("reason")))
    return facts, quarantine


def box_score_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    facts, _ = clean_box_scores(read_source(spark, sf_dir, "game_details"), read_source(spark, sf_dir, "games"))
    return facts


def game_details_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean player-game facts, one per (game_id, player_id), written partitioned by season; a rerun replaces them."""
    facts, quarantine = clean_box_scores(read_source(spark, sf_dir, "game_details"),
                                         read_source(spark, sf_dir, "games"))
    table_of(spark, sf_dir, "fct_game_details_quarantine", quarantine.schema).replace(quarantine)
    return table_of(spark, sf_dir, "fct_game_details", FACT_SCHEMA, "season", ["game_id", "player_id"]).replace(facts)


def game_details_sorted_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts written clustered by player and ordered by game within each file; read back."""
    path = new_run_dir(spark, "game_details_sorted") + "/fct_game_details_sorted"
    write_clustered(box_scores_facts_checked(spark, sf_dir), path, "player_id", ["player_id", "game_id"])
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def box_scores_facts_checked(spark: SparkSession, sf_dir: str) -> DataFrame:
    return box_score_facts(spark, sf_dir).select(*FACT_COLUMNS)


def write_clustered(df: DataFrame, path: str, cluster: str, order: list[str]) -> None:
    """Range-partition by ``cluster`` so each key lands in one file, sorted by ``order`` inside.

    Runs of equal keys then sit together in every file, which is what lets
    Parquet's dictionary and run-length encodings compress the exploded rows.
    """
    (df.repartitionByRange(cluster).sortWithinPartitions(*order)
     .write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path))


# ------------------------------------------------------------------ reports

def team_season_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wins, losses, points for and against per team and season of completed games."""
    g = unique_games(read_source(spark, sf_dir, "games"))
    g = g.where((F.col("game_status_text") != "PPD") & F.col("home_team_wins").isNotNull())
    sides = g.select("season", F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("home"),
                 (F.col("home_team_wins") == 1).alias("win"), F.col("pts_home").alias("pf"),
                 F.col("pts_away").alias("pa")),
        F.struct(F.col("visitor_team_id").alias("team_id"), F.lit(False).alias("home"),
                 (F.col("home_team_wins") == 0).alias("win"), F.col("pts_away").alias("pf"),
                 F.col("pts_home").alias("pa")))))
    rec = (sides.groupBy("team_id", "season")
           .agg(F.count(F.lit(1)).alias("games"), F.count_if("win").alias("wins"),
                F.count_if(F.col("win") & F.col("home")).alias("home_wins"),
                F.count_if(F.col("win") & ~F.col("home")).alias("away_wins"),
                F.sum(F.col("pf").cast("long")).alias("points_for"),
                F.sum(F.col("pa").cast("long")).alias("points_against")))
    teams = unique_teams(read_source(spark, sf_dir, "teams")).select("team_id", "abbreviation")
    return (rec.join(teams, "team_id", "left")
            .select("team_id", "season", "abbreviation", "games", "wins",
                    (F.col("games") - F.col("wins")).alias("losses"), "home_wins", "away_wins",
                    "points_for", "points_against"))


def season_top_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest total scorers of each season (ranked by points, then player_id)."""
    from pyspark.sql import Window
    details = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    facts, _ = clean_box_scores(details, games)
    totals = (facts.groupBy("season", "player_id")
              .agg(F.sum(F.coalesce(F.col("pts"), F.lit(0)).cast("long")).alias("total_pts"),
                   F.count_if(~F.col("did_not_play")).alias("games")))
    w = Window.partitionBy("season").orderBy(F.col("total_pts").desc(), F.col("player_id").asc())
    top = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
    season_of = unique_games(games).select("game_id", "season")
    names = (details.join(season_of, "game_id").groupBy("season", "player_id")
             .agg(F.max("player_name").alias("player_name")))
    return (top.join(names, ["season", "player_id"], "left")
            .select("season", F.col("rank").cast("int").alias("rank"), "player_id", "player_name",
                    "total_pts", "games"))


def player_game_log_denormalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facts widened with home-or-away, opponent and the team's attributes."""
    facts = box_score_facts(spark, sf_dir)
    g = unique_games(read_source(spark, sf_dir, "games")).select("game_id", "home_team_id", "visitor_team_id")
    t = unique_teams(read_source(spark, sf_dir, "teams")).select(
        "team_id", F.col("abbreviation").alias("team_abbreviation"),
        F.col("nickname").alias("team_nickname"), F.col("city").alias("team_city"))
    j = facts.join(g, "game_id", "left").join(t, "team_id", "left")
    return j.select(
        "game_id", "player_id", "team_id", "season", "game_date",
        (F.col("team_id") == F.col("home_team_id")).alias("is_home"),
        F.when(F.col("team_id") == F.col("home_team_id"), F.col("visitor_team_id"))
         .when(F.col("team_id") == F.col("visitor_team_id"), F.col("home_team_id")).alias("opponent_team_id"),
        "team_abbreviation", "team_nickname", "team_city", "pts", "seconds_played")


def box_score_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duplicate grains, exact repeats, missing values and orphan references of the raw box scores."""
    d = read_source(spark, sf_dir, "game_details")
    games = read_source(spark, sf_dir, "games")
    teams = read_source(spark, sf_dir, "teams")
    game_ids = games.select("game_id").distinct().withColumn("_g", F.lit(True))
    team_ids = teams.select("team_id").distinct().withColumn("_t", F.lit(True))
    flagged = d.join(game_ids, "game_id", "left").join(team_ids, "team_id", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("pts").isNull()).alias("null_pts"),
        F.count_if(F.col("min").isNull()).alias("did_not_play"),
        F.count_if(F.col("_g").isNull()).alias("orphan_games"),
        F.count_if(F.col("_t").isNull()).alias("orphan_teams"))
    grains = d.select("game_id", "player_id").distinct().agg(F.count(F.lit(1)).alias("_grains"))
    distinct_rows = d.distinct().agg(F.count(F.lit(1)).alias("_rows"))
    played = games.where(F.col("game_status_text") != "PPD").select("game_id").distinct()
    without = (played.join(d.select("game_id").distinct(), "game_id", "left_anti")
               .agg(F.count(F.lit(1)).alias("games_without_details")))
    return counts.select(
        "row_count",
        (F.col("row_count") - grains.scalar()).alias("duplicate_rows"),
        (F.col("row_count") - distinct_rows.scalar()).alias("exact_repeats"),
        "null_pts", "did_not_play", "orphan_games", "orphan_teams",
        F.lit(without.scalar()).alias("games_without_details"))


def team_points_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points and appearances at every grouping of season, team and role, with a level bitmask."""
    facts = box_score_facts(spark, sf_dir)
    t = unique_teams(read_source(spark, sf_dir, "teams")).select("team_id", F.col("abbreviation").alias("team_abbreviation"))
    f = facts.join(t, "team_id", "left").withColumn(
        "role", F.when(F.col("is_starter"), "starter").otherwise("bench"))
    return (f.cube("season", "team_abbreviation", "role")
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count_if(~F.col("did_not_play")).alias("appearances"),
                 F.sum(F.coalesce(F.col("pts"), F.lit(0)).cast("long")).alias("total_pts"))
            .select("season", "team_abbreviation", "role", "grouping_level", "appearances", "total_pts"))


def season_points_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of single-game points per season."""
    facts = box_score_facts(spark, sf_dir).where(F.col("pts").isNotNull() & ~F.col("did_not_play"))
    q = F.percentile_approx("pts", [0.5, 0.9, 0.99], 10000)
    return (facts.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("season", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -------------------------------------------------------------------- graph

def graph_vertices(details: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """One vertex per game, player and team with JSON properties."""
    g = unique_games(games)
    winner = F.when(F.col("home_team_wins") == 1, F.col("home_team_id")).otherwise(F.col("visitor_team_id"))
    game_v = graph.vertices(g, F.col("game_id"), "game", pts_home=F.col("pts_home"),
                            pts_away=F.col("pts_away"), winning_team=winner)
    players = details.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"), F.sort_array(F.collect_set("team_id")).alias("teams"))
    player_v = graph.vertices(players, F.col("player_id"), "player", player_name=F.col("player_name"),
                              number_of_games=F.col("number_of_games"),
                              total_points=F.col("total_points"), teams=F.col("teams"))
    t = unique_teams(teams)
    team_v = graph.vertices(t, F.col("team_id"), "team", abbreviation=F.col("abbreviation"),
                            nickname=F.col("nickname"), city=F.col("city"), arena=F.col("arena"),
                            year_founded=F.col("yearfounded"))
    return game_v.unionByName(player_v).unionByName(team_v)


def plays_in_edges(apps: DataFrame) -> DataFrame:
    return graph.edges(apps, F.col("player_id"), "player", F.col("game_id"), "game", "plays_in",
                       start_position=F.col("start_position"), pts=F.col("pts"),
                       team_id=F.col("team_id"), team_abbreviation=F.col("team_abbreviation"))


def pair_edges(apps: DataFrame) -> DataFrame:
    """Player-to-player edges: per pair of appearances in one game, subject the greater name.

    ``shares_team`` when the team abbreviations are equal, else ``plays_against``.
    """
    same = F.col("_l_team_abbreviation") == F.col("_r_team_abbreviation")
    relation = F.when(same, "shares_team").otherwise("plays_against")
    pairs = graph.member_pairs(
        apps, group="game_id", member="player_id", a="subject", b="object",
        aggs=[F.count(F.lit(1)).alias("num_games"), F.sum("_l_pts").alias("subject_points"),
              F.sum("_r_pts").alias("object_points")],
        carry=["player_name", "team_abbreviation", "pts"],
        condition=F.col("_l_player_name") > F.col("_r_player_name"),
        group_by=[relation.alias("edge_type")])
    return graph.edges(pairs, F.col("subject"), "player", F.col("object"), "player", F.col("edge_type"),
                       num_games=F.col("num_games"), subject_points=F.col("subject_points"),
                       object_points=F.col("object_points"))


def plays_on_edges(apps: DataFrame) -> DataFrame:
    per = (apps.where(F.col("team_id").isNotNull()).groupBy("player_id", "team_id")
           .agg(F.count(F.lit(1)).alias("num_games"), F.sum("pts").alias("total_points"),
                F.min("game_id").alias("first_game_id")))
    return graph.edges(per, F.col("player_id"), "player", F.col("team_id"), "team", "plays_on",
                       num_games=F.col("num_games"), total_points=F.col("total_points"),
                       first_game_id=F.col("first_game_id"))


def _sources(spark: SparkSession, sf_dir: str):
    return (read_source(spark, sf_dir, "game_details"), read_source(spark, sf_dir, "games"),
            read_source(spark, sf_dir, "teams"))


def replace_graph_table(spark: SparkSession, tables_dir: str, name: str, rows: DataFrame, schema: T.StructType,
                        kind: str, kinds: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Write a table partitioned by ``kind`` once; it counts only if its keys are unique and all kinds are known.

    There are few kinds, so each task writes its rows to all of them as they are, without another shuffle.
    """
    table = table_of(spark, tables_dir, f"graph_{name}", schema, kind, keys)
    load = table.open_load()
    rows.write.mode("overwrite").partitionBy(kind).parquet(load)
    assert_in_domain(read_table(spark, load, schema), kind, kinds, name)
    return table.publish(load)


def graph_vertices_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vertex table, key- and type-checked, written partitioned by type."""
    d, g, t = _sources(spark, sf_dir)
    return replace_graph_table(spark, sf_dir, "vertices", graph_vertices(d, g, t), VERTEX_SCHEMA, "type", VERTEX_TYPES,
                               ["identifier", "type"])


def graph_edges_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The edge table (plays_in plus pair edges), key- and type-checked, partitioned by edge_type."""
    apps = stage(appearances(read_source(spark, sf_dir, "game_details")), new_run_dir(spark, "graph_edges") + "/appearances")
    return replace_graph_table(spark, sf_dir, "edges", plays_in_edges(apps).unionByName(pair_edges(apps)), EDGE_SCHEMA,
                               "edge_type", EDGE_TYPES, EDGE_KEY)


def graph_pair_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Teammate and opponent edges for every pair of players who appeared in the same game."""
    return pair_edges(appearances(read_source(spark, sf_dir, "game_details")))


def graph_plays_on_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Player-to-team edges with games, points and the first game."""
    return plays_on_edges(appearances(read_source(spark, sf_dir, "game_details")))


def graph_vertex_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vertices per type."""
    return graph_vertices(*_sources(spark, sf_dir)).groupBy("type").agg(F.count("type").alias("vertices"))


def _player_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    d = read_source(spark, sf_dir, "game_details")
    players = d.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"), F.count(F.lit(1)).alias("number_of_games"),
        F.sum("pts").alias("total_points"), F.sort_array(F.collect_set("team_id")).alias("teams"))
    return graph.vertices(players, F.col("player_id"), "player", player_name=F.col("player_name"),
                          number_of_games=F.col("number_of_games"), total_points=F.col("total_points"),
                          teams=F.col("teams"))


def graph_max_points_per_player(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Highest single-game points per player name, read from vertices and plays_in edges."""
    v = _player_vertices(spark, sf_dir)
    e = plays_in_edges(appearances(read_source(spark, sf_dir, "game_details")))
    j = v.join(e, (v["identifier"] == e["subject_identifier"]) & (v["type"] == e["subject_type"]))
    pts = F.get_json_object(e["properties"], "$.pts").cast("double").cast("int")
    return (j.groupBy(F.get_json_object(v["properties"], "$.player_name").alias("player_name"))
            .agg(F.max(pts).alias("player_points"))
            .where(F.col("player_points").isNotNull())
            .orderBy(F.col("player_points").desc()))


def graph_neighbor_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pair edge: the subject's career games per point beside the edge's games and points."""
    v = _player_vertices(spark, sf_dir)
    e = pair_edges(appearances(read_source(spark, sf_dir, "game_details")))
    j = v.join(e, (v["identifier"] == e["subject_identifier"]) & (v["type"] == e["subject_type"]))
    games = F.get_json_object(v["properties"], "$.number_of_games").cast("double")
    total = F.get_json_object(v["properties"], "$.total_points").cast("double")
    ratio = F.when(total.isNotNull(), games / F.when(total == 0, F.lit(1.0)).otherwise(total)).cast("float")
    return j.select(F.get_json_object(v["properties"], "$.player_name").alias("player_name"),
                    e["object_identifier"], e["edge_type"], ratio.alias("games_per_point"),
                    F.get_json_object(e["properties"], "$.subject_points").alias("subject_points"),
                    F.get_json_object(e["properties"], "$.num_games").alias("num_games"))


def player_network_degree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct teammates and opponents per player, and the games they appeared in."""
    apps = appearances(read_source(spark, sf_dir, "game_details"))
    same = (F.col("_l_team_abbreviation") == F.col("_r_team_abbreviation"))
    pairs = graph.member_pairs(apps, group="game_id", member="player_id", a="player_id", b="other",
                               aggs=[F.max(F.when(same, 1).otherwise(0)).alias("_mate"),
                                     F.max(F.when(same, 0).otherwise(1)).alias("_opp")],
                               carry=["team_abbreviation"],
                               condition=F.col("_l") != F.col("_r"))
    degrees = (pairs.groupBy("player_id")
               .agg(F.sum("_mate").alias("teammates"), F.sum("_opp").alias("opponents")))
    games = apps.groupBy("player_id").agg(F.count_distinct("game_id").alias("games"))
    return (games.join(degrees, "player_id", "left")
            .select("player_id", "games", F.coalesce("teammates", F.lit(0)).cast("long").alias("teammates"),
                    F.coalesce("opponents", F.lit(0)).cast("long").alias("opponents")))


def teammate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected groups of players who shared a team in a game, labelled by the smallest player_id."""
    shared_root(spark)
    d = read_source(spark, sf_dir, "game_details")
    team_game = F.when(F.col("team_abbreviation").isNotNull(),
                       F.concat_ws("|", F.col("game_id").cast("string"), F.col("team_abbreviation")))
    m = d.select(F.col("player_id").alias("member"), team_game.alias("group"))
    comp = graph.bipartite_components(m)
    return comp.select(F.col("member").alias("player_id"), F.col("component").alias("component_id"),
                       "component_size")


def player_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted PageRank of players over shared games."""
    shared_root(spark)
    m = memberships(read_source(spark, sf_dir, "game_details"))
    return graph.weighted_pagerank(m).select(F.col("member").alias("player_id"), "rank")


def player_hop_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fewest shared games from the smallest player_id to every reachable player."""
    shared_root(spark)
    d = read_source(spark, sf_dir, "game_details")
    source = d.agg(F.min("player_id")).scalar()
    hops = graph.bipartite_hops(memberships(d), source)
    return hops.select(F.col("member").alias("player_id"), F.col("hops").cast("int").alias("hops"))


# ====================================================== reference SQL (DuckDB)
# Independent statements of what some queries return, over the raw tables
# registered as views under their own names; used as test oracles.

UNIQUE_GAMES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id
    ORDER BY pts_home DESC NULLS LAST, pts_away DESC NULLS LAST, home_team_wins DESC NULLS LAST,
             home_team_id DESC NULLS LAST, visitor_team_id DESC NULLS LAST, game_date_est DESC NULLS LAST,
             game_status_text DESC NULLS LAST, season DESC NULLS LAST, fg_pct_home DESC NULLS LAST,
             fg_pct_away DESC NULLS LAST) AS rn
  FROM games) g WHERE rn = 1
"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH g AS (SELECT * FROM ({UNIQUE_GAMES_SQL}) x
           WHERE game_status_text <> 'PPD' AND home_team_wins IS NOT NULL),
sides AS (
  SELECT home_team_id AS team_id, season, true AS home, home_team_wins = 1 AS win, pts_home AS pf, pts_away AS pa FROM g
  UNION ALL
  SELECT visitor_team_id, season, false, home_team_wins = 0, pts_away, pts_home FROM g),
t AS (SELECT team_id, max(abbreviation) AS abbreviation FROM teams GROUP BY team_id)
SELECT s.team_id, s.season, t.abbreviation, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
  count(*) FILTER (WHERE NOT win) AS losses, count(*) FILTER (WHERE win AND home) AS home_wins,
  count(*) FILTER (WHERE win AND NOT home) AS away_wins,
  CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM sides s LEFT JOIN t USING (team_id) GROUP BY s.team_id, s.season, t.abbreviation
"""

FACTS_SQL = f"""
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST,
      team_id NULLS LAST, team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST, fgm NULLS LAST,
      fga NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST, ftm NULLS LAST, fta NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST, tov NULLS LAST,
      pf NULLS LAST, plus_minus NULLS LAST) AS rn
    FROM game_details) x WHERE rn = 1)
SELECT k.game_id, k.player_id, k.team_id, g.game_date_est AS game_date, g.season,
  k.start_position IS NOT NULL AS is_starter, k.min IS NULL AS did_not_play,
  CASE WHEN regexp_full_match(trim(k.min), '[0-9]+:[0-5][0-9]')
       THEN CAST(split_part(trim(k.min), ':', 1) AS BIGINT) * 60 + CAST(split_part(trim(k.min), ':', 2) AS BIGINT)
  END::INTEGER AS seconds_played,
  k.pts, k.reb, k.ast, k.plus_minus
FROM k JOIN ({UNIQUE_GAMES_SQL}) g USING (game_id)
"""

SEASON_TOP_SCORERS_SQL = f"""
WITH f AS ({FACTS_SQL}),
tot AS (SELECT season, player_id, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts,
               count(*) FILTER (WHERE NOT did_not_play) AS games FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY total_pts DESC, player_id) AS rank FROM tot),
names AS (SELECT g.season, d.player_id, max(d.player_name) AS player_name
          FROM game_details d JOIN ({UNIQUE_GAMES_SQL}) g USING (game_id) GROUP BY ALL)
SELECT r.season, CAST(r.rank AS INTEGER) AS rank, r.player_id, n.player_name, r.total_pts, r.games
FROM r LEFT JOIN names n USING (season, player_id) WHERE r.rank <= 10
"""

BOX_SCORE_QUALITY_SQL = """
SELECT count(*) AS row_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT game_id, player_id FROM game_details)) AS duplicate_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_details)) AS exact_repeats,
  count(*) FILTER (WHERE pts IS NULL) AS null_pts,
  count(*) FILTER (WHERE min IS NULL) AS did_not_play,
  count(*) FILTER (WHERE game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL)) AS orphan_games,
  count(*) FILTER (WHERE team_id NOT IN (SELECT team_id FROM teams WHERE team_id IS NOT NULL)) AS orphan_teams,
  (SELECT count(DISTINCT game_id) FROM games WHERE game_status_text <> 'PPD'
     AND game_id NOT IN (SELECT game_id FROM game_details WHERE game_id IS NOT NULL)) AS games_without_details
FROM game_details
"""

TEAM_POINTS_CUBE_SQL = f"""
WITH f AS ({FACTS_SQL}),
t AS (SELECT team_id, max(abbreviation) AS team_abbreviation FROM teams GROUP BY team_id),
x AS (SELECT f.*, t.team_abbreviation, CASE WHEN is_starter THEN 'starter' ELSE 'bench' END AS role
      FROM f LEFT JOIN t USING (team_id))
SELECT season, team_abbreviation, role,
  CAST(grouping(season, team_abbreviation, role) AS INTEGER) AS grouping_level,
  count(*) FILTER (WHERE NOT did_not_play) AS appearances, CAST(sum(coalesce(pts, 0)) AS BIGINT) AS total_pts
FROM x GROUP BY CUBE (season, team_abbreviation, role)
"""

VERTEX_COUNTS_SQL = """
SELECT 'game' AS type, count(DISTINCT game_id) AS vertices FROM games
UNION ALL SELECT 'player', count(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'team', count(DISTINCT team_id) FROM teams
"""

APPEARANCES_SQL = """
SELECT * FROM (
  SELECT game_id, player_id, player_name, team_id, team_abbreviation, start_position, pts,
    row_number() OVER (PARTITION BY game_id, player_id ORDER BY pts DESC NULLS LAST,
      start_position NULLS LAST, team_id NULLS LAST, team_abbreviation NULLS LAST, player_name NULLS LAST) AS rn
  FROM game_details) a WHERE rn = 1
"""

NETWORK_DEGREE_SQL = f"""
WITH a AS ({APPEARANCES_SQL}),
p AS (SELECT x.player_id, y.player_id AS other,
        max(CASE WHEN x.team_abbreviation = y.team_abbreviation THEN 1 ELSE 0 END) AS mate,
        max(CASE WHEN x.team_abbreviation = y.team_abbreviation THEN 0 ELSE 1 END) AS opp
      FROM a x JOIN a y ON x.game_id = y.game_id AND x.player_id <> y.player_id GROUP BY ALL),
d AS (SELECT player_id, sum(mate) AS teammates, sum(opp) AS opponents FROM p GROUP BY player_id),
g AS (SELECT player_id, count(DISTINCT game_id) AS games FROM a GROUP BY player_id)
SELECT g.player_id, g.games, CAST(coalesce(d.teammates, 0) AS BIGINT) AS teammates,
  CAST(coalesce(d.opponents, 0) AS BIGINT) AS opponents
FROM g LEFT JOIN d USING (player_id)
"""

"""The cumulative ``actors`` table, its type-2 history and the co-star graph.

An actor is ``actorid``. Rows repeating (actorid, year, filmid) count once: the
one with the greatest votes, then rating (nulls lowest). Every snapshot
``current_year = Y`` holds one row per actor with films in any year up to Y:
the name from the latest year with films (greatest name of that year), all
films ordered by year then filmid, a quality class from the mean of all
non-null ratings so far, and whether the actor has films in Y.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import QUALITY_THRESHOLDS, tier_sql
from dimstack.operators import cumulative as cum
from dimstack.operators import graph
from dimstack.operators import scd
from dimstack.operators.fold import fold_periods
from dimstack.operators.quality import assert_unique_key
from dimstack.operators.versions import table_of
from dimstack.sources.tables import read_source, source_path
from dimstack.sources.warehouse import (new_run_dir, overwrite_partition, read_partition, read_slice, read_table,
                                        source_stamp, stage, stage_once)

FIRST_YEAR = 1970
LAST_YEAR = 2022

FILM = T.StructType([T.StructField("film", T.StringType()), T.StructField("votes", T.IntegerType()),
                     T.StructField("rating", T.FloatType()), T.StructField("filmid", T.StringType())])
FILMS = T.ArrayType(FILM)

ACTORS_SCHEMA = T.StructType([
    T.StructField("actor_id", T.StringType()), T.StructField("actor_name", T.StringType()),
    T.StructField("films", FILMS), T.StructField("quality_class", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("current_year", T.IntegerType())])
ACTOR_COLUMNS = [f.name for f in ACTORS_SCHEMA.fields]

HISTORY_SCHEMA = T.StructType([
    T.StructField("actor_id", T.StringType()), T.StructField("actor_name", T.StringType()),
    T.StructField("quality_class", T.StringType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("start_year", T.IntegerType()), T.StructField("end_year", T.IntegerType()),
    T.StructField("current_year", T.IntegerType())])
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
ENTITY = ("actor_id", "actor_name")
TRACKED = ("quality_class", "is_active")

# Quality class of a films array from the mean of its non-null ratings, in double; the array is read once.
QUALITY_SQL = ("aggregate(films, named_struct('s', CAST(0 AS DOUBLE), 'n', CAST(0 AS BIGINT)), "
               "(acc, x) -> CASE WHEN x.rating IS NULL THEN acc "
               "ELSE named_struct('s', acc.s + CAST(x.rating AS DOUBLE), 'n', acc.n + 1) END, "
               f"acc -> {tier_sql('(CASE WHEN acc.n > 0 THEN acc.s / acc.n END)', QUALITY_THRESHOLDS)})")


def actor_years(raw: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR) -> DataFrame:
    """One row per (actor_id, year) in ``lo..hi``: the year's name and its kept films.

    ``films`` is ordered by filmid; ``rating_sum`` and ``rated`` summarise its
    non-null ratings so the snapshot means can be built without the arrays.
    """
    in_range = raw.where((F.col("year") >= lo) & (F.col("year") <= hi))
    kept = (in_range.groupBy("actorid", "year", "filmid")
            .agg(F.max(F.struct("votes", "rating", "film", "actor")).alias("_k"))
            .select("actorid", "year", "filmid", "_k.film", "_k.votes", "_k.rating"))
    names = in_range.groupBy("actorid", "year").agg(F.max("actor").alias("actor_name"))
    films = (kept.groupBy("actorid", "year")
             .agg(F.sort_array(F.collect_list(F.struct("filmid", "film", "votes", "rating"))).alias("_f"),
                  F.sum(F.col("rating").cast("double")).alias("rating_sum"),
                  F.count("rating").alias("rated")))
    return (films.join(names, ["actorid", "year"])
            .select(F.col("actorid").alias("actor_id"), "year", "actor_name",
                    F.transform("_f", lambda x: F.struct(x["film"].alias("film"), x["votes"].alias("votes"),
                                                         x["rating"].alias("rating"),
                                                         x["filmid"].alias("filmid"))).alias("films"),
                    "rating_sum", "rated"))


def actor_step(prev: DataFrame | None, years: DataFrame, year: int) -> DataFrame:
    """Snapshot of ``year`` from the previous snapshot and the actors' films of ``year``."""
    today = years.where(F.col("year") == year).select("actor_id", "actor_name", F.col("films").alias("_items"))
    derive = {"quality_class": QUALITY_SQL,
              "is_active": "_present",
              "current_year": f"CAST({year} AS INT)"}
    return cum.cumulate_step(prev, today, ["actor_id"], attrs=["actor_name"], history="films",
                             today_items="_items", derive=derive, steady=["quality_class"])


def advance_actors(spark: SparkSession, years: DataFrame, table: str, lo: int = FIRST_YEAR,
                   hi: int = LAST_YEAR, resume: bool = True, stop_after: int | None = None,
                   stored: str | None = None) -> list[int]:
    """Run the yearly step for ``lo..hi`` in order, one checked partition per year, resumable.

    ``stored`` is the folder that holds ``years`` by year, if there is one: each step then
    opens its own year only.
    """
    def step(prev: DataFrame | None, year: int) -> DataFrame:
        return actor_step(prev, read_slice(years, stored, "year", year) if stored else years, year)
    return fold_periods(spark, table, ACTORS_SCHEMA, "current_year", range(lo, hi + 1), step,
                        ["actor_id", "current_year"], "actors", resume=resume, stop_after=stop_after)


def actor_snapshots(years: DataFrame, lo: int = FIRST_YEAR, hi: int = LAST_YEAR,
                    only: int | None = None, with_films: bool = True) -> DataFrame:
    """All snapshots (or only one year) in one job, equal to the yearly steps.

    Without ``with_films`` the films arrays are left out and the quality class
    comes from running sums of the per-year rating summaries, so the per-actor
    array is bounded by the number of years.
    """
    fields = ["year", "actor_name", "rating_sum", "rated"] + (["films"] if with_films else [])
    per = years.groupBy("actor_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_all"))
    lo_, hi_ = (only, only) if only is not None else (lo, hi)
    snap = cum.snapshot_spine(per, "_all", "year", lo_, hi_, "current_year")
    upto = F.col("_upto")
    last = F.try_element_at(upto, F.lit(-1))
    sums = F.aggregate(upto, F.struct(F.lit(0.0).alias("s"), F.lit(0).cast("long").alias("n")),
                       lambda acc, x: F.struct((acc["s"] + F.coalesce(x["rating_sum"], F.lit(0.0))).alias("s"),
                                               (acc["n"] + x["rated"]).alias("n")))
    mean = F.when(sums["n"] > 0, sums["s"] / sums["n"])
    from dimstack.functions.columns import tier
    cols = [F.col("actor_id"), last["actor_name"].alias("actor_name")]
    if with_films:
        cols.append(F.flatten(F.transform(upto, lambda x: x["films"])).alias("films"))
    cols += [tier(mean, QUALITY_THRESHOLDS).alias("quality_class"),
             (last["year"] == F.col("current_year")).alias("is_active"),
             F.col("current_year").cast("int").alias("current_year")]
    return snap.select(*cols)


# ==================================================================== queries

def _years(spark: SparkSession, sf_dir: str, hi: int = LAST_YEAR) -> DataFrame:
    return actor_years(read_source(spark, sf_dir, "actor_films"), FIRST_YEAR, hi)


def actors_cumulative_step(spark: SparkSession, sf_dir: str, year: int = LAST_YEAR) -> DataFrame:
    """Advance the actors table year by year from 1970 to ``year``; the last snapshot."""
    run = new_run_dir(spark, "actors")
    stored = f"{run}/actor_years"
    years = stage(_years(spark, sf_dir, year), stored, "year")
    advance_actors(spark, years, f"{run}/actors", FIRST_YEAR, year, stored=stored)
    return read_table(spark, f"{run}/actors", ACTORS_SCHEMA).where(F.col("current_year") == year)


def actors_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every year's snapshot 1970..2022, built one year after another.

    Called again after a stop, it goes on at the first year that isn't complete.
    """
    table = table_of(spark, sf_dir, "actors", ACTORS_SCHEMA, "current_year")
    load = table.open_load(source_stamp(spark, source_path(sf_dir, "actor_films")))
    stored = load.replace("/load=", "/actor-years-")
    years = stage_once(_years(spark, sf_dir), stored, "year")
    advance_actors(spark, years, load, stored=stored)
    return table.publish(load)


def actor_quality_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actors and active actors per quality class and year of the cumulative table."""
    snaps = actor_snapshots(_years(spark, sf_dir), with_films=False)
    return (snaps.groupBy("current_year", "quality_class")
            .agg(F.count(F.lit(1)).alias("actors"), F.count_if(F.col("is_active")).alias("active_actors")))


def career_spans(snapshots: DataFrame) -> DataFrame:
    """One row per actor of the cumulative table: first and last active year, longest gap and comebacks.

    A gap is a run of inactive years between two active ones, so years after the
    last active one are none. The name is that of the actor's latest snapshot.
    """
    years = F.array_sort(F.collect_set(F.when(F.col("is_active"), F.col("current_year"))))
    careers = (snapshots.groupBy("actor_id")
               .agg(F.max_by("actor_name", "current_year").alias("actor_name"), years.alias("years"))
               .where(F.size("years") > 0))
    later = F.slice("years", F.lit(2), F.size("years"))
    earlier = F.slice("years", F.lit(1), F.size("years") - 1)
    gaps = F.filter(F.zip_with(later, earlier, lambda x, y: x - y - 1), lambda gap: gap > 0)
    return (careers.withColumn("gaps", gaps)
            .select("actor_id", "actor_name", F.array_min("years").alias("first_year"), F.array_max("years").alias("last_year"),
                    F.coalesce(F.array_max("gaps"), F.lit(0)).alias("longest_gap"), F.size("gaps").alias("comebacks")))


def actor_career_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each actor has been active and how often they came back, from the cumulative table's snapshots."""
    return career_spans(actor_snapshots(_years(spark, sf_dir), with_films=False))


CAREER_SPANS_SQL = f"""
WITH active AS (
    SELECT actorid, year, max(actor) AS actor,
           year - lag(year) OVER (PARTITION BY actorid ORDER BY year) - 1 AS gap
    FROM actor_films WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY actorid, year)
SELECT actorid AS actor_id, arg_max(actor, year) AS actor_name, min(year) AS first_year, max(year) AS last_year,
       coalesce(max(gap), 0) AS longest_gap, CAST(count(*) FILTER (gap > 0) AS INTEGER) AS comebacks
FROM active GROUP BY actorid
"""


def _history_backfill(years: DataFrame, as_of: int) -> DataFrame:
    states = actor_snapshots(years, FIRST_YEAR, as_of, with_films=False)
    return scd.scd2_backfill(states, ENTITY, "current_year", TRACKED, "start_year", "end_year",
                             "current_year", as_of).select(*HISTORY_COLUMNS)


def _write_history(df: DataFrame, table: str, as_of: int) -> None:
    assert_unique_key(df, [*ENTITY, "start_year"], f"actors_history_scd {as_of}")
    overwrite_partition(df, table, "current_year", as_of)


def actors_history_scd_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type-2 history of (quality_class, is_active) per (actor_id, actor_name), as of 2022."""
    table = new_run_dir(spark, "actors_history_scd") + "/actors_history_scd"
    _write_history(_history_backfill(_years(spark, sf_dir), LAST_YEAR), table, LAST_YEAR)
    return read_partition(spark, table, HISTORY_SCHEMA, "current_year", LAST_YEAR)


def actors_history_scd_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance the history from as-of 2021 to 2022 with the 2022 snapshot only, without duplicates."""
    run = new_run_dir(spark, "actors_history_scd_incremental")
    hist, snaps = f"{run}/actors_history_scd", f"{run}/actors"
    years = _years(spark, sf_dir)
    _write_history(_history_backfill(years, LAST_YEAR - 1), hist, LAST_YEAR - 1)
    overwrite_partition(actor_snapshots(years, only=LAST_YEAR), snaps, "current_year", LAST_YEAR)
    prev = read_partition(spark, hist, HISTORY_SCHEMA, "current_year", LAST_YEAR - 1)
    today = read_partition(spark, snaps, ACTORS_SCHEMA, "current_year", LAST_YEAR).select(*ENTITY, *TRACKED)
    step = scd.scd2_step(prev, today, ENTITY, TRACKED, "start_year", "end_year", "current_year",
                         LAST_YEAR, distinct=True).select(*HISTORY_COLUMNS)
    _write_history(step, hist, LAST_YEAR)
    return read_partition(spark, hist, HISTORY_SCHEMA, "current_year", LAST_YEAR)


def actor_identity_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Actor ids with several names ('renamed') and names with several ids ('namesake')."""
    raw = read_source(spark, sf_dir, "actor_films").select("actorid", "actor").distinct()

    def conflicts(kind: str, by: str, member: str) -> DataFrame:
        return (raw.groupBy(by).agg(F.sort_array(F.collect_set(member)).alias("members"))
                .where(F.size("members") > 1)
                .select(F.lit(kind).alias("kind"), F.col(by).alias("value"), "members",
                        F.size("members").cast("int").alias("member_count")))
    return conflicts("renamed", "actorid", "actor").unionByName(conflicts("namesake", "actor", "actorid"))


def costar_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unordered pairs of actors sharing films, with shared film count and year span."""
    raw = read_source(spark, sf_dir, "actor_films")
    roles = raw.select("actorid", "filmid", "year").distinct()
    return graph.member_pairs(roles, group="filmid", member="actorid", a="actor_a", b="actor_b",
                              aggs=[F.count_distinct("filmid").alias("shared_films"),
                                    F.least(F.min("_l_year"), F.min("_r_year")).alias("first_year"),
                                    F.greatest(F.max("_l_year"), F.max("_r_year")).alias("last_year")],
                              carry=["year"])


def actor_costar_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Connected groups of actors linked through shared films, labelled by the smallest actor id."""
    raw = read_source(spark, sf_dir, "actor_films")
    memberships = raw.select(F.col("actorid").alias("member"), F.col("filmid").alias("group")).distinct()
    comp = graph.bipartite_components(memberships)
    return comp.select(F.col("member").alias("actor_id"), F.col("component").alias("component_id"),
                       "component_size")

"""Raw source tables: declared schemas, grains and a validating reader.

Each raw table is one Parquet file (or folder) named ``<table>.parquet`` under a
source folder. Reading goes through :func:`read_source`, which checks the file
against the declared schema and fails on a missing column or a changed type, so
nothing downstream ever sees a silently mistyped column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, F32, D, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(),
                          T.DateType(), T.TimestampNTZType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "player_seasons": _schema(
        ("player_name", S), ("team_abbreviation", S), ("age", I), ("height", S), ("weight", S),
        ("college", S), ("country", S), ("draft_year", S), ("draft_round", S), ("draft_number", S),
        ("gp", I), ("pts", F32), ("reb", F32), ("ast", F32), ("netrtg", F32), ("season", I)),
    "actor_films": _schema(
        ("actor", S), ("actorid", S), ("film", S), ("year", I), ("votes", I), ("rating", F32),
        ("filmid", S)),
    "teams": _schema(
        ("team_id", L), ("league_id", S), ("min_year", I), ("max_year", I), ("abbreviation", S),
        ("nickname", S), ("yearfounded", I), ("city", S), ("arena", S), ("arenacapacity", I),
        ("owner", S), ("headcoach", S)),
    "games": _schema(
        ("game_id", L), ("game_date_est", D), ("game_status_text", S), ("season", I),
        ("home_team_id", L), ("visitor_team_id", L), ("pts_home", I), ("fg_pct_home", F32),
        ("pts_away", I), ("fg_pct_away", F32), ("home_team_wins", I)),
    "game_details": _schema(
        ("game_id", L), ("team_id", L), ("team_abbreviation", S), ("team_city", S),
        ("player_id", L), ("player_name", S), ("nickname", S), ("start_position", S),
        ("comment", S), ("min", S), ("fgm", I), ("fga", I), ("fg3m", I), ("fg3a", I),
        ("ftm", I), ("fta", I), ("oreb", I), ("dreb", I), ("reb", I), ("ast", I), ("stl", I),
        ("blk", I), ("tov", I), ("pf", I), ("pts", I), ("plus_minus", I)),
    "app_log": _schema(
        ("log_id", L), ("uid", L), ("dev_id", L), ("evt", S), ("ts_client", TS),
        ("ts_server", TS), ("host", S), ("url", S), ("referrer", S), ("variant", S),
        ("amount_txt", S), ("app_ver", S), ("props", S)),
    "user_snapshots": _schema(
        ("user_id", L), ("snapshot_date", D), ("signup_date", D), ("country", S), ("plan", S),
        ("favorite_food", S), ("birthday", D)),
    "user_activity_archive": _schema(("user_id", L), ("activity_date", D), ("events", I)),
    "devices": _schema(
        ("device_id", L), ("browser_type", S), ("browser_version", S), ("os_type", S),
        ("device_type", S)),
}

SCHEMAS["user_snapshots_archive"] = SCHEMAS["user_snapshots"]

# The grain each raw table is meant to have: one row per value of these columns.
GRAINS: dict[str, tuple[str, ...]] = {
    "player_seasons": ("player_name", "season"),
    "actor_films": ("actorid", "filmid"),
    "teams": ("team_id",),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "app_log": ("log_id",),
    "user_snapshots": ("user_id", "snapshot_date"),
    "devices": ("device_id",),
}


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def source_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_source(spark: SparkSession, base: str, table: str, validate: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``validate`` the file's own footer schema is compared with the declared
    one first (a metadata read, no data scan).
    """
    declared = SCHEMAS[table]
    path = source_path(base, table)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)

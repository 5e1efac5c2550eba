"""Reading the raw sources: schema checks, typed staging copies and key and domain reports.

The database behind the original worksheets enforced primary keys and enum
types on insert. Here the same guarantees are checks over the raw tables:
:func:`raw_sources_ingest` stages typed copies and reports repeats and
missing keys, :func:`primary_key_violations` lists every offending key value
and :func:`enum_violations` every value outside its declared domain.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import any_null, key_text
from dimstack.operators.quality import domain_violations, row_digest
from dimstack.plans.app_events import EVENT_TYPES
from dimstack.plans.users import PLANS
from dimstack.sources.tables import GRAINS, read_source
from dimstack.sources.warehouse import new_run_dir

# The game statuses the league publishes.
GAME_STATUSES = ("Final", "Final/OT", "PPD")
# Starting positions of starters; bench players have none.
START_POSITIONS = ("F", "C", "G")

# (table, column, allowed values or None, whole-text pattern or None, null allowed)
DOMAINS = (
    ("app_log", "evt", EVENT_TYPES, None, False),
    ("games", "game_status_text", GAME_STATUSES, None, False),
    ("game_details", "start_position", START_POSITIONS, None, True),
    ("user_snapshots", "plan", PLANS, None, False),
    ("user_snapshots", "country", None, r"\A[A-Z]{2}\z", False),
)


def table_report(df: DataFrame, table: str, grain: tuple[str, ...]) -> DataFrame:
    """rows_read, null_key_rows, exact_repeats, distinct_keys, duplicate_key_rows of one table."""
    null_key = any_null(grain)
    counts = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(null_key).alias("null_key_rows"))
    distinct_rows = df.select(*grain, row_digest(df).alias("_row")).distinct().agg(F.count(F.lit(1))).scalar()
    distinct_keys = df.where(~null_key).select(*grain).distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select(
        F.lit(table).alias("table_name"), "rows_read", "null_key_rows",
        (F.col("rows_read") - distinct_rows).alias("exact_repeats"),
        distinct_keys.alias("distinct_keys"),
        (F.col("rows_read") - F.col("null_key_rows") - distinct_keys).alias("duplicate_key_rows"))


def raw_sources_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read every source with its declared schema, stage typed copies, quarantine null grains; report.

    Fails when a file lacks a declared column or stores one with another type.
    """
    run = new_run_dir(spark, "raw_ingest")
    reports = []
    for table, grain in GRAINS.items():
        df = read_source(spark, sf_dir, table, validate=True)
        bad = any_null(grain)
        df.where(~bad).write.mode("overwrite").parquet(f"{run}/staging/{table}")
        df.where(bad).write.mode("overwrite").parquet(f"{run}/quarantine/{table}")
        staged = spark.read.schema(df.schema).parquet(f"{run}/staging/{table}")
        quarantined = spark.read.schema(df.schema).parquet(f"{run}/quarantine/{table}")
        reports.append(table_report(staged.unionByName(quarantined), table, grain))
    return reduce(DataFrame.unionByName, reports)


def primary_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every grain value that repeats or holds a null, per source table, with its row count."""
    out = []
    for table, grain in GRAINS.items():
        df = read_source(spark, sf_dir, table)
        grouped = df.groupBy(key_text(grain).alias("key_text")).agg(
            F.count(F.lit(1)).alias("row_count"), F.max(any_null(grain).cast("int")).alias("_null"))
        out.append(grouped.where((F.col("_null") == 1) | (F.col("row_count") > 1)).select(
            F.lit(table).alias("table_name"), "key_text",
            F.when(F.col("_null") == 1, "null").otherwise("duplicate").alias("reason"), "row_count"))
    return reduce(DataFrame.unionByName, out)


def enum_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values outside each declared domain, per table and column, with row counts."""
    out = []
    for table, column, values, pattern, null_ok in DOMAINS:
        df = read_source(spark, sf_dir, table).select(column)
        v = domain_violations(df, column, values, pattern, null_ok)
        out.append(v.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                            "row_count"))
    return reduce(DataFrame.unionByName, out)


# ====================================================== reference SQL (DuckDB)
# Independent statement of the domain check, over the raw tables registered
# as views under their own names; used as a test oracle.

ENUM_VIOLATIONS_SQL = """
SELECT 'app_log' AS table_name, 'evt' AS column_name, evt AS value, count(*) AS row_count FROM app_log
WHERE evt IS NULL OR evt NOT IN ('page_view', 'login', 'logout', 'search', 'add_to_cart',
                                 'notification_sent', 'notification_clicked', 'purchase') GROUP BY evt
UNION ALL
SELECT 'games', 'game_status_text', game_status_text, count(*) FROM games
WHERE game_status_text IS NULL OR game_status_text NOT IN ('Final', 'Final/OT', 'PPD') GROUP BY game_status_text
UNION ALL
SELECT 'game_details', 'start_position', start_position, count(*) FROM game_details
WHERE start_position NOT IN ('F', 'C', 'G') GROUP BY start_position
UNION ALL
SELECT 'user_snapshots', 'plan', plan, count(*) FROM user_snapshots
WHERE plan IS NULL OR plan NOT IN ('free', 'plus', 'pro') GROUP BY plan
UNION ALL
SELECT 'user_snapshots', 'country', country, count(*) FROM user_snapshots
WHERE country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}') GROUP BY country
"""

"""The user dimension (monthly snapshots) and the cumulative user-activity table.

``user_snapshots`` holds one row per user per monthly snapshot, with case and
spacing noise, repeats and attributes that change (and change back). The
clean dimension has one row per (user_id, snapshot_date): country trimmed and
upper-cased, plan trimmed and lower-cased, favorite_food trimmed; among copies
of a grain the greatest by (plan, country, favorite_food, birthday,
signup_date) wins. Rows with an unknown plan are quarantined.

Activity comes from the event facts: a user is active on a day with a fact
of that date. ``user_activity_cumulated`` holds one row per user and day from
the first active day, with every active day so far in ``dates_active``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.operators import cumulative as cum
from dimstack.operators import scd
from dimstack.operators.fold import MissingPeriod, fold_periods, partition_ready, run_step
from dimstack.plans import app_events
from dimstack.operators.versions import table_of
from dimstack.sources.tables import read_source
from dimstack.sources.warehouse import write_partitioned, new_run_dir, overwrite_partition, read_partition, read_slice, read_table

PLANS = ("free", "plus", "pro")
ACTIVITY_START = dt.date(2023, 1, 1)
ACTIVITY_END = dt.date(2023, 3, 31)
SNAPSHOT_DAYS_END = dt.date(2023, 4, 1)

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("signup_date", T.DateType()), T.StructField("country", T.StringType()),
    T.StructField("plan", T.StringType()), T.StructField("favorite_food", T.StringType()),
    T.StructField("birthday", T.DateType())])
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("dates_active", T.ArrayType(T.DateType())),
    T.StructField("is_active_today", T.BooleanType()), T.StructField("days_since_active", T.IntegerType())])
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]

DAILY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("country", T.StringType()), T.StructField("plan", T.StringType())])


# ------------------------------------------------------------ the dimension

def clean_user_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a reason) at one row per (user_id, snapshot_date)."""
    cleaned = raw.select("user_id", "snapshot_date", "signup_date",
                         F.upper(F.trim("country")).alias("country"), F.lower(F.trim("plan")).alias("plan"),
                         F.trim("favorite_food").alias("favorite_food"), "birthday")
    order = ["plan", "country", "favorite_food", "birthday", "signup_date"]
    kept = (cleaned.groupBy("user_id", "snapshot_date").agg(F.max(F.struct(*order)).alias("_k"))
            .select("user_id", "snapshot_date", *[F.col(f"_k.{c}").alias(c) for c in order])
            .select(*USER_COLUMNS))
    good = F.col("plan").isin(list(PLANS))
    clean = kept.where(good)
    quarantine = kept.where(~good | F.col("plan").isNull()).withColumn("reason", F.lit("unknown plan"))
    return clean, quarantine


def clean_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    clean, _ = clean_user_snapshots(read_source(spark, sf_dir, "user_snapshots"))
    return clean


def user_versions(clean: DataFrame) -> DataFrame:
    """Type-2 versions of (country, plan) with half-open [start_date, end_date) validity."""
    return scd.scd2_open_ended(clean, ["user_id"], "snapshot_date", ["country", "plan"])


def user_snapshot_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean user dimension, written partitioned by snapshot_date; a rerun replaces the dates that it loads."""
    raw = read_source(spark, sf_dir, "user_snapshots")
    clean, quarantine = clean_user_snapshots(raw)
    dates = [r[0] for r in raw.select("snapshot_date").distinct().collect()]
    table_of(spark, sf_dir, "dim_users_quarantine", quarantine.schema, "snapshot_date").replace(quarantine, dates)
    return table_of(spark, sf_dir, "dim_users", USER_SCHEMA, "snapshot_date", ["user_id", "snapshot_date"]).replace(clean, dates)


def user_scd2_open_ended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions of each user's country and plan; the current one has an open end."""
    return user_versions(clean_users(spark, sf_dir))


def user_scd_type0(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first recorded signup date, birthday and country of each user."""
    first = scd.scd_type0(clean_users(spark, sf_dir), ["user_id"], "snapshot_date",
                          ["signup_date", "birthday", "country"], "first_snapshot_date")
    return first.select("user_id", "first_snapshot_date", "signup_date", "birthday",
                        F.col("country").alias("country_at_signup"))


def user_scd_type1(spark: SparkSession, sf_dir: str, as_of: dt.date = SNAPSHOT_DAYS_END) -> DataFrame:
    """Only the latest values of each user as of an explicit cutoff date."""
    return scd.scd_type1(clean_users(spark, sf_dir), ["user_id"], "snapshot_date",
                         ["signup_date", "country", "plan", "favorite_food", "birthday"], as_of, "as_of_snapshot")


def user_scd_type3(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Original plan, current plan and the date of the last plan change."""
    return scd.scd_type3(clean_users(spark, sf_dir), ["user_id"], "snapshot_date", "plan",
                         "original_plan", "current_plan", "last_change_date")


def daily_snapshots(versions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Every user's version on every day ``lo..hi`` on which one is valid."""
    first = F.greatest(F.col("start_date"), F.lit(lo))
    last = F.least(F.coalesce(F.date_sub("end_date", 1), F.lit(hi)), F.lit(hi))
    return (versions.where(first <= last)
            .select("user_id", F.explode(F.sequence(first, last)).alias("snapshot_date"), "country", "plan"))


def user_daily_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily partitions 2023-01-01..2023-04-01 of every user's country and plan."""
    days = daily_snapshots(user_versions(clean_users(spark, sf_dir)), ACTIVITY_START, SNAPSHOT_DAYS_END)
    path = new_run_dir(spark, "user_daily_snapshots") + "/user_daily_snapshots"
    write_partitioned(days, path, "snapshot_date")
    return read_table(spark, path, DAILY_SCHEMA)


def user_snapshot_pack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily snapshots packed into one ordered array per user."""
    days = daily_snapshots(user_versions(clean_users(spark, sf_dir)), ACTIVITY_START, SNAPSHOT_DAYS_END)
    packed = cum.pack_periods(days, ["user_id"], "snapshot_date", ["country", "plan"], "days", "n_days")
    return packed.select("user_id", F.col("n_days").cast("int").alias("n_days"), "days")


def user_dimension_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2023-03-01 dimension updated and extended by the 2023-04-01 snapshot, written anew."""
    clean = clean_users(spark, sf_dir)
    pick = lambda d: clean.where(F.col("snapshot_date") == F.lit(d)).select(
        "user_id", F.col("snapshot_date").alias("updated_from"), "signup_date", "country", "plan",
        "favorite_food", "birthday")
    merged = scd.upsert(pick(dt.date(2023, 3, 1)), pick(dt.date(2023, 4, 1)), ["user_id"])
    path = new_run_dir(spark, "dim_users_merged") + "/dim_users_merged"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def purchases_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each purchase with the buyer's plan and country valid on the purchase date."""
    facts = app_events.app_facts(spark, sf_dir, "amount_txt")
    buys = facts.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull()) \
        .select("log_id", "user_id", "event_time", "event_date", "amount")
    versions = user_versions(clean_users(spark, sf_dir))
    j = scd.join_as_of(buys, versions, ["user_id"], F.col("event_date"), "start_date", "end_date",
                       ["plan", "country"])
    return j.select("log_id", "user_id", "event_time", "amount", "plan", "country")


def user_master_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One master row per user: latest known attributes, signup date, first and last seen, devices."""
    clean = clean_users(spark, sf_dir)
    attrs = ["country", "plan", "favorite_food", "birthday"]
    dim = clean.groupBy("user_id").agg(*scd.latest_values(clean, ["user_id"], "snapshot_date", attrs),
                                       F.min("signup_date").alias("signup_date"))
    facts = app_events.app_facts(spark, sf_dir, "ts_server").where(F.col("user_id").isNotNull())
    seen = facts.groupBy("user_id").agg(F.min("event_time").alias("first_seen"),
                                        F.max("event_time").alias("last_seen"),
                                        F.count_distinct("device_id").alias("devices"))
    return (dim.join(seen, "user_id", "full")
            .select("user_id", "signup_date", *attrs, "first_seen", "last_seen",
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


# ------------------------------------------------------------- activity

def activity_days(facts: DataFrame, lo: dt.date = ACTIVITY_START, hi: dt.date = ACTIVITY_END) -> DataFrame:
    """Distinct (user_id, event_date) with a fact, within ``lo..hi``."""
    return (facts.where(F.col("user_id").isNotNull() & (F.col("event_date") >= F.lit(lo))
                        & (F.col("event_date") <= F.lit(hi)))
            .select("user_id", "event_date").distinct())


def activity_step(prev: DataFrame | None, active: DataFrame, day: dt.date) -> DataFrame:
    """The day-``day`` snapshot from the previous day's snapshot and the users active on ``day``."""
    today = active.where(F.col("event_date") == F.lit(day)).select(
        "user_id", F.array(F.col("event_date")).alias("_items"))
    d = f"DATE'{day.isoformat()}'"
    derive = {"snapshot_date": d,
              "is_active_today": "_present",
              "days_since_active": f"CAST(datediff({d}, try_element_at(dates_active, -1)) AS INT)"}
    return cum.cumulate_step(prev, today, ["user_id"], attrs=[], history="dates_active",
                             today_items="_items", derive=derive).select(*ACTIVITY_COLUMNS)


def activity_snapshot(active: DataFrame, day: dt.date) -> DataFrame:
    """The day-``day`` snapshot in one aggregation, without the day-by-day chain."""
    per = (active.where(F.col("event_date") <= F.lit(day)).groupBy("user_id")
           .agg(F.sort_array(F.collect_list("event_date")).alias("dates_active")))
    last = F.try_element_at("dates_active", F.lit(-1))
    return per.select("user_id", F.lit(day).alias("snapshot_date"), "dates_active",
                      (last == F.lit(day)).alias("is_active_today"),
                      F.datediff(F.lit(day), last).cast("int").alias("days_since_active"))


def activity_snapshots(active: DataFrame, lo: dt.date, hi: dt.date, before: DataFrame | None = None) -> DataFrame:
    """The snapshots of all days ``lo..hi`` in one job.

    ``active`` has the users active on these days, ``before`` is the snapshot of the day
    before ``lo``; without it no user was active earlier.
    """
    none = F.array().cast("array<date>")
    days = (active.where(F.col("event_date").between(F.lit(lo), F.lit(hi))).groupBy("user_id")
            .agg(F.sort_array(F.collect_set("event_date")).alias("_new")))
    if before is None:
        days = days.withColumn("_old", none)
    else:
        days = days.join(before.select("user_id", F.col("dates_active").alias("_old")), "user_id", "full")
    days = days.select("user_id", F.concat(F.coalesce("_old", none), F.coalesce("_new", none)).alias("_all"))
    upto = F.filter("_all", lambda x: x <= F.col("snapshot_date"))
    last = F.try_element_at("dates_active", F.lit(-1))
    return (days.withColumn("snapshot_date", F.explode(F.sequence(F.greatest(F.lit(lo), F.col("_all")[0]), F.lit(hi))))
            .withColumn("dates_active", upto)
            .select("user_id", "snapshot_date", "dates_active", (last == F.col("snapshot_date")).alias("is_active_today"),
                    F.datediff("snapshot_date", last).cast("int").alias("days_since_active")))


def _days(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def users_cumulative_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the cumulative user table day by day over 2023-01-01..2023-03-31; all snapshots."""
    from dimstack.sources.warehouse import stage
    run = new_run_dir(spark, "user_activity")
    stored = f"{run}/activity_days"
    active = stage(activity_days(app_events.app_facts(spark, sf_dir, "ts_server")), stored, "event_date")
    table = f"{run}/user_activity_cumulated"
    fold_periods(spark, table, ACTIVITY_SCHEMA, "snapshot_date", _days(ACTIVITY_START, ACTIVITY_END),
                 lambda prev, d: activity_step(prev, read_slice(active, stored, "event_date", d), d), ["user_id", "snapshot_date"],
                 "user_activity_cumulated", check_key=False)
    return read_table(spark, table, ACTIVITY_SCHEMA)


def user_activity_l7_l28(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active days in the last 7 and 28 days of the 2023-03-31 snapshot's history."""
    snap = activity_snapshot(activity_days(app_events.app_facts(spark, sf_dir, "ts_server")), ACTIVITY_END)
    d7, d28 = ACTIVITY_END - dt.timedelta(days=6), ACTIVITY_END - dt.timedelta(days=27)
    n7 = F.size(F.filter("dates_active", lambda x: x >= F.lit(d7))).cast("int")
    n28 = F.size(F.filter("dates_active", lambda x: x >= F.lit(d28))).cast("int")
    return snap.select("user_id", n7.alias("active_days_7"), n28.alias("active_days_28"),
                       (n7 > 0).alias("is_weekly_active"), (n28 > 0).alias("is_monthly_active"),
                       "days_since_active")


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily new, retained, churned, resurrected and stale users."""
    active = activity_days(app_events.app_facts(spark, sf_dir, "ts_server"))
    states = cum.growth_states(active, ["user_id"], "event_date", ACTIVITY_END, step_days=True)
    return (states.groupBy(F.col("event_date").alias("activity_date"), "state")
            .agg(F.count(F.lit(1)).alias("users")))


def weekly_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Of users first active in a week, how many are active in each later week of the range."""
    active = activity_days(app_events.app_facts(spark, sf_dir, "ts_server"))
    weeks = active.select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    last_week = F.date_trunc("week", F.lit(ACTIVITY_END)).cast("date")
    spine = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(
        F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))).alias("week_offset"))
    return (spine.join(counts, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset", "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users")))


def nightly_load(spark: SparkSession, raw_log: DataFrame, run: str, day: dt.date) -> DataFrame:
    """One day's load: that day's event facts, then the day's cumulative user snapshot.

    Refuses to start when the log has no event of ``day`` and refuses the
    cumulative step when the previous day's snapshot is missing; only the
    ``day`` partitions are overwritten. Returns what was written.
    """
    if raw_log.where(F.to_date("ts_client") == F.lit(day)).limit(1).count() == 0:
        raise MissingPeriod(f"app_log has no rows for {day}")
    table = f"{run}/user_activity_cumulated"
    if not partition_ready(spark, table, "snapshot_date", day - dt.timedelta(days=1)):
        raise MissingPeriod(f"the user activity snapshot of {day - dt.timedelta(days=1)} is missing")
    path = app_events.write_day(raw_log, run, day)
    written = read_table(spark, path, app_events.FACT_SCHEMA).where(F.col("event_date") == F.lit(day))
    active = activity_days(written, day, day)
    run_step(spark, table, ACTIVITY_SCHEMA, "snapshot_date", day, day - dt.timedelta(days=1),
             lambda prev, d: activity_step(prev, active, d), ["user_id", "snapshot_date"],
             "user_activity_cumulated", check_key=False)
    snap = read_partition(spark, table, ACTIVITY_SCHEMA, "snapshot_date", day)
    report = lambda name, df: df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(day).alias("partition_date"), "row_count")
    return report("fct_app_events", written).unionByName(report("user_activity_cumulated", snap))


def nightly_run(spark: SparkSession, sf_dir: str, day: dt.date = ACTIVITY_END) -> DataFrame:
    """Entry point for one day, run on a cumulative table prepared up to the day before."""
    run = new_run_dir(spark, "nightly_run")
    raw = read_source(spark, sf_dir, "app_log")
    before = day - dt.timedelta(days=1)
    prev = activity_snapshot(activity_days(app_events.app_facts(spark, sf_dir, "ts_server"), ACTIVITY_START, before), before)
    overwrite_partition(prev, f"{run}/user_activity_cumulated", "snapshot_date", before)
    return nightly_load(spark, raw, run, day)


# ====================================================== reference SQL (DuckDB)
# Independent statements of what some queries return, over the raw tables
# registered as views under their own names; used as test oracles.

CLEAN_USERS_SQL = """
SELECT user_id, snapshot_date, signup_date, country, plan, favorite_food, birthday FROM (
  SELECT user_id, snapshot_date, signup_date, upper(trim(country)) AS country, lower(trim(plan)) AS plan,
    trim(favorite_food) AS favorite_food, birthday,
    row_number() OVER (PARTITION BY user_id, snapshot_date ORDER BY lower(trim(plan)) DESC NULLS LAST,
      upper(trim(country)) DESC NULLS LAST, trim(favorite_food) DESC NULLS LAST, birthday DESC NULLS LAST,
      signup_date DESC NULLS LAST) AS rn
  FROM user_snapshots) u
WHERE rn = 1 AND plan IN ('free', 'plus', 'pro')
"""

VERSIONS_SQL = f"""
WITH c AS ({CLEAN_USERS_SQL}),
l AS (SELECT *, lag(country) OVER w AS pc, lag(plan) OVER w AS pp, lag(snapshot_date) OVER w AS pd
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY snapshot_date)),
v AS (SELECT user_id, country, plan, snapshot_date AS start_date FROM l
      WHERE pd IS NULL OR country IS DISTINCT FROM pc OR plan IS DISTINCT FROM pp)
SELECT user_id, country, plan, start_date,
  lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) AS end_date,
  lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) IS NULL AS is_current
FROM v
"""

SCD_TYPE0_SQL = f"""
SELECT user_id, snapshot_date AS first_snapshot_date, signup_date, birthday, country AS country_at_signup
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date) AS rn
      FROM ({CLEAN_USERS_SQL}) c) x WHERE rn = 1
"""

SCD_TYPE1_SQL = f"""
SELECT user_id, snapshot_date AS as_of_snapshot, signup_date, country, plan, favorite_food, birthday
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date DESC) AS rn
      FROM ({CLEAN_USERS_SQL}) c WHERE snapshot_date <= DATE '2023-04-01') x WHERE rn = 1
"""

SCD_TYPE3_SQL = f"""
WITH c AS ({CLEAN_USERS_SQL}),
l AS (SELECT *, lag(plan) OVER (PARTITION BY user_id ORDER BY snapshot_date) AS pp,
        row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date) AS rn FROM c)
SELECT user_id, arg_min(plan, snapshot_date) AS original_plan, arg_max(plan, snapshot_date) AS current_plan,
  max(CASE WHEN rn > 1 AND plan IS DISTINCT FROM pp THEN snapshot_date END) AS last_change_date
FROM l GROUP BY user_id
"""

ACTIVE_DAYS_SQL = """
SELECT DISTINCT user_id, event_date FROM ({facts}) f
WHERE user_id IS NOT NULL AND event_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
"""

USER_GROWTH_SQL_TEMPLATE = """
WITH a AS ({active}),
f AS (SELECT user_id, min(event_date) AS first FROM a GROUP BY user_id),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2023-04-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT f.user_id, f.first, days.d FROM f JOIN days ON days.d >= f.first),
st AS (SELECT g.d,
    CASE WHEN cur.user_id IS NOT NULL AND g.d = g.first THEN 'new'
         WHEN cur.user_id IS NOT NULL AND prev.user_id IS NOT NULL THEN 'retained'
         WHEN cur.user_id IS NULL AND prev.user_id IS NOT NULL THEN 'churned'
         WHEN cur.user_id IS NOT NULL THEN 'resurrected' ELSE 'stale' END AS state
  FROM grid g
  LEFT JOIN a cur ON cur.user_id = g.user_id AND cur.event_date = g.d
  LEFT JOIN a prev ON prev.user_id = g.user_id AND prev.event_date = g.d - 1)
SELECT d AS activity_date, state, count(*) AS users FROM st GROUP BY ALL
"""

MASTER_DATA_SQL_TEMPLATE = """
WITH c AS ({clean}),
dim AS (SELECT user_id,
    arg_max(country, snapshot_date) FILTER (WHERE country IS NOT NULL) AS country,
    arg_max(plan, snapshot_date) FILTER (WHERE plan IS NOT NULL) AS plan,
    arg_max(favorite_food, snapshot_date) FILTER (WHERE favorite_food IS NOT NULL) AS favorite_food,
    arg_max(birthday, snapshot_date) FILTER (WHERE birthday IS NOT NULL) AS birthday,
    min(signup_date) AS signup_date FROM c GROUP BY user_id),
seen AS (SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT device_id) AS devices FROM ({facts}) f WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(dim.user_id, seen.user_id) AS user_id, signup_date, country, plan, favorite_food, birthday,
  first_seen, last_seen, CAST(coalesce(devices, 0) AS BIGINT) AS devices
FROM dim FULL OUTER JOIN seen ON dim.user_id = seen.user_id
"""


def _sql_over_facts():
    from dimstack.plans.app_events import FACTS_SQL
    return FACTS_SQL


USER_GROWTH_SQL = USER_GROWTH_SQL_TEMPLATE.format(active=ACTIVE_DAYS_SQL.format(facts=_sql_over_facts()))
USER_MASTER_DATA_SQL = MASTER_DATA_SQL_TEMPLATE.format(clean=CLEAN_USERS_SQL, facts=_sql_over_facts())

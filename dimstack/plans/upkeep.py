"""Changes to tables that are already written: users who asked to be deleted, and events that came late.

Both work on versioned tables, rewrite only the partitions that change, and change
nothing when they run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.operators.erasure import erase
from dimstack.operators.versions import VersionedTable, table_of
from dimstack.plans.app_events import app_facts, clean_app_log, fact_tables, settle_app_log
from dimstack.plans.users import (ACTIVITY_END, ACTIVITY_SCHEMA, ACTIVITY_START, SNAPSHOT_DAYS_END, USER_SCHEMA, activity_days,
                                  activity_snapshots, clean_users, user_versions)
from dimstack.sources.tables import read_source
from dimstack.sources.warehouse import new_run_dir, stage


def activity_table(spark: SparkSession, tables_dir: str, job: str) -> VersionedTable:
    return table_of(spark, tables_dir, f"{job}user_activity_cumulated", ACTIVITY_SCHEMA, "snapshot_date", ["user_id", "snapshot_date"])


# ------------------------------------------------------------- deleted users

def deleted_users(clean: DataFrame, last: dt.date = SNAPSHOT_DAYS_END) -> DataFrame:
    """Users of earlier snapshots who aren't in the last one, which stands in for a list of deletion requests."""
    return (clean.groupBy("user_id").agg(F.max(F.col("snapshot_date") == F.lit(last)).alias("_there"))
            .where(~F.col("_there")).select("user_id"))


def users_cumulative_prune_deleted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last snapshot of the cumulative user table, after deleted users were taken out of all its snapshots."""
    table = activity_table(spark, sf_dir, "pruned_")
    facts = app_facts(spark, sf_dir, "ts_server")
    table.replace(activity_snapshots(activity_days(facts), ACTIVITY_START, ACTIVITY_END))
    erase(table, deleted_users(clean_users(spark, sf_dir)), "user_id")
    return table.read([ACTIVITY_END])


def user_erasure_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase deleted users from every table that holds users; one row for each table says what was removed."""
    job = "erasure_"
    facts, quarantine = fact_tables(spark, sf_dir, job)
    good, bad = settle_app_log(read_source(spark, sf_dir, "app_log"))
    facts.replace(good)
    quarantine.replace(bad)
    activity = activity_table(spark, sf_dir, job)
    activity.replace(activity_snapshots(activity_days(facts.read()), ACTIVITY_START, ACTIVITY_END))
    users = table_of(spark, sf_dir, f"{job}dim_users", USER_SCHEMA, "snapshot_date", ["user_id", "snapshot_date"])
    clean = users.replace(clean_users(spark, sf_dir))
    versions = user_versions(clean)
    history = table_of(spark, sf_dir, f"{job}user_scd2", versions.schema, None, ["user_id", "start_date"])
    history.replace(versions)

    deleted = stage(deleted_users(clean), f"{new_run_dir(spark, 'deletions')}/users")
    report = []
    for name, table, column in (("fct_app_events", facts, "user_id"), ("app_events_quarantine", quarantine, "uid"),
                                ("user_activity_cumulated", activity, "user_id"), ("user_dimension", users, "user_id"),
                                ("user_scd2", history, "user_id")):
        report.append((name, *erase(table, deleted, column)))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_kept long, users_erased long")


# --------------------------------------------------------------- late events

def take_in_arrivals(raw: DataFrame, day: dt.date, facts: VersionedTable, quarantine: VersionedTable,
                     activity: VersionedTable) -> DataFrame:
    """Add the events that arrived on ``day`` to the days they belong to, and renew what depends on them.

    An event that came before in another copy adds nothing. User snapshots are renewed from
    the earliest day that gained an active user. The facts are published last: a run that
    stops before is repeated whole, and one after it finds nothing new. Returns, for each
    event date with new facts, ``facts_before, facts_added, facts_after, user_days_added``.
    """
    spark = raw.sparkSession
    run = new_run_dir(spark, "arrivals")
    arrived = raw.where((F.col("ts_server") >= F.lit(day)) & (F.col("ts_server") < F.lit(day + dt.timedelta(days=1))))
    ids = arrived.select("log_id").distinct()
    known = stage(facts.read().select("log_id").unionByName(quarantine.read().select("log_id")).join(ids, "log_id", "left_semi"),
                  f"{run}/known")
    good, bad = (df.join(known, "log_id", "left_anti") for df in clean_app_log(arrived))
    new = stage(good.select(*facts.schema.names), f"{run}/facts")
    bad = stage(bad, f"{run}/quarantine")
    days = [r[0] for r in new.select("event_date").distinct().collect()]
    old = facts.read(days)

    pair = ["user_id", "event_date"]
    gained = (new.where("user_id is not null").select(*pair).distinct()
              .join(old.select(*pair).distinct(), pair, "left_anti"))
    gained = stage(gained, f"{run}/user-days")
    in_range = F.col("event_date").between(F.lit(ACTIVITY_START), F.lit(day))
    first = min(gained.where(in_range).agg(F.min("event_date")).first()[0] or day, day)
    if days:
        eve = activity.read([first - dt.timedelta(days=1)])
        active = activity_days(facts.read().select(*pair), first, day).unionByName(gained.where(in_range))
        spell = [first + dt.timedelta(days=i) for i in range((day - first).days + 1)]
        activity.replace(activity_snapshots(active, first, day, eve), spell)
    if bad.limit(1).count():
        quarantine.append(bad)
    if days:
        facts.replace(old.unionByName(new), days)

    counts = lambda df, name: df.groupBy("event_date").agg(F.count("*").alias(name))
    return (counts(new, "facts_added").join(counts(old, "facts_before"), "event_date", "left")
            .join(counts(gained, "user_days_added"), "event_date", "left").na.fill(0)
            .select("event_date", "facts_before", "facts_added",
                    (F.col("facts_before") + F.col("facts_added")).alias("facts_after"), "user_days_added"))


def late_facts_reprocess(spark: SparkSession, sf_dir: str, day: dt.date = ACTIVITY_END) -> DataFrame:
    """Take in one day's arrivals, on tables that hold everything that came before that day."""
    raw = read_source(spark, sf_dir, "app_log")
    (facts, quarantine), activity = fact_tables(spark, sf_dir, "late_"), activity_table(spark, sf_dir, "late_")
    good, bad = settle_app_log(raw.where(F.col("ts_server") < F.lit(day)))
    quarantine.replace(bad)
    before = facts.replace(good)
    activity.replace(activity_snapshots(activity_days(before), ACTIVITY_START, day - dt.timedelta(days=1)))
    return take_in_arrivals(raw, day, facts, quarantine, activity)

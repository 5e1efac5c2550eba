"""Metrics of users: activity as bits, a cube over the plans and countries held at the time, and early churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.operators import scd
from dimstack.operators.versions import table_of
from dimstack.plans.app_events import FACTS_SQL, app_facts
from dimstack.plans.users import (ACTIVE_DAYS_SQL, ACTIVITY_END, ACTIVITY_START, PLANS, VERSIONS_SQL, activity_days,
                                  clean_user_snapshots, clean_users, user_versions)
from dimstack.sources.tables import read_source

ARCHIVE_START = dt.date(2022, 1, 1)
AWAY_DAYS = 28
"""Days without activity in a row after which a user counts as gone."""

BITMAP_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("month", T.DateType()),
                              T.StructField("activity_bits", T.LongType()), T.StructField("active_days", T.IntegerType())])


def all_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, event_date`` from the archive of 2022 and the event log; rows may repeat."""
    archive = read_source(spark, tables_dir, "user_activity_archive").where(
        F.col("user_id").isNotNull() & (F.col("activity_date") >= F.lit(ARCHIVE_START)) & (F.col("activity_date") < F.lit(ACTIVITY_START)))
    return (archive.select("user_id", F.col("activity_date").alias("event_date"))
            .unionByName(activity_days(app_facts(spark, tables_dir, "ts_server"))))


# ------------------------------------------------------------- activity bits

def activity_bitmap(days: DataFrame) -> DataFrame:
    """One number for each user and month, in which bit n - 1 tells whether the user was active on day n."""
    return (days.groupBy("user_id", F.trunc("event_date", "month").alias("month"))
            .agg(F.bit_or(F.expr("shiftleft(1L, day(event_date) - 1)")).alias("activity_bits"))
            .withColumn("active_days", F.bit_count("activity_bits")).select(*BITMAP_SCHEMA.names))


def unpack_bitmap(bitmap: DataFrame) -> DataFrame:
    """``user_id, event_date`` of every active day."""
    days = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda n: F.getbit("activity_bits", n) == 1)
    return bitmap.select("user_id", F.explode(F.transform(days, lambda n: F.date_add("month", n))).alias("event_date"))


def active_days_until(bitmap: DataFrame, last: dt.date, days: int) -> DataFrame:
    """``user_id, active_days`` in the ``days`` days up to ``last``, by counting bits under a mask for each month."""
    span = [last - dt.timedelta(days=i) for i in range(days)]
    masks = {}
    for day in span:
        masks[day.replace(day=1)] = masks.get(day.replace(day=1), 0) | 1 << day.day - 1
    mask = F.coalesce(*[F.when(F.col("month") == F.lit(m), F.lit(bits).cast("long")) for m, bits in masks.items()])
    return (bitmap.where(F.col("month").isin(list(masks)))
            .groupBy("user_id").agg(F.sum(F.bit_count(F.col("activity_bits").bitwiseAND(mask))).cast("int").alias("active_days")))


def user_activity_bitmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fifteen months of activity, a number per user and month; a rerun replaces the months that it loads."""
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(15)]
    table = table_of(spark, sf_dir, "user_activity_bitmap", BITMAP_SCHEMA, "month", ["user_id", "month"])
    return table.replace(activity_bitmap(all_activity_days(spark, sf_dir)), months)


# ---------------------------------------------------------------------- cube

def metrics_cube(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Users, purchases and revenue at every grouping of month, country and plan.

    Facts shrink to one row per user and day before they meet the versions, and to one
    per user, month, country and plan before the cube repeats rows for its eight groupings.
    """
    days = facts.groupBy("user_id", "event_date").agg(F.count_if(F.col("event_type") == "purchase").alias("purchases"),
                                                      F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("revenue"))
    held = scd.join_as_of(days, versions, ["user_id"], F.col("event_date"), "start_date", "end_date", ["country", "plan"])
    users = (held.groupBy("user_id", F.trunc("event_date", "month").alias("month"), "country", "plan")
             .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")))
    return (users.cube("month", "country", "plan")
            .agg(F.grouping_id().cast("int").alias("grouping_level"), F.count_distinct("user_id").alias("active_users"),
                 F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
            .withColumn("revenue_per_user", F.col("revenue") / F.col("active_users")))


def user_metrics_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Active users, purchases and revenue by month and the country and plan that users had at the time."""
    facts = app_facts(spark, sf_dir, "amount_txt").where(
        F.col("user_id").isNotNull() & F.col("event_date").between(F.lit(ACTIVITY_START), F.lit(ACTIVITY_END)))
    return metrics_cube(facts, user_versions(clean_users(spark, sf_dir)))


# --------------------------------------------------------------------- churn

def early_churn(clean: DataFrame, days: DataFrame, spans: tuple[int, ...], since: dt.date, until: dt.date) -> DataFrame:
    """Per signup month and plan, how many users were observed for each span after signup, and how many churned within it.

    ``clean`` has one row per user and snapshot. A user churns by a change to a lower plan,
    or by 28 days in a row without activity, whether or not they return. Users whose span
    ends after ``until`` aren't counted for it, as what they will do isn't known yet.
    """
    rank = F.array_position(F.array(*map(F.lit, PLANS)), F.col("plan"))
    before = F.lag(rank).over(Window.partitionBy("user_id").orderBy("start_date"))
    lower = (user_versions(clean).withColumn("_lower", rank < before).where("_lower")
             .groupBy("user_id").agg(F.min("start_date").alias("lower_on")))
    signup = (clean.groupBy("user_id").agg(F.min(F.struct("snapshot_date", "signup_date", "plan")).alias("first"))
              .select("user_id", "first.signup_date", F.col("first.plan").alias("signup_plan"))
              .where(F.col("signup_date") >= F.lit(since)))
    active = days.groupBy("user_id").agg(F.collect_set("event_date").alias("active"))
    users = signup.join(lower, "user_id", "left").join(active, "user_id", "left")

    counts, shares = [], []
    for n in spans:
        end = F.date_add("signup_date", n)
        inside = F.filter(F.coalesce("active", F.array().cast("array<date>")), lambda d: (d > F.col("signup_date")) & (d <= end))
        seen = F.sort_array(F.concat(F.array("signup_date"), inside, F.array(F.date_add(end, 1))))
        gaps = F.zip_with(F.slice(seen, 2, F.size(seen)), F.slice(seen, 1, F.size(seen) - 1), lambda late, early: F.datediff(late, early))
        churned = F.coalesce(F.col("lower_on") <= end, F.lit(False)) | (F.array_max(gaps) > AWAY_DAYS)
        observed = end <= F.lit(until)
        counts += [F.count_if(observed).alias(f"users_{n}"), F.count_if(observed & churned).alias(f"churned_{n}")]
        shares += [f"users_{n}", f"churned_{n}", F.try_divide(f"churned_{n}", f"users_{n}").alias(f"churn_share_{n}")]
    return (users.groupBy(F.trunc("signup_date", "month").alias("signup_month"), "signup_plan").agg(*counts)
            .where(F.col(f"users_{min(spans)}") > 0).select("signup_month", "signup_plan", *shares))


def user_plan_churn_by_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of users who downgrade or leave within 30 and 90 days, by signup month and plan."""
    raw = read_source(spark, sf_dir, "user_snapshots_archive").unionByName(read_source(spark, sf_dir, "user_snapshots"))
    return early_churn(clean_user_snapshots(raw)[0], all_activity_days(spark, sf_dir), (30, 90), ARCHIVE_START, ACTIVITY_END)


# ====================================================== reference SQL (DuckDB)

METRICS_CUBE_SQL = f"""
WITH held AS (
  SELECT f.user_id, CAST(date_trunc('month', f.event_date) AS DATE) AS month, v.country, v.plan, f.event_type, f.amount
  FROM ({FACTS_SQL}) f LEFT JOIN ({VERSIONS_SQL}) v ON v.user_id = f.user_id AND v.start_date <= f.event_date
    AND (v.end_date IS NULL OR f.event_date < v.end_date)
  WHERE f.user_id IS NOT NULL AND f.event_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31')
SELECT month, country, plan, CAST(grouping(month, country, plan) AS INT) AS grouping_level, count(DISTINCT user_id) AS active_users,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases, coalesce(sum(amount), 0) AS revenue,
  coalesce(sum(amount), 0) / count(DISTINCT user_id) AS revenue_per_user
FROM held GROUP BY CUBE (month, country, plan)
"""

ACTIVITY_BITMAP_SQL = f"""
WITH days AS (SELECT user_id, event_date FROM ({ACTIVE_DAYS_SQL.format(facts=FACTS_SQL)}) a
  UNION SELECT user_id, activity_date FROM user_activity_archive WHERE year(activity_date) = 2022 AND user_id IS NOT NULL)
SELECT user_id, CAST(date_trunc('month', event_date) AS DATE) AS month,
  CAST(sum(power(2, day(event_date) - 1)) AS BIGINT) AS activity_bits, CAST(count(*) AS INT) AS active_days
FROM days GROUP BY ALL
"""

_ALL_VERSIONS = VERSIONS_SQL.replace("FROM user_snapshots)", "FROM (SELECT * FROM user_snapshots UNION ALL SELECT * FROM user_snapshots_archive) s)")

PLAN_CHURN_SQL = f"""
WITH v AS ({_ALL_VERSIONS}),
ranked AS (SELECT user_id, start_date, list_position(['free', 'plus', 'pro'], plan) AS r FROM v),
lower_ AS (SELECT user_id, start_date FROM (SELECT *, lag(r) OVER (PARTITION BY user_id ORDER BY start_date) AS before FROM ranked) x
  WHERE r < before),
clean AS (SELECT user_id, snapshot_date, signup_date, lower(trim(plan)) AS plan, upper(trim(country)) AS country,
    trim(favorite_food) AS food, birthday FROM (SELECT * FROM user_snapshots UNION ALL SELECT * FROM user_snapshots_archive) s),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, snapshot_date ORDER BY plan DESC NULLS LAST,
    country DESC NULLS LAST, food DESC NULLS LAST, birthday DESC NULLS LAST, signup_date DESC NULLS LAST) AS n FROM clean) y
  WHERE n = 1 AND plan IN ('free', 'plus', 'pro')),
signup AS (SELECT user_id, arg_min(signup_date, snapshot_date) AS signup_date, arg_min(plan, snapshot_date) AS plan FROM kept GROUP BY 1),
days AS (SELECT user_id, event_date AS d FROM ({ACTIVE_DAYS_SQL.format(facts=FACTS_SQL)}) a
  UNION SELECT user_id, activity_date FROM user_activity_archive WHERE year(activity_date) = 2022),
spans AS (SELECT s.*, n, s.signup_date + n AS last FROM signup s, (VALUES (30), (90)) t(n)
  WHERE s.signup_date >= DATE '2022-01-01' AND s.signup_date + n <= DATE '2023-03-31'),
marks AS (SELECT user_id, n, signup_date AS d FROM spans UNION SELECT user_id, n, last + 1 FROM spans
  UNION SELECT s.user_id, n, d.d FROM spans s JOIN days d ON d.user_id = s.user_id AND d.d > s.signup_date AND d.d <= s.last),
away AS (SELECT DISTINCT user_id, n FROM (SELECT *, d - lag(d) OVER (PARTITION BY user_id, n ORDER BY d) - 1 AS gap FROM marks) g
  WHERE gap >= 28),
told AS (SELECT s.*, a.user_id IS NOT NULL OR EXISTS (SELECT 1 FROM lower_ l WHERE l.user_id = s.user_id AND l.start_date <= s.last)
    AS churned FROM spans s LEFT JOIN away a ON a.user_id = s.user_id AND a.n = s.n),
sums AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, plan AS signup_plan,
  count(*) FILTER (WHERE n = 30) AS users_30, count(*) FILTER (WHERE n = 30 AND churned) AS churned_30,
  count(*) FILTER (WHERE n = 90) AS users_90, count(*) FILTER (WHERE n = 90 AND churned) AS churned_90 FROM told GROUP BY 1, 2)
SELECT signup_month, signup_plan, users_30, churned_30, churned_30 / users_30 AS churn_share_30, users_90, churned_90,
  CASE WHEN users_90 > 0 THEN churned_90 / users_90 END AS churn_share_90 FROM sums WHERE users_30 > 0
"""

"""The app's event log: the clean event fact table and the reports built on it.

``app_log`` is written by collectors: rows are re-delivered (exact copies or
with a later arrival time), clocks can be off, event names arrive in upper
case, amounts are text. :func:`clean_app_log` turns it into one fact per
``log_id`` (the earliest arrival wins) and a quarantine of kept copies that
cannot be trusted: no event time, a clock more than seven days off the
arrival time, or an unknown event type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.functions.columns import decimal_text_to_double, json_value
from dimstack.operators import events as ev
from dimstack.operators.quality import keep_first, row_digest
from dimstack.operators.versions import VersionedTable, table_of
from dimstack.sources.tables import SCHEMAS, read_source
from dimstack.sources.warehouse import new_run_dir, overwrite_partition, stage

# The event types the app emits.
EVENT_TYPES = ("page_view", "login", "logout", "search", "add_to_cart", "notification_sent",
               "notification_clicked", "purchase")
MAX_CLOCK_SKEW_DAYS = 7
SPAN_START, SPAN_END = "2023-01-01", "2023-03-31"

FACT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("device_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("arrival_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()), T.StructField("host", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("referrer", T.StringType()),
    T.StructField("variant", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("app_version", T.StringType()), T.StructField("session_id", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("notification_id", T.StringType())])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


def first_delivery(raw: DataFrame) -> DataFrame:
    """One raw row per log_id: the earliest arrival, then the first by every other column."""
    others = [c for c in raw.columns if c not in ("log_id", "ts_server")]
    order = [F.col("ts_server").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in others]
    return keep_first(raw, ["log_id"], order)


def quarantine_reason() -> F.Column:
    evt = F.lower(F.trim(F.col("evt")))
    skew = F.expr(f"INTERVAL {MAX_CLOCK_SKEW_DAYS} DAYS")
    off = (F.col("ts_client") > F.col("ts_server") + skew) | (F.col("ts_client") < F.col("ts_server") - skew)
    return (F.when(F.col("ts_client").isNull(), "missing event time")
            .when(off, "client clock off by more than 7 days")
            .when(~evt.isin(list(EVENT_TYPES)) | evt.isNull(), "unknown event type"))


def to_facts(kept: DataFrame) -> DataFrame:
    """Rename and type the kept raw rows into the fact columns."""
    evt = F.lower(F.trim(F.col("evt")))
    amount = F.when(evt == "purchase", decimal_text_to_double("amount_txt"))
    # One parse of the JSON text per row for all three fields.
    props = json_value("props", "struct<session:string,lang:string,nid:string>")
    return kept.select(
        "log_id", F.col("uid").alias("user_id"), F.col("dev_id").alias("device_id"),
        evt.alias("event_type"), F.col("ts_client").alias("event_time"),
        F.col("ts_server").alias("arrival_time"), F.to_date("ts_client").alias("event_date"),
        "host", "url", "referrer", "variant", amount.alias("amount"),
        F.col("app_ver").alias("app_version"), props["session"].alias("session_id"),
        props["lang"].alias("lang"), props["nid"].alias("notification_id"))


def clean_app_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(facts, quarantine): one fact per log_id; untrustworthy kept copies with a reason."""
    kept = first_delivery(raw).withColumn("reason", quarantine_reason())
    facts = to_facts(kept.where(F.col("reason").isNull()))
    quarantine = kept.where(F.col("reason").isNotNull())
    return facts, quarantine


def settle_app_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``clean_app_log``, but the kept copies are found once and stored, for jobs that write both parts."""
    kept = stage(first_delivery(raw), f"{new_run_dir(raw.sparkSession, 'app_log')}/kept").withColumn("reason", quarantine_reason())
    return to_facts(kept.where(F.col("reason").isNull())), kept.where(F.col("reason").isNotNull())


def app_facts(spark: SparkSession, sf_dir: str, through: str = "props") -> DataFrame:
    """The clean facts, reading the raw columns up to ``through`` only.

    Copies of an event are ordered column by column, so what the kept copy has in
    the first columns doesn't depend on later ones. Facts made from columns that
    weren't read are null.
    """
    raw = read_source(spark, sf_dir, "app_log")
    read = raw.columns[: max(raw.columns.index(through), raw.columns.index("ts_server")) + 1]
    kept = first_delivery(raw.select(*read)).where(quarantine_reason().isNull())
    return to_facts(kept.select(*[F.col(c) if c in read else F.lit(None).cast(raw.schema[c].dataType).alias(c)
                                  for c in raw.columns]))


def fact_tables(spark: SparkSession, tables_dir: str, job: str = "") -> tuple[VersionedTable, VersionedTable]:
    """The event facts by day and their quarantine; a job may have a pair of its own."""
    quarantine = T.StructType([*SCHEMAS["app_log"].fields, T.StructField("reason", T.StringType())])
    return (table_of(spark, tables_dir, f"{job}fct_app_events", FACT_SCHEMA, "event_date", ["log_id"]),
            table_of(spark, tables_dir, f"{job}app_events_quarantine", quarantine, None, ["log_id"]))


def write_day(raw: DataFrame, run: str, day: dt.date) -> str:
    """Replace the facts and the quarantined rows of one day, also where none are left.

    Only events with a copy dated that day can belong to it, so only their copies
    are compared. A row without an event time belongs to the day it arrived.
    """
    dated = F.coalesce(F.to_date("ts_client"), F.to_date("ts_server")) == F.lit(day)
    facts, quarantine = settle_app_log(raw.join(raw.where(dated).select("log_id").distinct(), "log_id", "left_semi"))
    overwrite_partition(facts.where(F.col("event_date") == F.lit(day)), f"{run}/fct_app_events", "event_date", day)
    overwrite_partition(quarantine.where(dated), f"{run}/fct_app_events_quarantine", "load_date", day)
    return f"{run}/fct_app_events"


def app_log_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean event facts from the raw log, written partitioned by event_date; a rerun replaces them."""
    (facts, quarantine), (good, bad) = fact_tables(spark, sf_dir), settle_app_log(read_source(spark, sf_dir, "app_log"))
    quarantine.replace(bad)
    return facts.replace(good)


# ------------------------------------------------------------------ reports

def daily_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events, distinct users and anonymous events per event date."""
    return (app_facts(spark, sf_dir, "ts_server").groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("dau"),
                 F.count_if(F.col("user_id").isNull()).alias("anonymous_events")))


def daily_active_users_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct users and devices per day from HyperLogLog++ sketches (1% relative error)."""
    return (app_facts(spark, sf_dir, "ts_server").groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("user_id", 0.01).alias("dau_approx"),
                 F.approx_count_distinct("device_id", 0.01).alias("devices_approx")))


def variant_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notifications and approximate distinct users reached per variant."""
    sent = app_facts(spark, sf_dir, "variant").where((F.col("event_type") == "notification_sent") & F.col("user_id").isNotNull())
    return (sent.groupBy("variant").agg(F.count(F.lit(1)).alias("notifications"),
                                        F.approx_count_distinct("user_id", 0.01).alias("users_approx")))


def top_viewed_products_approx(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most viewed products of /p/<digits> page views.

    Counted with one map-side-combined aggregation: each task keeps one counter
    per product it sees and the shuffle carries one partial count per product
    and task, so the counts are exact, well inside the allowed error.
    """
    views = app_facts(spark, sf_dir, "url").where((F.col("event_type") == "page_view") & F.col("url").rlike(r"^/p/[0-9]+\z"))
    pid = F.regexp_extract("url", r"^/p/([0-9]+)\z", 1).try_cast("long")
    return (views.select(pid.alias("product_id")).where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("views_approx"))
            .orderBy(F.col("views_approx").desc(), F.col("product_id").asc()).limit(k))


def notification_funnel_df(facts: DataFrame, minutes: int = 5) -> DataFrame:
    """Sent, clicked within ``minutes`` and bought within ``minutes`` of such a click, per variant."""
    sec = minutes * 60
    user_facts = facts.where(F.col("user_id").isNotNull())
    sent = user_facts.where(F.col("event_type") == "notification_sent").select("log_id", "user_id", "event_time", "variant")
    clicks = user_facts.where(F.col("event_type") == "notification_clicked").select("user_id", "event_time")
    buys = user_facts.where(F.col("event_type") == "purchase").select("user_id", "event_time")
    clicked = ev.within_after(sent, clicks, "user_id", "event_time", "event_time", sec).select("log_id").distinct()
    converting_clicks = ev.within_after(clicks, buys, "user_id", "event_time", "event_time", sec).distinct()
    purchased = (ev.within_after(sent, converting_clicks, "user_id", "event_time", "event_time", sec)
                 .select("log_id").distinct())
    flags = (sent.join(clicked.withColumn("_c", F.lit(1)), "log_id", "left")
             .join(purchased.withColumn("_p", F.lit(1)), "log_id", "left"))
    return (flags.groupBy("variant")
            .agg(F.count(F.lit(1)).alias("sent"), F.count("_c").alias("clicked"), F.count("_p").alias("purchased"))
            .select("variant", "sent", "clicked", "purchased",
                    (F.col("clicked") / F.col("sent")).alias("click_rate"),
                    (F.col("purchased") / F.col("sent")).alias("purchase_rate")))


def notification_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Notification funnel per test variant with five-minute steps."""
    return notification_funnel_df(app_facts(spark, sf_dir, "variant"))


def variant_click_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two-proportion z-test of each variant's click rate against all other variants pooled."""
    f = notification_funnel_df(app_facts(spark, sf_dir, "variant")).where(F.col("variant").isNotNull())
    total_n = f.agg(F.sum("sent")).scalar()
    total_c = f.agg(F.sum("clicked")).scalar()
    n_v, c_v = F.col("sent").cast("double"), F.col("clicked").cast("double")
    n_r, c_r = total_n.cast("double") - n_v, total_c.cast("double") - c_v
    p = (c_v + c_r) / (n_v + n_r)
    var = p * (1 - p) * (1 / n_v + 1 / n_r)
    z = F.when((n_r > 0) & (var > 0), (c_v / n_v - c_r / n_r) / F.sqrt(var))
    return f.select("variant", "sent", "clicked", (c_v / n_v).alias("click_rate"), z.alias("z_score"))


def purchase_revenue_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases, priced purchases, revenue and buyers per day and variant."""
    p = app_facts(spark, sf_dir, "amount_txt").where(F.col("event_type") == "purchase")
    return (p.groupBy("event_date", "variant")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count("amount").alias("priced"),
                 F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"),
                 F.count_distinct("user_id").alias("buyers")))


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per event day: events, arrivals over an hour and over a day late, negative lags, the largest lag."""
    f = app_facts(spark, sf_dir, "ts_server")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrival_time"))
    return (f.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > 3600 * 10**6).alias("late_1h"),
        F.count_if(lag_us > 86400 * 10**6).alias("late_1d"),
        F.count_if(lag_us < 0).alias("negative_lag"),
        F.floor(F.max(lag_us) / F.lit(10**6)).cast("long").alias("max_lag_seconds"),
        F.count_if(F.to_date("arrival_time") > F.col("event_date")).alias("arrived_after_day")))


def sessionize_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions of each user's events, split by more than thirty minutes of inactivity."""
    f = app_facts(spark, sf_dir, "ts_server").where(F.col("user_id").isNotNull())
    return ev.sessionize(f.select("user_id", "event_time", "event_type"), "user_id", "event_time", 30 * 60,
                         aggs=[F.count(F.lit(1)).alias("events"),
                               F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                               F.count_if(F.col("event_type") == "purchase").alias("purchases")])


def event_properties(raw: DataFrame) -> DataFrame:
    """One row per fact and JSON property, the last value where a key repeats in one text.

    Returns ``log_id, user_id, event_time, prop_key, prop_value``.
    """
    kept = first_delivery(raw).where(quarantine_reason().isNull())
    entries = F.map_entries(json_value("props", "map<string,string>"))
    last_only = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1),
                                                          lambda x: x["key"] == e["key"]))
    return (kept.select("log_id", "uid", "ts_client", F.inline(last_only))
            .toDF("log_id", "user_id", "event_time", "prop_key", "prop_value"))


def props_attribute_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each fact's JSON properties as a map, unpacked to one row per property (last value of a key wins)."""
    return event_properties(read_source(spark, sf_dir, "app_log")).select("log_id", "prop_key", "prop_value")


def latest_properties(properties: DataFrame) -> DataFrame:
    """One map per user with the latest known value of each property; at equal times the greatest log_id wins."""
    known = properties.where(F.col("user_id").isNotNull() & F.col("prop_value").isNotNull())
    latest = known.groupBy("user_id", "prop_key").agg(F.max_by("prop_value", F.struct("event_time", "log_id")).alias("value"))
    return (latest.groupBy("user_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("prop_key", "value"))).alias("attributes"))
            .select("user_id", "attributes", F.size("attributes").alias("n_attributes")))


def user_attribute_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The loosely defined event properties packed into one map per user."""
    return latest_properties(event_properties(read_source(spark, sf_dir, "app_log")))


def bounded_window_counts(spark: SparkSession, sf_dir: str, start: str = "2023-02-01 00:00:00",
                          end: str = "2023-03-01 00:00:00") -> DataFrame:
    """Events and users per type in the half-open window [start, end)."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    f = app_facts(spark, sf_dir, "ts_server").where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    return f.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"),
                                       F.count_distinct("user_id").alias("users"))


def partition_completeness(spark: SparkSession, sf_dir: str, lo: str = SPAN_START, hi: str = SPAN_END) -> DataFrame:
    """Expected days whose fact partition is missing or below half the median day."""
    counts = app_facts(spark, sf_dir, "ts_server").groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    days = ev.daily_spine(lo, hi, spark)
    per_day = (days.join(counts, days["day"] == counts["event_date"], "left")
               .select(F.col("day").alias("event_date"), F.coalesce("n", F.lit(0)).cast("long").alias("row_count")))
    threshold = per_day.agg(F.percentile("row_count", 0.5) / 2).scalar()
    return (per_day.withColumn("threshold", threshold.cast("double"))
            .where(F.col("row_count") < F.col("threshold"))
            .withColumn("status", F.when(F.col("row_count") == 0, "missing").otherwise("small")))


def unique_devices(devices: DataFrame) -> DataFrame:
    """One row per device_id: the greatest by (browser_type, browser_version, os_type, device_type)."""
    cols = ["browser_type", "browser_version", "os_type", "device_type"]
    return (devices.groupBy("device_id").agg(F.max(F.struct(*cols)).alias("_d"))
            .select("device_id", *[F.col(f"_d.{c}").alias(c) for c in cols]))


def app_events_with_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event facts with browser, OS and device type of their device."""
    f = app_facts(spark, sf_dir, "ts_server").select("log_id", "user_id", "device_id", "event_type", "event_time")
    d = unique_devices(read_source(spark, sf_dir, "devices")).select("device_id", "browser_type", "os_type", "device_type")
    return f.join(d, "device_id", "left").select("log_id", "user_id", "device_id", "event_type", "event_time",
                                                 "browser_type", "os_type", "device_type")


def dimension_additivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, whether distinct users over device types add up to the distinct users overall."""
    f = app_facts(spark, sf_dir, "ts_server").where(F.col("user_id").isNotNull()).select("event_date", "user_id", "device_id")
    types = (read_source(spark, sf_dir, "devices").groupBy("device_id")
             .agg(F.max("device_type").alias("device_type")))
    t = f.join(types, "device_id", "left").withColumn("device_type", F.coalesce("device_type", F.lit("unknown")))
    per = (t.groupBy("event_date", "device_type").agg(F.count_distinct("user_id").alias("u"))
           .groupBy("event_date").agg(F.sum("u").alias("sum_over_types")))
    total = t.groupBy("event_date").agg(F.count_distinct("user_id").alias("total_users"))
    return (total.join(per, "event_date")
            .select("event_date", "total_users", "sum_over_types",
                    (F.col("total_users") == F.col("sum_over_types")).alias("additive")))


def app_log_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily re-deliveries, repeats, missing values, orphans, bad clocks and upper-case events of the raw log."""
    raw = read_source(spark, sf_dir, "app_log").withColumn("arrival_date", F.to_date("ts_server"))
    users = read_source(spark, sf_dir, "user_snapshots").select(F.col("user_id").alias("uid")).distinct().withColumn("_u", F.lit(1))
    devs = read_source(spark, sf_dir, "devices").select(F.col("device_id").alias("dev_id")).distinct().withColumn("_d", F.lit(1))
    flagged = raw.join(users, "uid", "left").join(devs, "dev_id", "left")
    skew = F.expr(f"INTERVAL {MAX_CLOCK_SKEW_DAYS} DAYS")
    off = (F.col("ts_client") > F.col("ts_server") + skew) | (F.col("ts_client") < F.col("ts_server") - skew)
    counts = flagged.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("log_id").alias("_ids"),
        F.count_if(F.col("uid").isNull()).alias("null_uid"),
        F.count_if(F.col("dev_id").isNull()).alias("null_dev"),
        F.count_if(F.col("ts_client").isNull()).alias("null_ts_client"),
        F.count_if(F.col("uid").isNotNull() & F.col("_u").isNull()).alias("orphan_users"),
        F.count_if(F.col("dev_id").isNotNull() & F.col("_d").isNull()).alias("orphan_devices"),
        F.count_if(off).alias("clock_off"),
        F.count_if(F.col("evt").rlike("[A-Z]")).alias("upper_evt"))
    distinct_rows = raw.select("arrival_date", "log_id", row_digest(raw).alias("_row")).distinct().groupBy("arrival_date").agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.join(distinct_rows, "arrival_date")
            .select("arrival_date", "row_count", (F.col("row_count") - F.col("_ids")).alias("redelivered"),
                    (F.col("row_count") - F.col("_rows")).alias("exact_repeats"), "null_uid", "null_dev",
                    "null_ts_client", "orphan_users", "orphan_devices", "clock_off", "upper_evt"))


# ====================================================== reference SQL (DuckDB)
# Independent statements of what some queries return, over the raw tables
# registered as views under their own names; used as test oracles.

FACTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY ts_server, uid NULLS LAST, dev_id NULLS LAST,
      evt NULLS LAST, ts_client NULLS LAST, host NULLS LAST, url NULLS LAST, referrer NULLS LAST,
      variant NULLS LAST, amount_txt NULLS LAST, app_ver NULLS LAST, props NULLS LAST) AS rn
  FROM app_log),
kept AS (SELECT * FROM ranked WHERE rn = 1
         AND ts_client IS NOT NULL
         AND ts_client <= ts_server + INTERVAL 7 DAY AND ts_client >= ts_server - INTERVAL 7 DAY
         AND lower(trim(evt)) IN ('page_view', 'login', 'logout', 'search', 'add_to_cart',
                                  'notification_sent', 'notification_clicked', 'purchase'))
SELECT log_id, uid AS user_id, dev_id AS device_id, lower(trim(evt)) AS event_type,
  ts_client AS event_time, ts_server AS arrival_time, CAST(ts_client AS DATE) AS event_date,
  host, url, referrer, variant,
  CASE WHEN lower(trim(evt)) = 'purchase'
        AND regexp_full_match(replace(trim(amount_txt), ',', '.'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(replace(trim(amount_txt), ',', '.') AS DOUBLE) END AS amount,
  app_ver AS app_version,
  json_extract_string(TRY_CAST(props AS JSON), '$.session') AS session_id,
  json_extract_string(TRY_CAST(props AS JSON), '$.lang') AS lang,
  json_extract_string(TRY_CAST(props AS JSON), '$.nid') AS notification_id
FROM kept
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT event_date, count(*) AS events, count(DISTINCT user_id) AS dau,
  count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM ({FACTS_SQL}) f GROUP BY event_date
"""

BOUNDED_WINDOW_COUNTS_SQL = f"""
SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({FACTS_SQL}) f
WHERE event_time >= TIMESTAMP '2023-02-01 00:00:00' AND event_time < TIMESTAMP '2023-03-01 00:00:00'
GROUP BY event_type
"""

LATE_ARRIVAL_SQL = f"""
WITH f AS (SELECT *, date_diff('microsecond', event_time, arrival_time) AS lag_us FROM ({FACTS_SQL}) x)
SELECT event_date, count(*) AS events,
  count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h,
  count(*) FILTER (WHERE lag_us > 86400000000) AS late_1d,
  count(*) FILTER (WHERE lag_us < 0) AS negative_lag,
  CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds,
  count(*) FILTER (WHERE CAST(arrival_time AS DATE) > event_date) AS arrived_after_day
FROM f GROUP BY event_date
"""

PURCHASE_REVENUE_SQL = f"""
SELECT event_date, variant, count(*) AS purchases, count(amount) AS priced,
  coalesce(sum(amount), 0.0) AS revenue, count(DISTINCT user_id) AS buyers
FROM ({FACTS_SQL}) f WHERE event_type = 'purchase' GROUP BY event_date, variant
"""

NOTIFICATION_FUNNEL_SQL = f"""
WITH f AS ({FACTS_SQL}),
sent AS (SELECT log_id, user_id, event_time, variant FROM f
         WHERE event_type = 'notification_sent' AND user_id IS NOT NULL),
clicks AS (SELECT user_id, event_time FROM f WHERE event_type = 'notification_clicked' AND user_id IS NOT NULL),
buys AS (SELECT user_id, event_time FROM f WHERE event_type = 'purchase' AND user_id IS NOT NULL),
flags AS (
  SELECT s.log_id, s.variant,
    EXISTS (SELECT 1 FROM clicks c WHERE c.user_id = s.user_id
            AND c.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 5 MINUTE) AS clicked,
    EXISTS (SELECT 1 FROM clicks c JOIN buys b ON b.user_id = c.user_id
              AND b.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 5 MINUTE
            WHERE c.user_id = s.user_id
              AND c.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 5 MINUTE) AS purchased
  FROM sent s)
SELECT variant, count(*) AS sent, count(*) FILTER (WHERE clicked) AS clicked,
  count(*) FILTER (WHERE purchased) AS purchased,
  (count(*) FILTER (WHERE clicked)) / count(*) AS click_rate,
  (count(*) FILTER (WHERE purchased)) / count(*) AS purchase_rate
FROM flags GROUP BY variant
"""

SESSIONIZE_SQL = f"""
WITH f AS (SELECT user_id, event_time, event_type FROM ({FACTS_SQL}) x WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                       OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM s GROUP BY user_id, sid
"""

APP_LOG_QUALITY_SQL = """
WITH r AS (SELECT *, CAST(ts_server AS DATE) AS arrival_date FROM app_log),
u AS (SELECT DISTINCT user_id FROM user_snapshots),
d AS (SELECT DISTINCT device_id FROM devices),
c AS (
  SELECT r.arrival_date, count(*) AS row_count, count(DISTINCT r.log_id) AS ids,
    count(*) FILTER (WHERE r.uid IS NULL) AS null_uid,
    count(*) FILTER (WHERE r.dev_id IS NULL) AS null_dev,
    count(*) FILTER (WHERE r.ts_client IS NULL) AS null_ts_client,
    count(*) FILTER (WHERE r.uid IS NOT NULL AND u.user_id IS NULL) AS orphan_users,
    count(*) FILTER (WHERE r.dev_id IS NOT NULL AND d.device_id IS NULL) AS orphan_devices,
    count(*) FILTER (WHERE r.ts_client > r.ts_server + INTERVAL 7 DAY
                        OR r.ts_client < r.ts_server - INTERVAL 7 DAY) AS clock_off,
    count(*) FILTER (WHERE regexp_matches(r.evt, '[A-Z]')) AS upper_evt
  FROM r LEFT JOIN u ON r.uid = u.user_id LEFT JOIN d ON r.dev_id = d.device_id
  GROUP BY r.arrival_date),
x AS (SELECT arrival_date, count(*) AS rows_distinct FROM (SELECT DISTINCT * FROM r) GROUP BY arrival_date)
SELECT c.arrival_date, row_count, row_count - ids AS redelivered, row_count - rows_distinct AS exact_repeats,
  null_uid, null_dev, null_ts_client, orphan_users, orphan_devices, clock_off, upper_evt
FROM c JOIN x USING (arrival_date)
"""

DIMENSION_ADDITIVITY_SQL = f"""
WITH f AS (SELECT event_date, user_id, device_id FROM ({FACTS_SQL}) x WHERE user_id IS NOT NULL),
t AS (SELECT device_id, max(device_type) AS device_type FROM devices GROUP BY device_id),
ft AS (SELECT f.event_date, f.user_id, coalesce(t.device_type, 'unknown') AS device_type
       FROM f LEFT JOIN t USING (device_id)),
per AS (SELECT event_date, sum(n) AS sum_over_types FROM
          (SELECT event_date, device_type, count(DISTINCT user_id) AS n FROM ft GROUP BY ALL) GROUP BY event_date),
tot AS (SELECT event_date, count(DISTINCT user_id) AS total_users FROM ft GROUP BY event_date)
SELECT event_date, total_users, CAST(sum_over_types AS BIGINT) AS sum_over_types,
  total_users = sum_over_types AS additive
FROM tot JOIN per USING (event_date)
"""

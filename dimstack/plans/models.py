"""Models trained on the modeled tables with Spark ML (distributed fitting, no driver-side data).

* :func:`notification_click_model`: the chance that a sent notification is
  clicked within five minutes, learned on January and February and scored on
  March, from features of the event, its device and the user's dimension
  version valid that day.
* :func:`scoring_class_forecast`: each active player's scoring class next
  season, learned from every earlier pair of consecutive snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstack.functions.columns import TIER_LABELS
from dimstack.operators import events as ev
from dimstack.operators import scd
from dimstack.plans import app_events, players, users
from dimstack.sources.tables import read_source
from dimstack.sources.warehouse import shared_root

SCORE_FROM = dt.date(2023, 3, 1)
CLICK_WINDOW_SECONDS = 5 * 60


def _categorical_pipeline(categorical: list[str], numeric: list[str], label: str, family: str = "binomial",
                          reg: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                        handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                        outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label, family=family, regParam=reg,
                            elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[idx, enc, vec, lr])


def click_examples(facts: DataFrame, devices: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per sent notification with its label and features known at send time."""
    sent = facts.where((F.col("event_type") == "notification_sent") & F.col("user_id").isNotNull())
    clicks = facts.where((F.col("event_type") == "notification_clicked") & F.col("user_id").isNotNull()) \
        .select("user_id", "event_time")
    clicked = (ev.within_after(sent.select("log_id", "user_id", "event_time"), clicks, "user_id", "event_time",
                               "event_time", CLICK_WINDOW_SECONDS).select("log_id").distinct()
               .withColumn("label", F.lit(1.0)))
    dev = app_events.unique_devices(devices).select("device_id", "device_type", "os_type", "browser_type")
    s = sent.select("log_id", "user_id", "device_id", "event_time", "event_date", "variant", "lang",
                    "app_version", "host")
    s = scd.join_as_of(s, versions, ["user_id"], F.col("event_date"), "start_date", "end_date", ["plan", "country"])
    return (s.join(dev, "device_id", "left").join(clicked, "log_id", "left")
            .fillna({"label": 0.0})
            .withColumn("hour", F.hour("event_time").cast("string"))
            .withColumn("dow", F.dayofweek("event_time").cast("string"))
            .withColumn("app_major", F.split("app_version", r"\.")[0]))


CLICK_CATEGORICAL = ["variant", "device_type", "os_type", "browser_type", "plan", "country", "lang",
                     "hour", "dow", "app_major", "host"]


def notification_click_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click probability of every sent notification from 2023-03-01 on, from a model of Jan-Feb."""
    shared_root(spark)
    facts = app_events.app_facts(spark, sf_dir)
    versions = users.user_versions(users.clean_users(spark, sf_dir))
    ex = click_examples(facts, read_source(spark, sf_dir, "devices"), versions)
    cat = [F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CLICK_CATEGORICAL]
    ex = ex.select("log_id", "event_date", "label", *cat)
    ex = ex.checkpoint()
    train = ex.where(F.col("event_date") < F.lit(SCORE_FROM))
    score = ex.where(F.col("event_date") >= F.lit(SCORE_FROM))
    model = _categorical_pipeline(CLICK_CATEGORICAL, [], "label").fit(train)
    scored = model.transform(score)
    return scored.select("log_id", vector_to_array("probability")[1].alias("click_probability"))


def forecast_examples(snaps: DataFrame) -> DataFrame:
    """Per player and season: history features, the class now and the class next season (if played)."""
    h = F.col("season_stats")
    last = F.try_element_at(h, F.lit(-1))
    prev = F.try_element_at(h, F.lit(-2))
    pts = F.filter(F.transform(h, lambda x: x["pts"]), lambda p: p.isNotNull())
    mean_pts = F.aggregate(pts, F.lit(0.0).cast("double"), lambda a, p: a + p.cast("double")) / F.greatest(F.size(pts), F.lit(1))
    feats = snaps.select(
        "player_name", "current_season", "scoring_class", "is_active",
        F.coalesce(last["pts"], F.lit(0.0)).cast("double").alias("last_pts"),
        F.coalesce(last["reb"], F.lit(0.0)).cast("double").alias("last_reb"),
        F.coalesce(last["ast"], F.lit(0.0)).cast("double").alias("last_ast"),
        F.coalesce(last["gp"], F.lit(0)).cast("double").alias("last_gp"),
        F.coalesce(last["pts"] - prev["pts"], F.lit(0.0)).cast("double").alias("pts_trend"),
        mean_pts.cast("double").alias("mean_pts"),
        F.size(h).cast("double").alias("seasons"))
    nxt = snaps.where(F.col("is_active")).select(
        "player_name", (F.col("current_season") - 1).alias("current_season"),
        F.col("scoring_class").alias("next_class"))
    return feats.join(nxt, ["player_name", "current_season"], "left")


FORECAST_NUMERIC = ["last_pts", "last_reb", "last_ast", "last_gp", "pts_trend", "mean_pts", "seasons"]


def scoring_class_forecast(spark: SparkSession, sf_dir: str, season: int = players.LAST_SEASON) -> DataFrame:
    """Predicted scoring class next season for every player active in ``season``."""
    shared_root(spark)
    snaps = players.player_snapshots(players._rows(spark, sf_dir, season), players.FIRST_SEASON, season)
    ex = forecast_examples(snaps).withColumn("scoring_class_now", F.col("scoring_class")).checkpoint()
    label_ix = F.array_position(F.array(*[F.lit(t) for t in TIER_LABELS]), F.col("next_class")) - 1
    train = (ex.where(F.col("is_active") & F.col("next_class").isNotNull() & (F.col("current_season") < season))
             .withColumn("label", label_ix.cast("double")))
    model = _categorical_pipeline(["scoring_class_now"], FORECAST_NUMERIC, "label", family="multinomial").fit(train)
    target = ex.where(F.col("is_active") & (F.col("current_season") == season))
    pred = model.transform(target)
    labels = F.array(*[F.lit(t) for t in TIER_LABELS])
    probs = vector_to_array("probability")
    return pred.select("player_name", F.col("current_season").alias("season"),
                       F.col("scoring_class").alias("current_class"),
                       F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_class"),
                       F.array_max(probs).alias("predicted_probability"))

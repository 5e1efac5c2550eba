"""Streaming ingestion: a stopped and restarted stream ends with the batch job's tables."""

import os

from pyspark.sql import functions as F

from dimstack.plans import app_events as E
from dimstack.sources.tables import read_source
from dimstack.streaming import app_log as S


def _split_log(spark, src_dir, folder, parts):
    """Copy the raw log into ``parts`` files in arrival order (by ts_server)."""
    raw = read_source(spark, src_dir, "app_log")
    ranked = raw.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ts_server", "log_id")))
    import glob
    os.makedirs(folder)
    for p in range(1, parts + 1):
        tmp = f"{folder}/_part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        os.rename(part, f"{folder}/app_log-{p:03d}.parquet")


def test_restart_gives_the_batch_tables(spark, scratch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    staged = f"{scratch}/all"
    _split_log(spark, src, staged, 4)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    for f in files[:2]:
        os.rename(f"{staged}/{f}", f"{inbox}/{f}")
    S.ingest(spark, inbox, out, ck, max_files_per_trigger=1)
    first = S.read_facts(spark, out).count()
    for f in files[2:]:
        os.rename(f"{staged}/{f}", f"{inbox}/{f}")
    S.ingest(spark, inbox, out, ck, max_files_per_trigger=1)
    # Replaying a committed batch rewrites the same partitions with the same rows.
    streamed = S.read_facts(spark, out)
    batch = E.app_facts(spark, src)
    assert 0 < first < streamed.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    S.window_counts(spark, out, f"{scratch}/win", f"{scratch}/ck_win")
    win = spark.read.parquet(f"{scratch}/win").drop("event_date")
    expect = (batch.groupBy(F.window("event_time", "5 minutes"), "event_type")
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event_type", "events", "users"))
    assert win.exceptAll(expect).count() == 0 and expect.exceptAll(win).count() == 0


def test_replayed_batch_is_idempotent(spark, scratch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_source(spark, src, "app_log")
    S.ingest_batch(raw, 0, scratch)
    S.ingest_batch(raw, 0, scratch)
    S.ingest_batch(raw, 1, scratch)  # every log_id was seen in batch 0: nothing new
    got = S.read_facts(spark, scratch)
    batch = E.app_facts(spark, src)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_a_replayed_batch_leaves_window_counts_right_and_the_log_may_be_a_folder(spark, scratch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_source(spark, src, "app_log")
    raw.repartition(3).write.parquet(f"{scratch}/raw/app_log.parquet")
    S.ingest_table(spark, f"{scratch}/raw", scratch)
    for _ in range(2):
        S.window_counts(spark, scratch, f"{scratch}/win", f"{scratch}/ck_win")
        assert spark.read.parquet(f"{scratch}/win").agg(F.sum("events")).first()[0] == E.app_facts(spark, src).count()
        S.ingest_batch(raw, 0, scratch)

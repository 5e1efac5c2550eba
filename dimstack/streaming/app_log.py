"""Structured Streaming over the app log: ingestion, windowed counts and sessions.

:func:`ingest` reads raw log files as a stream in arrival order and appends
clean facts with the batch job's rules. Exactly-once across restarts comes
from two things:

* progress (which files were read, which micro-batch ran) lives in the
  query's checkpoint folder, so a restart resumes after the last committed
  batch;
* every micro-batch writes its facts, quarantine and seen log_ids into
  partitions tagged with its batch id, overwritten dynamically. A batch that
  is replayed after a crash rewrites exactly its own partitions.

A log_id that was delivered in an earlier batch is dropped however late a
re-delivery arrives: each batch anti-joins its log_ids against the seen
log_ids of all earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimstack.plans.app_events import FACT_SCHEMA, first_delivery, quarantine_reason, to_facts
from dimstack.operators.versions import table_of
from dimstack.sources.tables import SCHEMAS, source_path
from dimstack.sources.warehouse import write_partitioned, is_folder, new_run_dir, path_exists, read_table, source_stamp

EPOCH_COL = "ingest_batch"
FACT_TABLE_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField(EPOCH_COL, T.LongType())])


def _write_dynamic(df: DataFrame, path: str, partition_by: list[str]) -> None:
    write_partitioned(df, path, partition_by, dynamic=True)


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Clean one micro-batch and write it; safe to run again for the same ``batch_id``."""
    spark = batch.sparkSession
    kept = first_delivery(batch)
    seen_path = f"{out}/_seen_log_ids"
    if path_exists(spark, seen_path):
        seen = (spark.read.schema("log_id bigint, ingest_batch bigint").parquet(seen_path)
                .where(F.col(EPOCH_COL) < batch_id).select("log_id"))
        kept = kept.join(seen, "log_id", "left_anti")
    kept = kept.withColumn("reason", quarantine_reason()).persist()
    try:
        tag = F.lit(batch_id).cast("long").alias(EPOCH_COL)
        facts = to_facts(kept.where(F.col("reason").isNull())).select("*", tag)
        _write_dynamic(facts, f"{out}/fct_app_events", ["event_date", EPOCH_COL])
        _write_dynamic(kept.where(F.col("reason").isNotNull()).select("*", tag),
                       f"{out}/fct_app_events_quarantine", [EPOCH_COL])
        _write_dynamic(kept.select("log_id", tag), seen_path, [EPOCH_COL])
    finally:
        kept.unpersist()


def raw_log_stream(spark: SparkSession, folder: str, glob: str = "app_log*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw log files of ``folder`` as a stream, oldest file first."""
    reader = (spark.readStream.schema(SCHEMAS["app_log"]).option("pathGlobFilter", glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest(spark: SparkSession, folder: str, out: str, checkpoint: str, glob: str = "app_log*.parquet",
           max_files_per_trigger: int | None = None) -> None:
    """Consume every raw file now available (then stop), appending facts under ``out``."""
    q = (raw_log_stream(spark, folder, glob, max_files_per_trigger).writeStream
         .foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_table(spark: SparkSession, sf_dir: str, run: str) -> None:
    """Ingest the table ``app_log``, which is one file or a folder of part files."""
    table = f"{sf_dir}/app_log.parquet"
    folder, glob = (table, "*.parquet") if is_folder(spark, table) else (sf_dir, "app_log.parquet")
    ingest(spark, folder, run, f"{run}/_checkpoint_ingest", glob=glob)


def read_facts(spark: SparkSession, out: str) -> DataFrame:
    """The ingested fact table (without the batch tag)."""
    return read_table(spark, f"{out}/fct_app_events", FACT_TABLE_SCHEMA).select(*[f.name for f in FACT_SCHEMA.fields])


def fact_stream(spark: SparkSession, out: str) -> DataFrame:
    """The ingested facts as a stream (new files as they are committed; files that a replayed batch replaced are passed over)."""
    return (spark.readStream.schema(FACT_TABLE_SCHEMA).option("basePath", f"{out}/fct_app_events")
            .option("ignoreMissingFiles", "true")
            .parquet(f"{out}/fct_app_events"))


def window_counts(spark: SparkSession, out: str, result: str, checkpoint: str, minutes: int = 5) -> None:
    """Events and distinct users per ``minutes`` window and event type, kept up to date by day.

    New facts only tell which days changed. Those days are counted anew from the
    fact table, so late events and facts written twice by a replayed batch leave
    the right counts, and no state grows with the stream. ``minutes`` divides a day.
    """
    def publish(df: DataFrame, _bid: int) -> None:
        days = df.select("event_date").distinct()
        counts = (read_facts(spark, out).join(days, "event_date", "left_semi")
                  .groupBy("event_date", F.window("event_time", f"{minutes} minutes"), "event_type")
                  .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))
        _write_dynamic(counts.select("event_date", F.col("window.start").alias("window_start"),
                                     F.col("window.end").alias("window_end"), "event_type", "events", "users"),
                       result, ["event_date"])

    q = (fact_stream(spark, out).writeStream.foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def sessions(spark: SparkSession, out: str, result: str, checkpoint: str, gap_minutes: int = 30,
             lateness: str = "6 hours") -> None:
    """Sessions per user closed by ``gap_minutes`` of inactivity, emitted once the
    watermark (latest event time minus ``lateness``) passes them; later events
    for a closed session are dropped."""
    # Watermarks need a time-zone-aware timestamp; the cast keeps the wall-clock value.
    s = (fact_stream(spark, out).where(F.col("user_id").isNotNull())
         .withColumn("_ts", F.col("event_time").cast("timestamp"))
         .withWatermark("_ts", lateness)
         .groupBy("user_id", F.session_window("_ts", f"{gap_minutes} minutes"))
         .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
              F.count(F.lit(1)).alias("events"),
              F.count_if(F.col("event_type") == "page_view").alias("page_views"),
              F.count_if(F.col("event_type") == "purchase").alias("purchases"))
         .drop("session_window"))
    q = (s.writeStream.outputMode("append").format("parquet").option("path", result)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ==================================================================== queries

def app_log_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw log into the event fact table; the table after the stream is consumed.

    Called again after a stop, the stream goes on from its checkpoint.
    """
    table = table_of(spark, sf_dir, "app_log_stream", FACT_SCHEMA)
    run = table.open_load(source_stamp(spark, source_path(sf_dir, "app_log")))
    ingest_table(spark, sf_dir, run)
    return table.publish(run, within="fct_app_events")


def event_counts_stream_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streaming five-minute event counts per type over the ingested facts."""
    run = new_run_dir(spark, "event_windows")
    ingest_table(spark, sf_dir, run)
    window_counts(spark, run, f"{run}/event_counts_5min", f"{run}/_checkpoint_windows")
    return spark.read.parquet(f"{run}/event_counts_5min").drop("event_date")


def streaming_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessions emitted by a streaming session window with a six-hour lateness limit."""
    run = new_run_dir(spark, "stream_sessions")
    ingest_table(spark, sf_dir, run)
    sessions(spark, run, f"{run}/sessions", f"{run}/_checkpoint_sessions")
    return spark.read.parquet(f"{run}/sessions")

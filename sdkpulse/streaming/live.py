"""Live counters over raw log files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.operators.ingest import log_count, parse_log_lines, valid_events
from sdkpulse.operators.usage import user_sessions
from sdkpulse.sources.reports import write_report
from sdkpulse.streaming.ingest_stream import on_days
from sdkpulse.streaming.sources import raw_log_stream


def start_live_log_count(
    spark: SparkSession, landing: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Valid lines per (log date, app), kept in Spark's state store.

    The state is one count per log date and app, small at any volume, so each
    batch writes the complete table, replacing the dates it holds in ``out``;
    the checkpointed state means a restart never counts a line twice.
    """
    counts = log_count(parse_log_lines(raw_log_stream(spark, landing, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_report(batch.select("log_date", "appkey", "logs"), out, partition="log_date")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_live_log_count(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("log_date", "appkey", "logs")


def start_live_user_sessions(
    spark: SparkSession, landing: str, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Daily users and sessions per app, recomputed for the log dates each batch touches.

    Distinct counts cannot be summed across batches, so each batch stages its
    distinct (log date, app, token, session) pairs, keyed by batch id, and
    recounts the touched dates from every pair staged for them.  Dropping
    repeated session ends cannot change a distinct count, so pairs come
    straight from the valid lines.  Late files update their own log date.
    """
    lines = raw_log_stream(spark, landing, max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        pairs = (
            valid_events(parse_log_lines(batch))
            .select("log_date", "appkey", "token", "session")
            .distinct()
            .withColumn("batch_id", F.lit(batch_id))
            .persist()
        )
        try:
            # Each task holds pairs of all dates, and would write a small file for each of them.
            (pairs.hint("rebalance", "log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("log_date", "batch_id").parquet(f"{store}/_pairs"))
            touched = [r[0] for r in pairs.select("log_date").distinct().collect()]
        finally:
            pairs.unpersist()
        if touched:
            staged = spark.read.parquet(f"{store}/_pairs").filter(on_days(touched))
            write_report(user_sessions(staged, "day"), f"{store}/report")

    return (
        lines.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_live_user_sessions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/report").select("period_start", "appkey", "users", "sessions")

"""Continuous ingest of raw log files into the clean event log.

Each micro-batch grades its lines, appends rejected ones to the quarantine and
valid rows to the clean log.  Only session ends depend on other batches: those
of the log dates that the batch touched are chosen again, from every session
end staged for these dates.  So the latest one per (log date, app, token,
session) is kept across all files of a date, whichever batch they arrived in,
no row is dropped for lateness, and other rows are written once.

Restarts are exact: the file source's checkpoint records which files each
batch read, and every write of a batch is keyed by its batch id and replaces
the same partitions if the batch runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sdkpulse import schema as S
from sdkpulse.operators.cleaning import keep_latest_session_end, normalize_dimensions
from sdkpulse.operators.ingest import parse_log_lines, quarantine_lines, valid_events
from sdkpulse.streaming.sources import raw_log_stream

STAGED_ENDS = "_session_ends"
CLEAN = "clean"
QUARANTINE = "quarantine"
STAGED_SCHEMA = T.StructType([*S.EVENTS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])


#: Stands for the batch of session ends in the clean log, which come from all batches.
ALL_BATCHES = -1


def _write_batches(df: DataFrame, path: str) -> None:
    """Write rows by log date and batch, replacing what these batches wrote before."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "batch_id")
        .parquet(path)
    )


def on_days(days: list) -> Column:
    """Rows of the given log dates; files without a valid date in their name share the date NULL."""
    dated = F.col("log_date").isin([d for d in days if d is not None])
    return F.coalesce(dated, F.lit(None in days))


def ingest_batch(spark: SparkSession, lines: DataFrame, batch_id: int, store: str) -> list:
    """Process one batch of raw lines; returns the log dates it touched."""
    parsed = parse_log_lines(lines).persist()
    batch = F.lit(batch_id).alias("batch_id")
    try:
        _write_batches(quarantine_lines(parsed).select("*", batch), f"{store}/{QUARANTINE}")
        valid = normalize_dimensions(valid_events(parsed))
        is_end = F.col("cmd") == S.ENDSESS
        _write_batches(valid.filter(is_end).select("*", batch), f"{store}/{STAGED_ENDS}")
        touched = [r[0] for r in valid.select("log_date").distinct().collect()]
        if touched:
            ends = spark.read.schema(STAGED_SCHEMA).parquet(f"{store}/{STAGED_ENDS}").filter(on_days(touched))
            latest = keep_latest_session_end(ends.select(*S.EVENT_COLUMNS)).withColumn("batch_id", F.lit(ALL_BATCHES))
            rows = valid.filter(~is_end).select("*", batch).unionByName(latest)
            _write_batches(rows.hint("rebalance", "log_date", "batch_id"), f"{store}/{CLEAN}")
    finally:
        parsed.unpersist()
    return touched


def start_log_ingest(
    spark: SparkSession, landing: str, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start the ingest stream; the clean log is ``<store>/clean``, partitioned by log date."""
    writer = (
        raw_log_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(spark, df, batch_id, store))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 hours")
    return writer.start()


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(S.EVENTS_SCHEMA).parquet(f"{store}/{CLEAN}").select(*S.EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{QUARANTINE}").select(
        "path", "line_no", "log_date", "value", "level", "error"
    )

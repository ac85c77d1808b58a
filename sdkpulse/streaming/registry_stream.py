"""Keep the app-user registry current from log files as they arrive.

The stream starts from a base registry (the last one the daily batch
published).  Each batch first runs the ingest step, so the clean log of every
touched date is rebuilt across all its files, then publishes a complete new
registry version: the base merged with the clean rows of every streamed
date.  Re-merging the streamed dates (not just the batch) keeps the result
exact when a later file supersedes a session end that an earlier batch had
seen; the stream covers the day or two since the base, so this stays small.
Versions are published only when complete, so readers never see a partial
one, and a restart resumes from the checkpoint and republishes the same
version for a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sdkpulse.operators.registry import merge_registry
from sdkpulse.sources import storage
from sdkpulse.sources.registry_store import PUBLISHED
from sdkpulse.streaming.ingest_stream import ingest_batch, read_ingested
from sdkpulse.streaming.sources import raw_log_stream

BASE = "base"
VERSIONS = "registry"


def start_registry_merge(
    spark: SparkSession, base_registry: DataFrame, landing: str, store: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; versions are published under ``<store>/registry``."""
    base_path = f"{store}/{BASE}"
    if not storage.exists(spark, f"{base_path}/{PUBLISHED}"):
        base_registry.write.mode("overwrite").parquet(base_path)
        storage.write_marker(spark, f"{base_path}/{PUBLISHED}")
    ingest_store = f"{store}/ingest"

    def update(batch: DataFrame, batch_id: int) -> None:
        touched = ingest_batch(spark, batch, batch_id, ingest_store)
        if not touched and _latest(spark, store) is not None:
            return
        base = spark.read.parquet(base_path)
        events = read_ingested(spark, ingest_store) if storage.exists(spark, f"{ingest_store}/clean") else None
        merged = merge_registry(base, events) if events is not None else base
        path = f"{store}/{VERSIONS}/batch={batch_id:010d}"
        merged.write.mode("overwrite").parquet(path)
        storage.write_marker(spark, f"{path}/{PUBLISHED}")

    return (
        raw_log_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _latest(spark: SparkSession, store: str) -> str | None:
    root = f"{store}/{VERSIONS}"
    done = [n for n in storage.list_dirs(spark, root)
            if n.startswith("batch=") and storage.exists(spark, f"{root}/{n}/{PUBLISHED}")]
    return f"{root}/{done[-1]}" if done else None


def read_current_registry(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest complete registry version, or None before the first batch."""
    path = _latest(spark, store)
    return spark.read.parquet(path) if path else None

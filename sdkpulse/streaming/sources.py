"""Raw SDK log files read as a stream, as collectors drop them into a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.sources.raw_logs import RAW_LOG_NAME_GLOB


def raw_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``path, line_no, value`` of every collector file landing under ``landing``.

    Lines split on ``\\n`` only, so a trailing carriage return stays in the
    line.  Line numbers are not known to a file stream and are NULL; the
    file path identifies each line's source.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", RAW_LOG_NAME_GLOB)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select(
        F.col("_metadata.file_path").alias("path"),
        F.lit(None).cast("long").alias("line_no"),
        "value",
    )


def run_stream(query) -> None:
    """Wait for a query started with ``availableNow`` and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

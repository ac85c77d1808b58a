"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sdkpulse.sources.storage import job_folder


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that its lineage ends there.

    The folder lies under ``spark.checkpoint.dir``: a lost executor costs
    nothing that has been kept.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(documents: DataFrame, name: str = "_row") -> DataFrame:
    """The documents with a column that tells their rows apart.

    That is ``doc_id`` where no id is missing or repeated.  Otherwise the rows are
    numbered and kept with their numbers.
    """
    own = F.col("doc_id").cast("long")
    if documents.groupBy(own.alias("id")).agg(F.count(F.lit(1)).alias("rows")).where("id is null or rows > 1").isEmpty():
        return documents.withColumn(name, own)
    return keep(documents.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")

"""Streaming readers over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percurso.plans.layers import raw_schema

BATCH_BYTES = 1 << 30
DELIVERY_SCHEMA = "ordem bigint, arquivo string, linha bigint, texto binary"


def raw_stream(spark: SparkSession, landing: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Rows of a raw table arriving as Parquet files in ``landing``, oldest file first.

    A batch takes waiting files up to ``batch_bytes``, at least one. So the batches that a backlog needs, each with
    its fixed cost, grow with its size and not with its number of files.
    """
    return (spark.readStream.schema(raw_schema(table)).option("maxBytesPerTrigger", batch_bytes)
            .parquet(landing))


def landed_folders(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """The folder (``folder``, as an encoded URI) of each line of the Parquet files arriving in ``landing``."""
    return (spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing).select(F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1).alias("folder")))


def run(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` process what has landed, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

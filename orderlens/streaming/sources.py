"""Streaming reads of order tables that arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.tables import SCHEMAS


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the rows of ``table`` as its files land in ``folder``.

    Files are taken oldest first, ``files_per_batch`` per micro-batch, with the table's
    declared schema (a streaming source never infers one).
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))

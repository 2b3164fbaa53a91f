"""Streaming readers over folders (or glob patterns) of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinilake.schemas import RAW_TABLES


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files under ``path`` with a declared schema.

    The file source records which files each micro-batch consumed in the
    query's checkpoint, so a restarted query neither skips nor re-reads one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def export_pattern(source_dir: str, name: str) -> str:
    """A glob matching exactly the export file ``{source_dir}/{name}.parquet``.

    The file source wants a folder or a pattern; a one-letter character
    class turns the single file into a pattern without matching anything else.
    """
    return f"{source_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_export_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_stream(spark, export_pattern(source_dir, name), RAW_TABLES[name])

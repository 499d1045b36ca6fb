"""Streaming reads of snapshot files and collector line files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_triage.schema import SESSION_COLUMNS, SESSION_SCHEMA
from fleet_triage.sources.lines import LINE_SCHEMA


def snapshot_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Session rows from Parquet files arriving in ``landing_dir``, with the fixed schema."""
    reader = spark.readStream.schema(SESSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(landing_dir)
    return df.select(*SESSION_COLUMNS)


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw collector lines from Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)

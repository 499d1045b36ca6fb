"""A columnar snapshot archive partitioned by server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_triage.schema import ROW_KEY
from fleet_triage.sources.processlist import read_processlist

DEFAULT_RECORDS_PER_FILE = 2_000_000


def write_archive(
    df: DataFrame, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE
) -> None:
    """Write distinct session rows to ``path`` as Parquet partitioned by ``server_id``.

    Copies are removed first with a map-side-combined aggregate, so a row
    stored many times never gathers in one task. The distinct rows are then
    range-partitioned on (server_id, captured_at, id), a key unique per row: a
    server with a large share of rows is split over several tasks instead of
    one, each task writes few server folders, and files are sorted by capture
    time so row-group statistics prune time ranges on read.
    ``records_per_file`` bounds file size.
    """
    order = ROW_KEY
    laid_out = df.distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    (laid_out.write.mode("errorifexists").option("maxRecordsPerFile", records_per_file)
     .partitionBy("server_id").parquet(path))


def read_archive(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    """Rows of an archive written by ``write_archive``, in the fixed column order."""
    return read_processlist(spark, path, "parquet", check=check)

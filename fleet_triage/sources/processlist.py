"""Reading process-list snapshots with the fixed session schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleet_triage.schema import INTEGRAL_TYPES, NEVER_NULL, SESSION_COLUMNS, SESSION_SCHEMA

FORMATS = ("parquet", "json")
"""Parquet snapshots, or JSON Lines (one session object per line). CSV is not
supported: its default options split multi-line statements and turn empty
states into NULL."""


def check_stored_schema(stored: T.StructType) -> None:
    """Reject stored snapshots that lack a never-null column or have a non-integer id.

    Reading with an explicit schema would silently fill a missing column with
    NULLs, and a floating-point or text id would turn into a wrong or unsafe
    termination command.
    """
    names = {f.name: f.dataType for f in stored.fields}
    missing = [c for c in NEVER_NULL if c not in names]
    if missing:
        raise ValueError(f"snapshot table lacks required columns: {', '.join(missing)}")
    id_type = names["id"]
    if not isinstance(id_type, INTEGRAL_TYPES):
        raise TypeError(f"snapshot column id must be a signed integer column, not {id_type.simpleString()}")


def never_null_guard(df: DataFrame) -> DataFrame:
    """``df`` with a row check that fails the job if a never-null column holds NULL.

    The check is an always-true filter, so it adds no pass over the data and
    later filters on plain columns still reach the Parquet scan as pushed
    filters.
    """
    any_null = reduce(lambda a, b: a | b, [df[c].isNull() for c in NEVER_NULL])
    which = F.concat_ws(", ", *[F.when(df[c].isNull(), F.lit(c)) for c in NEVER_NULL])
    message = F.concat(F.lit("NULL in never-null snapshot column(s): "), which)
    return df.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def read_processlist(
    spark: SparkSession, path: str, format: str = "parquet", check: bool = True
) -> DataFrame:
    """Session rows stored at ``path``, in the fixed column order, every copy kept.

    Parquet is checked from its footer before the read (required columns
    present, integer id); JSON Lines is read in fail-fast mode, which rejects a
    mistyped value. With ``check`` the returned frame fails on a NULL in a
    never-null column. Partition columns (such as ``server_id`` in an archive)
    are moved back to their schema position.
    """
    if format not in FORMATS:
        raise ValueError(f"unsupported snapshot format {format!r}; use one of {FORMATS}")
    reader = spark.read.schema(SESSION_SCHEMA)
    if format == "parquet":
        check_stored_schema(spark.read.parquet(path).schema)
        df = reader.parquet(path)
    else:
        df = reader.option("mode", "FAILFAST").json(path)
    df = df.select(*[df[c] for c in SESSION_COLUMNS])
    return never_null_guard(df) if check else df

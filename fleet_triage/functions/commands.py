"""The termination command written for a session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kill_command(id_col: Column) -> Column:
    """``KILL <id>;`` for a connection id, in plain decimal, as column ``kill_cmd``.

    The id is cast from a 64-bit integer, so it never carries grouping, an
    exponent or a fractional part. ``concat`` keeps a NULL id as a NULL command
    rather than printing ``null``.
    """
    return F.concat(F.lit("KILL "), id_col.cast("string"), F.lit(";")).alias("kill_cmd")

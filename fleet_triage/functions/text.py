"""Account and command matching.

The server compares these names under a case-insensitive collation that also
ignores trailing spaces. Default matching here removes trailing U+0020 spaces
and lower-cases both sides; leading spaces, other white space and accents stay
significant. Exact matching compares code point by code point, which Spark can
push down to the Parquet scan; default matching cannot be pushed down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized(col: Column) -> Column:
    """The form that default matching compares: trailing spaces removed, lower case."""
    return F.lower(F.rtrim(col))


def matches(col: Column, value: str, exact: bool = False) -> Column:
    """True where ``col`` equals ``value`` under default or exact matching."""
    if exact:
        return col == F.lit(value)
    return normalized(col) == normalized(F.lit(value))

"""Time conversions for the UTC-by-convention timestamps of the tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(ntz: Column) -> Column:
    """The instant a time-zone-free UTC timestamp names, as a zoned timestamp.

    Built from the wall-clock fields with the zone fixed to UTC, so the result
    does not depend on the session time zone (a plain cast would read the
    value in that zone, and shift it across daylight-saving changes).
    """
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.extract(F.lit("SECOND"), ntz), F.lit("UTC"),
    )

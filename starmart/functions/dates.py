"""Calendar keys for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def date_key(date_col: Column | str) -> Column:
    """Epoch seconds of the date's UTC midnight as a 64-bit integer.

    ``unix_date`` counts days and does not depend on the session time zone;
    widening to ``long`` before multiplying keeps dates after January 2038 exact.
    """
    return F.unix_date(F.col(date_col) if isinstance(date_col, str) else date_col).cast("long") * F.lit(
        SECONDS_PER_DAY
    ).cast("long")


def date_parts(date_col: Column | str) -> list[Column]:
    """Day of month, month number and year of a date, as ``int`` columns."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.dayofmonth(d).cast("int").alias("day_num"),
        F.month(d).cast("int").alias("month_num"),
        F.year(d).cast("int").alias("year_num"),
    ]

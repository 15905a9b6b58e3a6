"""Calendar day expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_date
from pyspark.sql.types import TimestampType

MICROS_PER_DAY = 86_400_000_000


def utc_day_number(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column as days since the Unix epoch."""
    micros = f"unix_micros({timestamp_column})"
    return expr(
        f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY})"
    )


def day_number(frame: DataFrame, column: str) -> Column:
    """Like `utc_day_number`, but also supports dates and timestamps without a time zone."""
    if isinstance(frame.schema[column].dataType, TimestampType):
        return utc_day_number(column)
    return unix_date(col(column).cast("date"))

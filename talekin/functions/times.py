"""UTC date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_DAY = 86_400_000_000


def to_utc_date(timestamp: Column | str) -> Column:
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def to_utc_timestamp_ntz(timestamp: datetime) -> Column:
    return F.lit(timestamp.astimezone(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps, in fractional days of 86,400 seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROSECONDS_PER_DAY

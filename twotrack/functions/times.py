"""Built-in column expressions for times. Days and hours are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def seconds_to_millis(seconds: Column) -> Column:
    """Round seconds to integer milliseconds so that times can be compared and summed exactly."""
    return F.floor(seconds * 1000 + 0.5)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    midnight_micros = F.unix_micros(period_start(timestamp, MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))

"""Wall-clock timestamps. No function here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, make_dt_interval, regexp_extract

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS_PATTERN = r":[0-5][0-9](?:\.[0-9]+)?"
# Group 1 captures the local date and time. A UTC offset may follow a time of day, but not a date alone.
_ISO_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:\z|[T ]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"

_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROS_PER_SECOND = 1_000_000


def parse_wall_clock(text: Column) -> Column:
    """Parse an ISO date or timestamp, dropping any UTC offset without applying it; null for any other text."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01 00:00."""
    return ((timestamp - expr(_EPOCH)).cast("decimal(18,6)") * _MICROS_PER_SECOND).cast(
        "bigint"
    )


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp. Inverse of :func:`to_micros`."""
    seconds = (micros.cast("decimal(20,0)") / _MICROS_PER_SECOND).cast("decimal(18,6)")
    return expr(_EPOCH) + seconds.cast("interval second")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift times in a daylight saving gap."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )

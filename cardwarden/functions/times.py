"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
)

HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Floor-divide ``seconds`` by ``period_seconds``. The result is exact for every bigint."""
    return call_function("div", seconds, lit(period_seconds)) - (
        seconds % period_seconds < 0
    ).cast("int")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_index(unix_seconds(timestamp), HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(unix_seconds(timestamp), DAY).cast("int"))


def format_run_time(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (epoch + unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")).cast("string")

"""Column functions for dates and timestamps without a time zone (``timestamp_ntz``).

Purchases carry local times without a time zone. These functions never convert to a zone-aware
timestamp, so results are unaffected by the session time zone and by daylight-saving gaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_DATE = "yyyy-MM-dd"
_DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
# Matches yyyy-M-d, yyyy/M/d or d-M-yyyy, optionally followed by HH:mm:ss.
_LENIENT_DATE_PATTERN = (
    r"^ *+(?:(\d{4})([-/])(\d\d?)\2(\d\d?)|(\d\d?)-(\d\d?)-(\d{4}))"
    r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(text: ColumnOrName, fmt: str = ISO_DATE) -> Column:
    """Parse a date, returning null if it is invalid or does not match ``fmt`` exactly."""
    text = as_column(text)
    if fmt != ISO_DATE:
        return F.try_to_date(text, fmt)
    # A guarded cast is faster than the formatter and ignores the session's parser policy.
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_lenient_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-M-d, yyyy/M/d or d-M-yyyy date, returning null for invalid input.

    Surrounding spaces and a trailing time are ignored. Out-of-range days never roll over.
    """
    text = as_column(text)
    normalized = F.regexp_replace(text, _LENIENT_DATE_PATTERN, "$1$7-$3$6-$4$5")
    return F.when(text.rlike(_LENIENT_DATE_PATTERN), normalized.try_cast("date"))


def parse_event_time(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``text`` in the exact format ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``.

    Invalid input returns null, or fails the query if ``strict``. Null always stays null.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("Unparsable timestamp: '%s'", text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("long")


def to_epoch_millis(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch milliseconds. See :func:`to_epoch_seconds`."""
    return ((as_column(timestamp) - F.expr(_EPOCH)) * 1000).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``. Inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + as_column(seconds).cast("interval second")


def floor_to(seconds: ColumnOrName, width: int) -> Column:
    """Round ``seconds`` down to a multiple of ``width``."""
    return F.floor(as_column(seconds) / width) * width


def bucket_start(timestamp: ColumnOrName, width: int) -> Column:
    """Return the start of the epoch-aligned ``width``-second bucket containing ``timestamp``."""
    return from_epoch_seconds(floor_to(to_epoch_seconds(timestamp), width))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date, "month").alias("month")

"""Expressions for lab timestamps, which have no time zone.

Spark's formatting and truncation functions convert through the session time zone and would shift
timestamps that fall in a daylight saving gap. These expressions do not depend on that time zone.
"""

from kneepoint.functions.sql import literal
from kneepoint.functions.text import full_match

# A stamp is a timestamp string in yyyyMMdd-HHmmss format.
_STAMP = "(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})-([0-9]{2})([0-9]{2})([0-9]{2})"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_stamp(stamp: str) -> str:
    """Parse a ``yyyyMMdd-HHmmss`` string as ``timestamp_ntz``, or return null if it is invalid."""
    iso = f"regexp_replace({stamp}, {literal(_STAMP)}, '$1-$2-$3 $4:$5:$6')"
    return f"try_cast(if({full_match(stamp, _STAMP)}, {iso}, NULL) AS timestamp_ntz)"


def format_stamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyyMMdd-HHmmss``, dropping fractional seconds."""
    return f"translate(substring_index(string({timestamp}), '.', 1), ' -:', '-')"


def truncate_to_month(timestamp: str) -> str:
    """Return the first day of a timestamp's month."""
    return f"trunc(date({timestamp}), 'month')"


def interval_to_seconds(interval: str) -> str:
    """Convert an interval to whole seconds, rounding down."""
    return f"bigint(floor(cast({interval} AS decimal(18, 6))))"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return f"floor({interval_to_seconds(f'{timestamp} - {_EPOCH}')} / {seconds})"


def slot_start(timestamp: str, seconds: int) -> str:
    """Return the start time of a timestamp's :func:`time_bucket`."""
    return f"{_EPOCH} + make_dt_interval(0, 0, 0, {time_bucket(timestamp, seconds)} * {seconds})"


def to_utc_timestamp_ntz(instant: str) -> str:
    """Convert an instant to a ``timestamp_ntz`` in UTC, truncated to whole seconds."""
    return f"{_EPOCH} + make_dt_interval(0, 0, 0, unix_seconds({instant}))"

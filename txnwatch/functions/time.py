"""Instants: parsing event-time text, bucket arithmetic and UTC rendering.

Bucket arithmetic works on microseconds since the epoch, so it does not
depend on the session time zone; rendering functions expect a UTC session
(see ``txnwatch.session.pin_utc``).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event_time text: a date, optionally followed by 'T' or a space,
# hh:mm:ss, 0 to 6 fractional digits and a zone ('Z' or +hh:mm / -hh:mm).
# A missing zone means UTC; a bare date means midnight UTC.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 text, or null for any other text.

    The regex gates the forms; the cast then rejects impossible calendar values
    (month 13, 30 February, hour 24) by returning null instead of failing.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_REGEX), t.try_cast("timestamp"))


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    width = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def partition_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts`` as yyyy-MM-dd text."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86400 * MICROS_PER_SECOND)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def partition_hour(ts: Column | str) -> Column:
    """UTC hour of ``ts``, 0 to 23."""
    in_day = F.pmod(F.unix_micros(_col(ts)), F.lit(86400 * MICROS_PER_SECOND))
    return F.floor(in_day / F.lit(3600 * MICROS_PER_SECOND)).cast("int")


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 UTC text ending in 'Z'; microseconds only when non-zero."""
    t = _col(ts)
    has_fraction = F.pmod(F.unix_micros(t), F.lit(MICROS_PER_SECOND)) != 0
    return F.when(has_fraction, F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")).otherwise(
        F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    )


def file_stamp(ts: Column | str) -> Column:
    """Compact UTC stamp used in report file names, e.g. 20260215T000000Z."""
    return F.date_format(_col(ts), "yyyyMMdd'T'HHmmss'Z'")


# Driver-side helpers for run parameters (as_of, periods).


def utc(value: str | datetime) -> datetime:
    """Parse an ISO-8601 parameter into an aware UTC datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def floor_utc(value: str | datetime, seconds: int) -> datetime:
    """Floor an instant to an epoch-aligned bucket of ``seconds``."""
    dt = utc(value)
    epoch = int(dt.timestamp())
    return datetime.fromtimestamp(epoch - epoch % seconds, tz=timezone.utc)


def last_completed_bucket(as_of: str | datetime, seconds: int) -> tuple[datetime, datetime]:
    """The last bucket that ended at or before ``as_of`` ([00:00, 06:00) at 06:00)."""
    end = floor_utc(as_of, seconds)
    return end - timedelta(seconds=seconds), end


def iso_z(dt: datetime) -> str:
    """Parameter rendering matching ``iso_utc_text``."""
    dt = utc(dt)
    if dt.microsecond:
        return dt.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return dt.strftime("%Y-%m-%dT%H:%M:%SZ")


def ts_lit(dt: str | datetime) -> Column:
    """A timestamp literal for an instant parameter."""
    return F.lit(utc(dt)).cast("timestamp")

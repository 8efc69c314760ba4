"""Calendar dates and hours of UTC instants, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cursor before the first capture: the Unix epoch.
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of a timestamp's instant as seen in an IANA zone (with its DST rules)."""
    if zone == "UTC":
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))

"""Column functions for feed times.  Times are UTC TIMESTAMP_NTZ values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIME_ZONE = "Asia/Kolkata"

_ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"
_ISO_LOCAL_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(ts, tz: str = FEED_TIME_ZONE) -> Column:
    """The wall-clock time in ``tz`` of a UTC timestamp (still NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def local_date(ts, tz: str = FEED_TIME_ZONE) -> Column:
    """The calendar date in ``tz`` of a UTC timestamp."""
    return local_timestamp(ts, tz).cast("date")


def local_time(ts, tz: str = FEED_TIME_ZONE) -> Column:
    """24-hour "HH:mm" text in ``tz`` of a UTC timestamp."""
    return F.date_format(local_timestamp(ts, tz), "HH:mm")


def parse_iso_datetime(text) -> Column:
    """ISO local date-time text (read as UTC) to TIMESTAMP_NTZ, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_ISO_LOCAL_DATE_TIME), t.try_cast("timestamp_ntz"))


def parse_iso_date(text) -> Column:
    """"yyyy-MM-dd" text to DATE, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_ISO_LOCAL_DATE), t.try_cast("date"))


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_instant(ts) -> Column:
    """The instant (TIMESTAMP) of a UTC wall-clock TIMESTAMP_NTZ, exactly and
    without the session time zone; streaming event time needs this type."""
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))
    return F.timestamp_micros(micros)


def utc_wall_clock(instant) -> Column:
    """The UTC wall-clock TIMESTAMP_NTZ of an instant (inverse of utc_instant)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr(_EPOCH_NTZ))

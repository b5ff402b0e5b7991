"""Time expressions on UTC wall-clock timestamps without zone.

All bar times are ``TIMESTAMP_NTZ`` values holding UTC wall-clock time. These
helpers never depend on the session time zone: conversions go through
explicit epoch arithmetic or ``convert_timezone`` with named zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
EXCHANGE_ZONE = "America/New_York"

# Regular session in exchange-local time, both ends inclusive, in microseconds
# since local midnight: 09:30:00 to 16:00:00.
SESSION_OPEN_MICROS = (9 * 60 + 30) * 60 * 1_000_000
SESSION_CLOSE_MICROS = 16 * 60 * 60 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_utc(ms) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``TIMESTAMP_NTZ``; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(EPOCH))


def utc_to_epoch_millis(ts) -> Column:
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH), _col(ts))


def utc_to_epoch_micros(ts) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def to_local(ts, zone=EXCHANGE_ZONE) -> Column:
    """UTC wall clock to the wall clock of ``zone`` (a name or a column of names)."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _col(ts))


def micros_of_day(ts) -> Column:
    t = _col(ts)
    return F.timestamp_diff("MICROSECOND", t.cast("date").cast("timestamp_ntz"), t)


def in_regular_session(local_ts) -> Column:
    """Monday to Friday, 09:30:00 to 16:00:00 local, both ends inclusive; no holidays."""
    t = _col(local_ts)
    weekday = F.dayofweek(t)  # 1 = Sunday ... 7 = Saturday
    mod = micros_of_day(t)
    return (weekday.between(2, 6)) & (mod >= SESSION_OPEN_MICROS) & (mod <= SESSION_CLOSE_MICROS)


def bucket_start(ts, minutes) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts``, counted from the epoch."""
    size = F.lit(minutes).cast("long") * F.lit(60_000_000)
    micros = utc_to_epoch_micros(ts)
    start = micros - F.pmod(micros, size)
    return F.timestamp_add("MICROSECOND", start, F.expr(EPOCH))


def add_minutes(ts, minutes) -> Column:
    m = F.lit(minutes) if isinstance(minutes, int) else _col(minutes)
    return F.timestamp_add("MINUTE", m, _col(ts))


def add_days(ts, days) -> Column:
    d = F.lit(days) if isinstance(days, int) else _col(days)
    return F.timestamp_add("DAY", d, _col(ts))


def ntz_literal(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ``YYYY-MM-DD HH:MM:SS`` text."""
    return F.lit(value).cast("timestamp_ntz")

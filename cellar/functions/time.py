"""Day arithmetic for feature keys.

Feature keys carry epoch seconds. Offline features are keyed on the epoch second of
local midnight of their day, so a producer and a consumer must agree on the zone.
All functions here take the zone explicitly and never depend on the session time
zone. They work on whole local days counted from 1970-01-01: ``from_utc_timestamp``
turns an instant into its local wall clock, whose microseconds floor to a local day
number, and ``to_utc_timestamp`` turns a local midnight back into an instant (true
local midnight, also across daylight saving changes). Both resolve the zone once per
task, which keeps the expressions inside generated code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: _dt.date | str) -> _dt.date:
    """A run date given as ``datetime.date`` or ``yyyy-MM-dd`` text."""
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d))


def day_text(d: _dt.date | str, offset: int = 0) -> str:
    """``yyyy-MM-dd`` text of a run date moved by ``offset`` days."""
    return (as_date(d) + _dt.timedelta(days=offset)).isoformat()


def local_day_number(ts: ColumnOrName, zone: str) -> Column:
    """Days since 1970-01-01 of the local calendar day, in ``zone``, of epoch seconds ``ts``."""
    wall = F.from_utc_timestamp(F.timestamp_seconds(_col(ts).cast("long")), F.lit(zone))
    return F.floor(F.unix_micros(wall) / F.lit(_MICROS_PER_DAY)).cast("long")


def _midnight_of_day_number(days: Column, zone: str) -> Column:
    wall = F.timestamp_seconds(days * F.lit(_SECONDS_PER_DAY))
    return F.unix_seconds(F.to_utc_timestamp(wall, F.lit(zone)))


def local_date(ts: ColumnOrName, zone: str) -> Column:
    """Local calendar date, in ``zone``, of epoch seconds ``ts``; null stays null."""
    return F.date_from_unix_date(local_day_number(ts, zone).cast("int"))


def date_to_epoch(day: ColumnOrName, zone: str) -> Column:
    """Epoch second of local midnight, in ``zone``, at the start of ``day``.

    ``day`` is a date column or ``yyyy-MM-dd`` text; text that is not a date gives null.
    """
    as_day = _col(day).try_cast("date")
    return _midnight_of_day_number(F.unix_date(as_day).cast("long"), zone)


def day_bucket(ts: ColumnOrName, zone: str) -> Column:
    """Floor epoch seconds to the epoch second of the local midnight that starts their day."""
    return _midnight_of_day_number(local_day_number(ts, zone), zone)


def shift_days(day_epoch: ColumnOrName, days: int, zone: str) -> Column:
    """Move a key time to local midnight ``days`` local days later (not by multiples of 86400 s)."""
    return _midnight_of_day_number(local_day_number(day_epoch, zone) + F.lit(days), zone)


def date_prefix(c: ColumnOrName) -> Column:
    """The first ten characters of a time text, its ``yyyy-MM-dd`` day; null stays null."""
    return F.substring(_col(c), 1, 10)


def horizon_flag(day: ColumnOrName, date: _dt.date | str, n: int) -> Column:
    """1 when the ``yyyy-MM-dd`` text ``day`` falls in the ``n`` days ending on ``date``, else 0."""
    c = _col(day)
    inside = (c >= F.lit(day_text(date, -(n - 1)))) & (c <= F.lit(day_text(date)))
    return F.when(inside, F.lit(1)).otherwise(F.lit(0))


def _successor(text: str) -> str:
    return text[:-1] + chr(ord(text[-1]) + 1)


def in_day_window(c: ColumnOrName, first_day: str, last_day: str) -> Column:
    """True when the first ten characters of time text ``c`` fall in ``[first_day, last_day]``.

    The comparison is on text, as the tables store times as text. Two redundant range
    predicates on the raw column are added so Parquet row-group statistics can skip data:
    ``first_day <= c`` and ``c < successor(last_day)`` hold whenever the prefix is in range.
    """
    col = _col(c)
    prefix = date_prefix(col)
    return (
        (col >= F.lit(first_day))
        & (col < F.lit(_successor(last_day)))
        & (prefix >= F.lit(first_day))
        & (prefix <= F.lit(last_day))
    )

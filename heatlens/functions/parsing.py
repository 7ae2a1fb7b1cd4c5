"""Strict and lenient parsing of text columns into numbers and timestamps.

Each parser names the accepted layouts with a regular expression and builds
the value from the captured fields with ``try_make_timestamp_ntz``, so the
result is wall-clock time independent of the session time zone, impossible
dates become null, and no row ever raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end: $ would let a final line break pass.
# Decimal number: optional sign, digits with an optional point (or a point and
# digits), optional exponent; surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Ground reading time: day-month-year hour:minute, e.g. 24-07-2021 15:53.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})\z"

# Station sheet times: ISO date and time, optionally followed by " EDT".
ISO_SECONDS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})( EDT)?\z"
# Station sheet times: M/d/yyyy h:mm AM|PM.
US_AMPM_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}) (AM|PM)\z"

# Footprint modification dates: ISO date-time with optional fraction, or MM/dd/yyyy.
ISO_T_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}(\.\d+)?)\z"
US_DATE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx)


def parse_decimal(c) -> Column:
    """Text to double; anything that is not a decimal number becomes null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def _ts(year: Column, month: Column, day: Column, hour: Column, minute: Column,
        second: Column) -> Column:
    return F.try_make_timestamp_ntz(
        years=year.try_cast("int"), months=month.try_cast("int"), days=day.try_cast("int"),
        hours=hour.try_cast("int"), mins=minute.try_cast("int"),
        secs=second.try_cast("decimal(16,6)"))


def _valid_clock(hour: Column, minute: Column, second: Column | None = None) -> Column:
    ok = (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
    if second is not None:
        ok = ok & (second.try_cast("double") < 60)
    return ok


def parse_day_first(c) -> Column:
    """Strict ``d-M-yyyy H:mm`` wall-clock time; anything else is null.

    One- or two-digit day, month and hour, four-digit year, two-digit minute,
    no surrounding space, and a real date and time.
    """
    c = _col(c)
    p = DAY_FIRST_PATTERN
    d, m, y, hh, mi = (_group(c, p, i) for i in range(1, 6))
    ts = _ts(y, m, d, hh, mi, F.lit("0"))
    return F.when(c.rlike(p) & _valid_clock(hh, mi), ts)


def parse_station_time(c) -> Column:
    """Station sheet time text to wall-clock time, null when unreadable.

    Accepted after trimming surrounding spaces: ``yyyy-MM-dd HH:mm:ss``, the
    same followed by `` EDT`` (dropped without shifting), and
    ``M/d/yyyy h:mm AM|PM`` where 12 AM is midnight and 12 PM is noon.
    """
    t = F.trim(_col(c))
    p1 = ISO_SECONDS_PATTERN
    y1, m1, d1, hh1, mi1, s1 = (_group(t, p1, i) for i in range(1, 7))
    iso = F.when(t.rlike(p1) & _valid_clock(hh1, mi1, s1), _ts(y1, m1, d1, hh1, mi1, s1))
    p2 = US_AMPM_PATTERN
    m2, d2, y2, h12, mi2, ampm = (_group(t, p2, i) for i in range(1, 7))
    h12i = h12.try_cast("int")
    hour24 = (h12i % 12) + F.when(ampm == "PM", F.lit(12)).otherwise(F.lit(0))
    us_ok = t.rlike(p2) & (h12i >= 1) & (h12i <= 12) & (mi2.try_cast("int") <= 59)
    us = F.when(us_ok, _ts(y2, m2, d2, hour24.cast("string"), mi2, F.lit("0")))
    return F.coalesce(iso, us)


def parse_modified_date(c) -> Column:
    """Footprint modification date: ``yyyy-MM-ddTHH:mm:ss[.fff]`` or ``MM/dd/yyyy``."""
    c = _col(c)
    p1 = ISO_T_PATTERN
    y1, m1, d1, hh1, mi1, s1 = (_group(c, p1, i) for i in range(1, 7))
    iso = F.when(c.rlike(p1) & _valid_clock(hh1, mi1, s1), _ts(y1, m1, d1, hh1, mi1, s1))
    p2 = US_DATE_PATTERN
    m2, d2, y2 = (_group(c, p2, i) for i in range(1, 4))
    us = F.when(c.rlike(p2), _ts(y2, m2, d2, F.lit("0"), F.lit("0"), F.lit("0")))
    return F.coalesce(iso, us)

"""Readers for the feed's text fields.

Trip and weather lines arrive with every field as text.  These helpers turn
that text into typed values with built-in Spark expressions only, so every
reader stays inside whole-stage code generation and never raises on dirty
input: anything that does not read becomes NULL (the ``try_`` forms keep
that true when ANSI mode is on).

Three kinds of "missing" are kept apart:

* a real NULL -- the line ended before the field;
* a blank field -- ``''`` (or only spaces);
* the feed's null marker ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's null marker: a backslash followed by a capital N.
MARKER = "\\N"

# Layouts of the date part of a start or stop time: year-month-day with a
# four-digit year, or month/day/year with a four-digit year; month and day
# may be unpadded.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
US_DATE_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A weather day is strictly yyyy-MM-dd.
WEATHER_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A full timestamp once a month/day/year date has been rewritten to
# year-month-day: date, a space, H:mm, then optionally :ss and a fraction.
ISO_TIMESTAMP_RE = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?$"
)
US_DATE_PREFIX_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the field is present but empty or only spaces."""
    return F.trim(_col(c)) == ""


def is_present(c: Column | str) -> Column:
    """True when the field is neither NULL nor blank (the marker counts as present)."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")


def marker_to_null(c: Column | str) -> Column:
    """Text with the ``\\N`` marker turned into NULL; blank text is kept."""
    c = _col(c)
    return F.when(c != MARKER, c)


def read_int(c: Column | str) -> Column:
    """Whole number, or NULL for blank, marker, decimals and other text."""
    return _col(c).try_cast("int")


def read_long(c: Column | str) -> Column:
    return _col(c).try_cast("bigint")


def read_double(c: Column | str) -> Column:
    """Number, or NULL for blank, marker, trace (``T``) and other text."""
    return _col(c).try_cast("double")


def read_year(c: Column | str, lo: int | None = None, hi: int | None = None) -> Column:
    """A number truncated to an integer, so ``'1985.0'`` reads as 1985.

    ``lo``/``hi`` optionally bound the result; values outside become NULL.
    """
    y = _col(c).try_cast("double").try_cast("int")
    if lo is not None:
        y = F.when(y >= lo, y)
    if hi is not None:
        y = F.when(y <= hi, y)
    return y


def start_day(c: Column | str) -> Column:
    """The calendar day of a start or stop time.

    The text before the first space, read as ``yyyy-M-d`` or ``M/d/yyyy``
    with a four-digit year and a real calendar date; anything else is NULL.
    """
    head = F.substring_index(_col(c), " ", 1)
    return F.when(head.rlike(ISO_DATE_RE), F.try_to_date(head, "yyyy-M-d")).when(
        head.rlike(US_DATE_RE), F.try_to_date(head, "M/d/yyyy")
    )


def iso_day(c: Column | str) -> Column:
    """A strict ``yyyy-MM-dd`` real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WEATHER_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def start_timestamp(c: Column | str, local: bool = False) -> Column:
    """A start or stop time read as a timestamp of the local clock.

    Date as in :func:`start_day`, then ``H:mm`` or ``H:mm:ss`` with an
    optional fraction of a second (kept to microseconds).  Impossible dates
    and clock values give NULL.  With ``local=True`` the result is a
    timestamp without time zone, for arithmetic between two stamps that no
    daylight-saving shift of the session zone can disturb.
    """
    norm = F.regexp_replace(_col(c), US_DATE_PREFIX_RE, "$3-$1-$2 ")
    return F.when(norm.rlike(ISO_TIMESTAMP_RE), norm.try_cast("timestamp_ntz" if local else "timestamp"))


def norm_user_type(c: Column | str) -> Column:
    """User type trimmed and lower-cased; NULL or blank becomes ``'unknown'``."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)


def is_subscriber(c: Column | str) -> Column:
    """True when the trimmed user type is ``subscriber`` in any case (NULL-safe)."""
    return F.coalesce(F.lower(F.trim(_col(c))) == "subscriber", F.lit(False))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))

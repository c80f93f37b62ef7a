"""Time parsing and arithmetic on zone-less wall-clock times.

Extract times are text in ``dd/MM/yyyy HH:mm`` with no time zone. They are
parsed into ``TIMESTAMP_NTZ`` from their digits, so the result never depends
on the session time zone, and differences are taken on epoch seconds of the
wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit day and month, four-digit year, two-digit hour and minute, nothing else.
TIME_TEXT_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

# The same layout, naming a real minute: days by month, 29 February in leap years only.
_LEAP_YEAR = "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
REAL_MINUTE_REGEX = (
    r"^(?:(?:(?:0[1-9]|1[0-9]|2[0-8])/(?:0[1-9]|1[0-2])|(?:29|30)/(?:0[13-9]|1[0-2])|31/(?:0[13578]|1[02]))/[0-9]{4}"
    rf"|29/02/{_LEAP_YEAR}) (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time_text(c) -> Column:
    """True when the text has exactly the extract's time layout and names a real minute: ``parse_time`` reads it.

    One pattern decides, which costs a small part of building the time.
    """
    return F.coalesce(_col(c).rlike(REAL_MINUTE_REGEX), F.lit(False))


def parse_time(c, strict: bool = False) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` text into a ``TIMESTAMP_NTZ``.

    Text with any other layout (one-digit parts, seconds, ISO order, blanks)
    or naming no real minute (31 February, hour 24) gives NULL; with
    ``strict=True`` it raises instead. NULL stays NULL.
    """
    c = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).cast("int")

    parsed = F.when(
        c.rlike(TIME_TEXT_REGEX),
        F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0)),
    )
    if strict:
        parsed = F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable time text: "), c)),
        ).otherwise(parsed)
    return parsed


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp (read as UTC)."""
    return F.unix_timestamp(_col(ts))


def minutes_between(start, end) -> Column:
    """Minutes from ``start`` to ``end`` as a double; negative when ``end`` is earlier."""
    return (epoch_seconds(end) - epoch_seconds(start)) / 60


def within_band(gap, low: float = 30, high: float = 240) -> Column:
    """True when ``gap`` lies in ``[low, high]``."""
    return _col(gap).between(low, high)


def date_key(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def date_parts(d) -> dict[str, Column]:
    """Year, month, day of month and quarter of a date, as integer columns."""
    d = _col(d)
    return {
        "nr_ano": F.year(d),
        "nr_mes": F.month(d),
        "nr_dia": F.dayofmonth(d),
        "nr_trimestre": F.quarter(d),
    }


def weekday_name(d) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(_col(d), "EEEE")


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def hour_start(ts) -> Column:
    """A wall-clock timestamp truncated to its hour, still zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))

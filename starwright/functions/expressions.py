"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one blank, last name, exactly as stored.

    ``concat`` (not ``concat_ws``) so that the result is NULL when either part is
    NULL. No trimming, case folding or Unicode normalization is applied.
    """
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def rental_day(ts: Column | str, fmt: str | None = None) -> Column:
    """Calendar day of a wall-clock timestamp, with no time-zone shift.

    The value (a timestamp, a date or ISO text) is first read as
    ``TIMESTAMP_NTZ`` so that the session time zone never moves a rental to a
    neighbouring day. Text in another layout needs its pattern in ``fmt``
    (Spark datetime pattern, for example ``"dd/MM/yyyy HH:mm"``). Under ANSI
    mode, text that is no timestamp fails the job instead of becoming NULL.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if fmt is not None:
        return F.to_timestamp_ntz(c, F.lit(fmt)).cast("date")
    return c.cast("timestamp_ntz").cast("date")


def rental_day_or_fail(ts: Column | str, what: str = "rental_date") -> Column:
    """Like :func:`rental_day`, but a NULL timestamp fails the Spark job.

    The check rides along in the same projection, so it costs no extra scan.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL {what}: the date dimension cannot key it"))) \
        .otherwise(rental_day(c))


def date_key(day: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a day, by arithmetic (time-zone free)."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(day: Column | str) -> dict[str, Column]:
    """Key and calendar parts of a day, in the date dimension's column order."""
    d = F.col(day) if isinstance(day, str) else day
    return {
        "sk_date": date_key(d),
        "date": d,
        "quarter": F.quarter(d).cast("int"),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
    }


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock timestamp, by calendar arithmetic.

    Built from the day number and the time of day of the ``TIMESTAMP_NTZ``
    value, so no time zone takes part: a clock time that a zone skips
    (a daylight-saving gap, a dropped calendar day) keeps its exact value.
    """
    c = (F.col(ts) if isinstance(ts, str) else ts).cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), c)  # seconds with their fraction
    return (F.unix_date(c.cast("date")).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two wall-clock timestamps in hours, as a double.

    Computed from calendar arithmetic (see :func:`wall_clock_micros`), so the
    session time zone never changes the result.
    """
    return (wall_clock_micros(later) - wall_clock_micros(earlier)) / F.lit(3_600_000_000.0)


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_instant(ts: Column | str) -> Column:
    """A wall-clock ``TIMESTAMP_NTZ`` as the ``TIMESTAMP`` instant with the same UTC reading.

    Streaming watermarks need ``TIMESTAMP`` event times; this mapping keeps
    the distance between any two values equal to their wall-clock distance,
    whatever the session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`: back to the wall-clock ``TIMESTAMP_NTZ``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (F.unix_micros(c) / F.lit(1_000_000)).cast("decimal(18,6)"))


def hour_start(ts: Column | str) -> Column:
    """Start of the wall-clock hour of a timestamp, as ``TIMESTAMP_NTZ`` (time-zone free)."""
    hour_micros = F.lit(3_600_000_000)
    micros = F.floor(wall_clock_micros(ts) / hour_micros) * hour_micros
    return instant_wall_clock(F.timestamp_micros(micros.cast("long")))

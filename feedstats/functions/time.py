"""Time slices of posts, computed on the wall clock written in ``created_at``.

``created_at`` looks like ``Fri Mar 01 05:59:59 +0200 2024``. The slice keeps the string's
own offset: no conversion to UTC or to the session zone takes place, so all arithmetic is
done on ``timestamp_ntz`` values. ``F.window`` is epoch-aligned and would not give the same
slices when the length does not divide 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstats.functions.text import let

# English month abbreviations used by the feed's dates, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Weekday, month, day, time, offset, year; the weekday is not checked.
_CREATED_AT = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) [+-]\d{4} (\d{4})$"

_LABEL_FORMAT = "yyyy-MM-dd HH:mm"


def _fields(created_at: Column, parts: Column) -> dict[str, Column]:
    month_of = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    clock = F.split(F.get(parts, 3), ":")
    return {
        "valid": F.coalesce(created_at.rlike(_CREATED_AT), F.lit(False)),
        "year": F.get(parts, 5).cast("int"),
        "month": F.try_element_at(month_of, F.get(parts, 1)),
        "day": F.get(parts, 2).cast("int"),
        "hour": F.get(clock, 0).cast("int"),
        "minute": F.get(clock, 1).cast("int"),
        "second": F.get(clock, 2).cast("int"),
    }


def time_slice(created_at: Column, hours: int) -> Column:
    """Label ``'yyyy-MM-dd HH:mm - yyyy-MM-dd HH:mm'`` of the ``hours``-long slice of the day.

    The slice starts at hour ``h - h % hours`` of the post's own date and ends ``hours``
    later minus one minute, so the day's last slice may run past midnight. All values are
    ``timestamp_ntz``, so no time zone (and no daylight-saving change) enters.
    """
    check_hours(hours)

    def label(parts: Column) -> Column:
        f = _fields(created_at, parts)
        stamp = F.try_make_timestamp_ntz(f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"])
        start_hour = f["hour"] - F.pmod(f["hour"], F.lit(hours))
        start = F.try_make_timestamp_ntz(f["year"], f["month"], f["day"], start_hour, F.lit(0), F.lit(0))
        end = start + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(-1))
        text = F.concat_ws(" - ", F.date_format(start, _LABEL_FORMAT), F.date_format(end, _LABEL_FORMAT))
        return F.when(f["valid"] & stamp.isNotNull(), text)

    return let(F.split(created_at, " "), label)


def instant(created_at: Column) -> Column:
    """The moment that ``created_at`` names, its offset applied; null where it cannot be read."""

    def moment(parts: Column) -> Column:
        f = _fields(created_at, parts)
        clock = F.try_make_timestamp(f["year"], f["month"], f["day"], f["hour"], f["minute"], f["second"], F.lit("UTC"))
        offset = F.get(parts, 4)
        sign = F.when(offset.startswith("-"), -1).otherwise(1)
        hours, minutes = F.substring(offset, 2, 2).cast("int"), F.substring(offset, 4, 2).cast("int")
        return F.when(f["valid"], clock - F.make_dt_interval(F.lit(0), sign * hours, sign * minutes))

    return let(F.split(created_at, " "), moment)


def check_hours(hours: int) -> None:
    if not isinstance(hours, int) or hours < 1:
        raise ValueError(f"slice length must be a whole number of hours >= 1, got {hours!r}")

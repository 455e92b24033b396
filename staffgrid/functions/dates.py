"""Date parsing and rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_date(c: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd``; NULL stays NULL."""
    return F.date_format(_c(c), DATE_FORMAT)


def format_datetime(c: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    return F.date_format(_c(c), DATETIME_FORMAT)


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL (so 31 June is NULL)."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, DATE_FORMAT))


def parse_request_date(c: Column | str) -> Column:
    """A real calendar date written ``yyyy-MM-dd`` or ``yyyy/MM/dd``, else NULL."""
    c = _c(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, DATE_FORMAT)).when(
        c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.try_to_date(c, "yyyy/MM/dd"))


def wall_time(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the given wall-clock time, whatever the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_end(year: int, month: int) -> Column:
    """Last day of the given month."""
    return F.last_day(F.make_date(F.lit(year), F.lit(month), F.lit(1)))

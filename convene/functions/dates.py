"""Dates: the ticket store's date label and the survey sheet's time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An event date as typed in the planning sheet: four-digit year, one- or
# two-digit month and day, separated by '-'.
EVENT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# A survey sheet time: month/day/year hour:minute:second, with one- or
# two-digit month, day and hour and two-digit minutes and seconds.
SHEET_TIME_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_date(c: Column | str) -> Column:
    """The date named by ``yyyy-M-d`` text, or null when the text is not a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(EVENT_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def ordinal_suffix(day: Column) -> Column:
    """English ordinal suffix of a day of month: TH for 4-20 and 24-30, else ST, ND, RD by last digit."""
    return (
        F.when(day.between(4, 20) | day.between(24, 30), F.lit("TH"))
        .when(day % 10 == 1, F.lit("ST"))
        .when(day % 10 == 2, F.lit("ND"))
        .otherwise(F.lit("RD"))
    )


def date_label(d: Column | str) -> Column:
    """The ticket-store label of a date, such as ``SUN, DEC 17TH`` for 2017-12-17; it carries no year."""
    d = _col(d)
    day = F.dayofmonth(d)
    return F.concat(F.upper(F.date_format(d, "EEE, MMM ")), day.cast("string"), ordinal_suffix(day))


def parse_sheet_time(c: Column | str) -> Column:
    """Sheet time text as a timestamp without zone; any other text, or an impossible time, gives null."""
    c = _col(c)
    part = lambda i: F.regexp_extract(c, SHEET_TIME_PATTERN, i).cast("int")
    return F.when(
        c.rlike(SHEET_TIME_PATTERN) & (part(6) < 60),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), part(6)),
    )

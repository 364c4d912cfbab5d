"""Date expressions: lenient parsing, months and calendar month distances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenure.functions.text import strip_ws

# An ISO calendar date, optionally followed by a space and a time of day.
ISO_DATE_WITH_OPTIONAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


def iso_date(c: Column | str) -> Column:
    """Trimmed ``yyyy-mm-dd`` text, optionally with a time, as a date.

    Impossible dates such as 2024-02-30 and any other text become NULL;
    parsing never raises.
    """
    s = strip_ws(c)
    return F.when(
        s.rlike(ISO_DATE_WITH_OPTIONAL_TIME),
        F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"),
    )


def lenient_date(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """ISO dates, else the first extra Spark datetime pattern that parses."""
    s = strip_ws(c)
    parsed = [iso_date(s)] + [F.try_to_date(s, fmt) for fmt in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def year_month(c: Column | str) -> Column:
    """The date's month as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_number(c: Column | str) -> Column:
    """12 times the year plus the month: a running calendar month count."""
    d = _col(c)
    return F.year(d) * 12 + F.month(d)


def calendar_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``; 31 March to 1 April is 1."""
    return month_number(later) - month_number(earlier)


def month_number_of_text(c: Column | str) -> Column:
    """Running month count of a ``yyyy-MM`` text."""
    s = _col(c)
    return F.substring(s, 1, 4).cast("int") * 12 + F.substring(s, 6, 2).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

"""Text cleaning expressions for ids and export fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls \t \n \v \f \r, NEL, and every space,
# line and paragraph separator (no-break spaces included). Written without
# \s so it means the same in Java and RE2 regular expressions.
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_WHITESPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn the empty string into NULL."""
    s = strip_ws(c)
    return F.when(s != "", s)


def plain_bigint(c: Column | str) -> Column:
    """A plain digit string as bigint; anything else, overflow included, is NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def plain_int(c: Column | str) -> Column:
    """A plain integer (optional minus sign) as int; anything else is NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("int"))


def plain_money(c: Column | str, precision: int = 12) -> Column:
    """A plain decimal with at most two fraction digits as decimal(p, 2)."""
    s = _col(c)
    return F.when(
        s.rlike(r"^[0-9]+(\.[0-9]{1,2})?$"), s.try_cast(f"decimal({precision},2)")
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

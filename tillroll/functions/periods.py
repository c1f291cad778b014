"""Helpers for annual and quarterly periods: request tokens, report labels and sheet dates.

Annual figures are reported separately from quarterly ones, and a year has the same start date as
its first quarter, so a period is always identified by both a grain (``datetyp``) and a date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    make_date,
    pmod,
    regexp_replace,
    shiftright,
    substring,
    when,
)

ANNUAL = "A"
QUARTERLY = "Q"
GRAINS = (ANNUAL, QUARTERLY)

# Periods requested in a collection run: full years, plus recent quarters that are listed first.
YEARS = tuple(range(2005, 2017))
EXTRA_PERIODS = ("2018Q1", "2017Q4")
# Maps each request token suffix to its grain and start month.
TOKEN_SUFFIXES = {
    "AN": (ANNUAL, 1),
    "Q1": (QUARTERLY, 1),
    "Q2": (QUARTERLY, 4),
    "Q3": (QUARTERLY, 7),
    "Q4": (QUARTERLY, 10),
}

_QUARTER_LABEL = r"^[0-9]{4} Quarter [1-4]\z"
_ANNUAL_LABEL = r"^[0-9]{4} Annual"
_SHEET_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_TWO_DIGIT_YEAR_PIVOT = 69


def build_period_tokens(
    years: Iterable[int] = YEARS, extra_periods: Iterable[str] = EXTRA_PERIODS
) -> list[str]:
    """Build the request tokens: extra periods first, then each year followed by its quarters."""
    return [
        *extra_periods,
        *(f"{year}{suffix}" for year in years for suffix in TOKEN_SUFFIXES),
    ]


def parse_period_token(token: str) -> tuple[str, date]:
    """Parse a token such as ``2005AN`` or ``2017Q4`` into its grain and start date."""
    year, suffix = token[:4], token[4:]
    if not year.isdigit() or suffix not in TOKEN_SUFFIXES:
        raise ValueError(
            f"{token!r} is no period token; expected one like 2005AN or 2005Q1"
        )
    grain, month = TOKEN_SUFFIXES[suffix]
    return grain, date(int(year), month, 1)


def period_grain(label: Column) -> Column:
    """Map ``2009 Quarter 3`` to ``Q`` and ``2009 Annual`` (with any suffix) to ``A``.

    Unrecognised labels are returned unchanged.
    """
    return (
        when(label.rlike(_QUARTER_LABEL), QUARTERLY)
        .when(label.rlike(_ANNUAL_LABEL), ANNUAL)
        .otherwise(label)
    )


def period_start(label: Column) -> Column:
    """Return the period start date for a report label, or null if the label is unrecognised."""
    year = substring(label, 1, 4).cast("int")
    quarter = substring(label, -1, 1).cast("int")
    return when(
        label.rlike(_QUARTER_LABEL), make_date(year, quarter * 3 - 2, lit(1))
    ).when(label.rlike(_ANNUAL_LABEL), make_date(year, lit(1), lit(1)))


def calendar_year(date_col: str = "period_start") -> Column:
    """Extract the ``year`` from a date column."""
    return F.year(date_col).alias("year")


def quarter_number(date_col: str = "period_start") -> Column:
    """Return ``quarter_no``, counted from year 0 so that consecutive quarters differ by one."""
    return (F.year(date_col) * 4 + F.quarter(date_col) - 1).alias("quarter_no")


def quarter_start(quarter_col: str = "quarter_no") -> Column:
    """Convert a `quarter_number` to the quarter's first day, aliased as ``quarter_start``."""
    month = pmod(quarter_col, 4) * 3 + 1
    return make_date(shiftright(quarter_col, 2), month, lit(1)).alias("quarter_start")


def format_sheet_date(date_col: Column | str) -> Column:
    """Format a date as ``MM/dd/yy``, the format used by the chart sheet."""
    return date_format(date_col, "MM/dd/yy")


def parse_sheet_date(text: Column) -> Column:
    """Parse a sheet date, returning null if it is invalid. Years 69 to 99 map to the 1900s.

    Spark's built-in ``yy`` pattern would put every year in the 2000s.
    """
    in_1900s = substring(text, -2, 2).cast("int") >= _TWO_DIGIT_YEAR_PIVOT
    century = when(in_1900s, "19").otherwise("20")
    iso_date = concat(century, regexp_replace(text, _SHEET_DATE, "$3-$1-$2"))
    return when(text.rlike(_SHEET_DATE), iso_date.try_cast("date"))

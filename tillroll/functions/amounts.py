"""Numeric parsing for report and sheet cells, and arithmetic on amounts.

Non-numeric cells parse to null instead of raising, regardless of the session's ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, trim, when

# Suppression marker that reports show in place of a value that would identify a filer.
WITHHELD = "D"

# Eighteen digits always fit in a bigint, and nine in an int.
INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_CODE_PATTERN = r"^ *+[0-9]{1,9} *+\z"
# An integer with optional surrounding spaces. Dollar signs and commas may appear anywhere, and
# the suppression marker counts as a digit.
_MEASURE_PATTERN = rf"^[ $,]*+-?(?:[$,]*+[0-9{WITHHELD}]){{1,18}}+[ $,]*+\z"


def is_measure(cell: Column) -> Column:
    """Check if the cell is an amount or count such as ``$1,234``, ``-$5``, ``1,204`` or ``D``."""
    return cell.isNotNull() & cell.rlike(_MEASURE_PATTERN)


def parse_measure(cell: Column) -> Column:
    """Parse a cell that passes `is_measure` as a bigint. Withheld values parse to 0."""
    digits = replace(replace(cell, lit("$")), lit(","))
    return replace(digits, lit(WITHHELD), lit("0")).try_cast("bigint")


def is_withheld(cell: Column) -> Column:
    """Check if the trimmed cell equals the suppression marker."""
    return trim(cell).eqNullSafe(WITHHELD)


def parse_code(cell: Column) -> Column:
    """Parse a sector code or sector level as an int."""
    return when(cell.rlike(_CODE_PATTERN), cell.cast("int"))


def parse_chart_value(cell: Column) -> Column:
    """Parse a sheet cell as a double: 0 if blank, null if non-numeric or out of range."""
    text = trim(coalesce(cell, lit("")))
    value = when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
    return when(text == "", 0.0).when(F.abs(value) < float("inf"), text.cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator > 0``."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def widen_amount(amount: Column | str) -> Column:
    """Cast an integer amount to decimal for totals and products that would overflow a bigint."""
    return _to_column(amount).cast("decimal(38,0)")


def sum_where(condition: Column, amount: Column | str = "sales") -> Column:
    """Sum an amount over the rows matching a condition. Return null if no rows match."""
    return F.sum(when(condition, _to_column(amount)))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value

"""Dollar captions for chart axes and segments, without exponents or thousands separators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)

# Power of ten for each unit suffix.
UNIT_DIGITS = {"M": 6, "B": 9}

_BIGINT_LIMIT = 2.0**63


def axis_caption(amount: Column, unit: str = "B") -> Column:
    """Floor to whole dollars and format exactly in ``unit``: ``$1B``, ``$0.0005B``, ``$-2.5B``."""
    digits = UNIT_DIGITS[unit]
    padded = concat(lit("0" * digits), replace(_format_floor(amount), lit("-")))
    decimal_text = regexp_replace(padded, rf"^0*([0-9]+)([0-9]{{{digits}}})\z", "$1.$2")
    trimmed = regexp_replace(decimal_text, r"\.?0*\z", "")
    return concat(when(amount < 0, "$-").otherwise("$"), trimmed, lit(unit))


def segment_caption(series: Column, amount: Column, unit: str = "B") -> Column:
    """Format a series and its amount in whole units, as in ``shops $3B``. Ties round upward."""
    whole_units = _format_floor(amount / 10 ** UNIT_DIGITS[unit] + 0.5)
    return concat(series, lit(" $"), whole_units, lit(unit))


def _format_floor(value: Column) -> Column:
    """Format the floor of a double. Values outside the bigint range are already integral."""
    floored = when(F.abs(value) < _BIGINT_LIMIT, floor(value).cast("string"))
    return floored.when(value.isNotNull(), format_string("%.0f", value))

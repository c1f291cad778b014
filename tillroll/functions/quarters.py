"""Helpers for arrays that hold a year's four quarterly sales totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, when

from tillroll.functions.amounts import sum_where
from tillroll.functions.periods import QUARTERLY


def quarter_sums() -> Column:
    """Aggregate facts into an array of Q1 to Q4 sales, with null for quarters that have no rows."""
    quarter = when(col("datetyp") == QUARTERLY, F.quarter("period_start"))
    return array(*(sum_where(quarter == number) for number in range(1, 5)))


def all_positive(quarters: Column) -> Column:
    """Return whether all four quarterly totals are non-null and positive."""
    return forall(quarters, lambda sales: sales.isNotNull() & (sales > 0))


def year_total(quarters: Column) -> Column:
    """Sum the four quarterly totals as a double; null if any of them is null."""
    return quarters[0].cast("double") + quarters[1] + quarters[2] + quarters[3]

"""Row selection helpers: null filtering and deduplication by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this pushes down to a Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[Column | str], ranking: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``ranking`` for each key's maximum row, comparing ``ranking`` in order.

    Nulls sort lowest. Partial aggregation in each task keeps skewed keys from adding cost.
    """
    max_row = F.max(struct(*ranking)).alias("greatest")
    return df.groupBy(*keys).agg(max_row).select("*", "greatest.*").drop("greatest")

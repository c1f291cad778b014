"""Compute exact order statistics for groups that are too large for one task.

A ``tie_breaker`` is any column that distinguishes equal values. It does not affect results, but
avoids skew by spreading a long run of equal values across several tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    when,
)

from tillroll.functions.amounts import safe_ratio, widen_amount
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import RangeWindow
from tillroll.sources.workspace import checkpoint_dataframe, measured


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    tie_breaker: str,
) -> DataFrame:
    """Return each group's size ``n`` and a linearly interpolated quantile for each of ``fractions``.

    Spark's ``percentile`` collects a group's values in one task. Instead, this computes the
    quantile positions in the sorted table and joins to fetch only those rows.
    """
    ordered = _with_global_position(df, keys, value_col, tie_breaker)
    groups = ordered.groupBy(*keys).agg(
        count("*").alias("n"), F.min("pos").alias("first_pos")
    )
    offset = col("fraction") * (col("n") - 1)
    positions = measured(
        groups.withColumn(
            "fraction", explode(lit([float(f) for f in fractions.values()]))
        )
        .withColumn("offset", explode(array(floor(offset), ceil(offset))))
        .withColumn("pos", col("first_pos") + col("offset"))
    )

    quantiles = []
    for name, fraction in fractions.items():
        neighbour = when(col("fraction") == fraction, col(value_col))
        low, high = F.min(neighbour), F.max(neighbour)
        weight = (fraction * (col("n") - 1)) % 1
        quantiles.append((low + (high - low) * weight).alias(name))
    return (
        ordered.select("pos", value_col)
        .join(positions, "pos")
        .groupBy(*keys, "n")
        .agg(*quantiles)
    )


def compute_concentration(
    df: DataFrame, keys: Sequence[str], amount_col: str, tie_breaker: str
) -> DataFrame:
    """Compute ``n``, ``top_share``, ``hhi`` and ``gini`` per group of positive integer amounts.

    With the amounts x sorted ascending and indexed by i from 0, the sum of pairwise differences
    equals the sum of (2i - n + 1) x, which avoids a self-join.
    """
    n = count("*")
    total = F.sum(widen_amount(amount_col))
    rank_weighted_sum = (
        F.sum(widen_amount(amount_col) * col("pos")) - F.min("pos") * total
    )
    pairwise_diff_sum = 2 * rank_weighted_sum - (n - 1) * total
    return (
        _with_global_position(df, keys, amount_col, tie_breaker)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            safe_ratio(F.max(amount_col), total).alias("top_share"),
            safe_ratio(F.sum(F.pow(amount_col, 2)), F.pow(total, 2)).alias("hhi"),
            safe_ratio(pairwise_diff_sum, n * total).alias("gini"),
        )
    )


def with_rank_and_cumulative_share(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Add each row's rank (``place``) in its group by descending amount, and ``cumulative_share``.

    Ties get the same rank and share: the share includes all rows with an equal or greater amount.
    """
    df = checkpoint_dataframe(df)
    value_counts = df.groupBy(*keys, amount_col).agg(count("*").alias("n_tied"))
    window = RangeWindow(value_counts, order_by=[desc(amount_col)], partition_by=keys)
    ranks = window.select(
        *keys,
        amount_col,
        (window.running_sum(col("n_tied")) - col("n_tied") + 1).alias("place"),
        window.running_sum(widen_amount(amount_col) * col("n_tied")).alias("so_far"),
    )
    totals = df.groupBy(*keys).agg(F.sum(widen_amount(amount_col)).alias("total"))
    ranked = lookup_join(df.join(ranks, [*keys, amount_col]), totals, keys, "inner")
    return ranked.select(
        *df.columns, "place", safe_ratio("so_far", "total").alias("cumulative_share")
    )


def _with_global_position(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Assign a global row number (``pos``), ordered by group and then by ascending value."""
    window = RangeWindow(df, order_by=[*keys, value_col, tie_breaker])
    return window.select(*keys, value_col, window.position().alias("pos"))

"""Detect permanent level shifts in a location's sales, e.g. after an annexation or boundary change.

Three confounding effects are removed in turn:

* seasonality, by comparing each figure with the same quarter of the prior year;
* the business cycle, by subtracting the sector's growth across all locations in that quarter;
* the location's own trend, by subtracting its median growth.

A shift then appears as four consecutive quarters of similar excess growth with no offsetting change
nearby. Taking the median across a location's sectors avoids false positives from a spike in one.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    greatest,
    least,
    lit,
    log,
    median,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.periods import quarter_number, quarter_start
from tillroll.operators.rows import get_max_row_per_key
from tillroll.sources.workspace import checkpoint_dataframe, measured

# Some locations are more sensitive to the business cycle than others. A step in the direction of
# the cycle is discounted by this multiple of the cyclical swing.
EXTRA_EXPOSURE = 2.0
# Converts a median absolute deviation to a standard deviation, assuming normal noise.
MAD_TO_STDDEV = 1.4826
MIN_NOISE = 0.01


def level_shifts(
    facts: DataFrame,
    min_factor: float,
    min_score: float,
    min_sector_series: int,
    growth_limit: float,
) -> DataFrame:
    """Return ``location_id, quarter_start, factor, score, n_sectors`` per shift in quarterly facts.

    ``quarter_start`` is the first quarter at the new level and ``factor`` the ratio of new level
    to old. ``score`` is the step size in standard errors. A change that reverts by at least half
    within two years is temporary, and neither its start nor its end is reported.
    """
    excess, step = col("excess"), col("step")
    window = Window.partitionBy("location_id").orderBy("quarter_no")
    first_year_window = window.rangeBetween(0, 3)
    steps = _compute_excess_growth(facts, min_sector_series, growth_limit).withColumns(
        {
            "n_quarters": count(excess).over(first_year_window),
            "step": avg(excess).over(first_year_window),
            "swing": avg("swing").over(first_year_window),
            "lowest": F.min(excess).over(first_year_window),
            "highest": F.max(excess).over(first_year_window),
            "change_before": zeroifnull(F.sum(excess).over(window.rangeBetween(-8, -1)))
            / 4,
            "change_after": zeroifnull(F.sum(excess).over(window.rangeBetween(4, 11)))
            / 4,
        }
    )

    magnitude, direction = F.abs(step), signum(step)
    min_excess = when(step > 0, col("lowest")).otherwise(-col("highest"))
    reversal = -least(direction * col("change_before"), direction * col("change_after"))
    cyclical_effect = EXTRA_EXPOSURE * greatest(direction * col("swing"), lit(0.0))
    candidates = steps.withColumn(
        "score", magnitude * sqrt("n_quarters") / col("noise")
    ).filter(
        (col("n_quarters") >= 3)
        & (magnitude - cyclical_effect >= math.log(min_factor))
        & (col("score") >= min_score)
        & (min_excess > magnitude / 3)
        & (reversal < magnitude / 2)
    )
    local_max = F.max(struct("score", "quarter_no")).over(window.rangeBetween(-3, 3))
    return (
        candidates.withColumn("best", local_max)
        .filter(col("quarter_no") == col("best.quarter_no"))
        .select(
            "location_id",
            quarter_start(),
            exp(step).alias("factor"),
            "score",
            "n_sectors",
        )
    )


def _compute_excess_growth(
    facts: DataFrame, min_sector_series: int, growth_limit: float
) -> DataFrame:
    """Compute ``excess`` log growth, ``noise`` and cyclical ``swing`` per location and quarter."""
    growth = checkpoint_dataframe(_compute_yoy_growth(facts))
    baseline_growth = measured(
        _compute_baseline_growth(growth, min_sector_series, growth_limit)
    )
    location_window = Window.partitionBy("location_id")
    robust_stddev = MAD_TO_STDDEV * median(F.abs("excess")).over(location_window)
    return (
        growth.join(baseline_growth, ["naics", "quarter_no"])
        .groupBy("location_id", "quarter_no")
        .agg(
            median(col("growth") - col("common")).alias("relative"),
            avg("common").alias("common"),
            count("*").cast("int").alias("n_sectors"),
        )
        .withColumn(
            "excess", col("relative") - median("relative").over(location_window)
        )
        .withColumn("swing", col("common") - median("common").over(location_window))
        .withColumn("noise", greatest(robust_stddev, lit(MIN_NOISE)))
    )


def _compute_yoy_growth(facts: DataFrame) -> DataFrame:
    series_keys = ["location_id", "naics"]
    figures = get_max_row_per_key(
        facts, [*series_keys, quarter_number()], ranking=["loaded_at", "sales"]
    )
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("quarter_no").rangeBetween(-4, -4)
    )
    growth = log(col("sales") / first("sales").over(prior_year_window))
    return (
        figures.filter(col("sales") > 0)
        .select(*series_keys, "quarter_no", growth.alias("growth"))
        .filter(col("growth").isNotNull())
    )


def _compute_baseline_growth(
    growth: DataFrame, min_sector_series: int, growth_limit: float
) -> DataFrame:
    limit = lit(growth_limit)
    sector_totals = growth.groupBy("naics", "quarter_no").agg(
        count("*").alias("n"),
        F.sum(greatest(-limit, least("growth", limit))).alias("total"),
    )
    quarter_window = Window.partitionBy("quarter_no")
    overall_mean = F.sum("total").over(quarter_window) / F.sum("n").over(quarter_window)
    sector_mean = when(col("n") >= min_sector_series, col("total") / col("n"))
    return sector_totals.select(
        "naics", "quarter_no", coalesce(sector_mean, overall_mean).alias("common")
    )

"""Impute suppressed amounts from related reported amounts.

The model works on log sales and uses the first available of:

1. the mean of the figure's series for the same season in nearby years,
2. the mean of its series across all seasons and years,
3. a per-sector regression on the number of filers,
4. the mean of all reported amounts.

The first two are adjusted to the figure's year using the sector's trend.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    quarter,
    regr_slope,
    struct,
    when,
    year,
    zeroifnull,
)

from tillroll.operators.figures import FIGURE_KEYS
from tillroll.operators.rows import get_max_row_per_key
from tillroll.sources.workspace import checkpoint_dataframe, measured

NEARBY_YEARS = 3

_SECTOR_KEYS = ["datetyp", "naics"]
# Upper bound on the natural log of any bigint amount.
_MAX_LOG_SALES = 44.0


def impute_figures(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Return ``actual``, ``estimate`` and ``baseline`` for current suppressed or holdout figures.

    The model is trained on positive reported amounts before ``holdout_start``. Later ones are
    imputed as if suppressed, for evaluation. ``baseline`` is the sector's geometric mean.
    """
    figures = checkpoint_dataframe(
        _with_series_means(_get_latest_figures(facts, holdout_start))
    )
    sector_models = measured(_fit_sector_models(figures))
    (mean_value,) = sector_models.agg(
        F.sum(col("mean") * col("n")) / F.sum("n")
    ).first()
    overall_mean = lit(mean_value).cast("double")

    def apply_trend(means_col: str) -> Column:
        year_offset = col("year") - col(f"{means_col}.year")
        return col(f"{means_col}.log_sales") + zeroifnull("trend") * year_offset

    filer_effect = zeroifnull("filer_slope") * (
        col("log_units") - col("mean_log_units")
    )
    log_estimate = coalesce(
        apply_trend("nearby"),
        apply_trend("series"),
        col("mean") + filer_effect,
        overall_mean,
    )
    clipped_log_estimate = least(greatest(log_estimate, lit(0.0)), lit(_MAX_LOG_SALES))
    needs_estimate = ~col("is_reported") | col("actual").isNotNull()
    return (
        figures.filter(needs_estimate & overall_mean.isNotNull())
        .join(sector_models, _SECTOR_KEYS, "left")
        .select(
            *FIGURE_KEYS,
            "actual",
            exp(clipped_log_estimate).alias("estimate"),
            exp(coalesce("mean", overall_mean)).alias("baseline"),
        )
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return the mean absolute log error of model and baseline on the holdout set."""
    errors = [
        avg(F.abs(log(col(prediction_col) / col("actual")))).alias(name)
        for name, prediction_col in [
            ("model_error", "estimate"),
            ("baseline_error", "baseline"),
        ]
    ]
    return estimates.agg(count("actual").alias("n_tested"), *errors)


def _get_latest_figures(facts: DataFrame, holdout_start: date) -> DataFrame:
    """Return the latest row for each figure. Only training rows have ``log_sales``."""
    figures = get_max_row_per_key(
        facts.withColumn("is_reported", ~col("is_suppressed")),
        FIGURE_KEYS,
        ranking=["loaded_at", "sales", "units", "is_reported"],
    )
    amount = when(col("is_reported") & (col("sales") > 0), col("sales"))
    is_holdout = col("period_start") >= holdout_start
    return figures.select(
        *FIGURE_KEYS,
        "is_reported",
        year("period_start").alias("year"),
        log1p(greatest("units", lit(0))).alias("log_units"),
        when(~is_holdout, log(amount)).alias("log_sales"),
        when(is_holdout, amount).alias("actual"),
    )


def _with_series_means(figures: DataFrame) -> DataFrame:
    def compute_means(window: WindowSpec) -> Column:
        training_year = when(col("log_sales").isNotNull(), col("year"))
        return struct(
            avg("log_sales").over(window).alias("log_sales"),
            avg(training_year).over(window).alias("year"),
        )

    series_window = Window.partitionBy("location_id", *_SECTOR_KEYS)
    season_window = Window.partitionBy(
        "location_id", *_SECTOR_KEYS, quarter("period_start")
    )
    nearby_window = season_window.orderBy("year").rangeBetween(
        -NEARBY_YEARS, NEARBY_YEARS
    )
    return figures.withColumn("series", compute_means(series_window)).withColumn(
        "nearby", compute_means(nearby_window)
    )


def _fit_sector_models(figures: DataFrame) -> DataFrame:
    """Fit the mean, within-series annual trend and filer-count slope per sector and grain."""
    trend = regr_slope(
        col("log_sales") - col("series.log_sales"), col("year") - col("series.year")
    )
    return (
        figures.filter(col("log_sales").isNotNull())
        .groupBy(*_SECTOR_KEYS)
        .agg(
            count("*").alias("n"),
            avg("log_sales").alias("mean"),
            trend.alias("trend"),
            avg("log_units").alias("mean_log_units"),
            regr_slope("log_sales", "log_units").alias("filer_slope"),
        )
    )

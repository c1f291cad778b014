"""Forecast next year's quarterly sales per county as level * seasonality * growth.

Each component is a median, because duplicate loads and restatements cause outliers in the sums.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    make_date,
    median,
    percentile_approx,
    posexplode,
    when,
    zip_with,
)

from tillroll.functions.amounts import safe_ratio
from tillroll.functions.arrays import array_median
from tillroll.functions.periods import calendar_year
from tillroll.functions.quarters import all_positive, quarter_sums, year_total


def forecast_quarterly_sales(facts: DataFrame, year: int) -> DataFrame:
    """Forecast each quarter of ``year`` for counties with all four quarters of the prior year.

    Growth and seasonal shares are fitted on the county's earlier years with four positive
    quarters. The level is the annual total implied by the last four quarters. ``baseline`` is the
    same quarter of the prior year; ``actual`` is not used in the forecast.
    """
    quarters = col("quarters")
    is_training_year = (col("year") < year) & all_positive(quarters)
    prior_year_window = (
        Window.partitionBy("county_name").orderBy("year").rangeBetween(-1, -1)
    )
    annual_sales = (
        facts.filter(F.year("period_start") <= year)
        .groupBy("county_name", calendar_year())
        .agg(quarter_sums().alias("quarters"))
        .withColumn("total", when(is_training_year, year_total(quarters)))
        .withColumn(
            "growth", safe_ratio("total", first("total").over(prior_year_window))
        )
    )

    shares = [
        coalesce(median(safe_ratio(quarters[i], "total")), lit(0.25)) for i in range(4)
    ]
    county_models = annual_sales.groupBy("county_name").agg(
        coalesce(median("growth"), lit(1.0)).alias("growth"),
        array(*shares).alias("shares"),
        F.max(when(col("year") == year - 1, quarters)).alias("baselines"),
        F.max(when(col("year") == year, quarters)).alias("actuals"),
    )

    level = array_median(
        zip_with("baselines", "shares", lambda sales, share: sales / share)
    )
    index = col("index")
    return (
        county_models.filter(year_total(col("baselines")).isNotNull())
        .withColumn("level", greatest(level, lit(0.0)))
        .select("*", posexplode("shares").alias("index", "share"))
        .select(
            "county_name",
            make_date(lit(year), index * 3 + 1, lit(1)).alias("quarter_start"),
            col("actuals")[index].alias("actual"),
            col("baselines")[index].alias("baseline"),
            (col("level") * col("share") * col("growth")).alias("forecast"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the median relative error of model and baseline on quarters with a positive actual."""
    actual = col("actual")
    errors = [
        percentile_approx(F.abs(col(prediction_col) - actual) / actual, 0.5).alias(name)
        for name, prediction_col in [
            ("model_error", "forecast"),
            ("baseline_error", "baseline"),
        ]
    ]
    return forecasts.filter(actual > 0).agg(count("*").alias("n_tested"), *errors)

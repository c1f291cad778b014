"""Sales time series analysis: growth, seasonality, gap filling, streaks and outliers.

Every job first reduces a series to one row per year or quarter. Window and array sizes are
therefore bounded by the number of periods, regardless of how many facts a location or county has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    inline,
    lead,
    log,
    posexplode,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.functions.amounts import safe_ratio
from tillroll.functions.arrays import array_median, scan_left, drop_first
from tillroll.functions.periods import (
    ANNUAL,
    GRAINS,
    QUARTERLY,
    calendar_year,
    quarter_number,
    quarter_start,
)
from tillroll.functions.quarters import all_positive, quarter_sums, year_total
from tillroll.operators.rows import get_max_row_per_key
from tillroll.operators.totals import sum_sales_by
from tillroll.plans.inputs import read_facts, read_reported_facts

_COUNTY_SERIES_KEYS = ("county_name", "naics")
_LOCATION_SERIES_KEYS = ("location_id", "naics")


def year_over_year_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each county and sector's sales with the same period exactly one year earlier."""
    facts = read_facts(
        spark, input_dir, *GRAINS, known=[*_COUNTY_SERIES_KEYS, "period_start"]
    )
    series_keys = [*_COUNTY_SERIES_KEYS, "datetyp"]
    prior_year_window = (
        Window.partitionBy(*series_keys).orderBy("quarter_no").rangeBetween(-4, -4)
    )
    comparison_df = sum_sales_by(facts, *series_keys, quarter_number()).select(
        *series_keys,
        quarter_start().alias("date"),
        "sales",
        first("sales").over(prior_year_window).alias("prior_sales"),
    )
    sales_change = col("sales").cast("double") - col("prior_sales")
    return comparison_df.withColumn("growth", safe_ratio(sales_change, "prior_sales"))


def trailing_year_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute trailing four-quarter sales per location, or null if any quarter is missing."""
    facts = read_facts(spark, input_dir, QUARTERLY, known=["period_start"])
    trailing_window = (
        Window.partitionBy("location_id").orderBy("quarter_no").rangeBetween(-3, 0)
    )
    n_quarters = count("*").over(trailing_window)
    return sum_sales_by(facts, "location_id", quarter_number()).select(
        "location_id",
        quarter_start(),
        "sales",
        n_quarters.cast("int").alias("n_quarters"),
        when(n_quarters == 4, F.sum("sales").over(trailing_window)).alias(
            "trailing_sales"
        ),
    )


def seasonal_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quarter's average seasonal factor per county and sector.

    Only years with four positive quarters are included. The four factors sum to 4.
    """
    facts = read_facts(
        spark, input_dir, QUARTERLY, known=[*_COUNTY_SERIES_KEYS, "period_start"]
    )
    quarters = col("quarters")
    factors = array(*(avg(4.0 * quarters[i] / year_total(quarters)) for i in range(4)))
    return (
        facts.groupBy(*_COUNTY_SERIES_KEYS, calendar_year())
        .agg(quarter_sums().alias("quarters"))
        .filter(all_positive(quarters))
        .groupBy(*_COUNTY_SERIES_KEYS)
        .agg(count("*").cast("int").alias("n_years"), factors.alias("factors"))
        .select("*", posexplode("factors").alias("index", "factor"))
        .select(
            *_COUNTY_SERIES_KEYS,
            (col("index") + 1).alias("quarter"),
            "n_years",
            "factor",
        )
    )


def fill_quarter_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forward-fill gaps in each quarterly series with the last reported amount.

    Suppressed quarters also count as gaps. ``source_quarter`` is the quarter each amount came from.
    """
    facts = read_reported_facts(
        spark, input_dir, QUARTERLY, known=["naics", "period_start"]
    )
    latest_facts = get_max_row_per_key(
        facts,
        [*_LOCATION_SERIES_KEYS, quarter_number()],
        ranking=["loaded_at", "sales"],
    )
    series_window = Window.partitionBy(*_LOCATION_SERIES_KEYS).orderBy("quarter_no")
    fill_end = coalesce(lead("quarter_no").over(series_window) - 1, "quarter_no")
    return (
        latest_facts.withColumn("stands_until", fill_end)
        .withColumn("filled_no", explode(sequence("quarter_no", "stands_until")))
        .select(
            *_LOCATION_SERIES_KEYS,
            quarter_start("filled_no"),
            quarter_start().alias("source_quarter"),
            "sales",
        )
    )


def smooth_quarterly_sales(
    spark: SparkSession, input_dir: str, *, decay: float = 0.75
) -> DataFrame:
    """Apply exponential smoothing to each county and sector's quarterly sales.

    The previous smoothed value is weighted by ``decay`` per elapsed quarter, including gaps.
    """
    facts = read_facts(
        spark, input_dir, QUARTERLY, known=[*_COUNTY_SERIES_KEYS, "period_start"]
    )

    def smooth_point(previous: Column, point: Column) -> Column:
        weight = F.pow(decay, point["quarter_no"] - previous["quarter_no"])
        smoothed = weight * previous["smoothed"] + (1 - weight) * point["sales"]
        return point.withField("smoothed", smoothed)

    points = col("points")
    initial = points[0].withField("smoothed", points[0]["sales"].cast("double"))
    return (
        _build_quarterly_series(facts, _COUNTY_SERIES_KEYS)
        .select(
            *_COUNTY_SERIES_KEYS,
            inline(scan_left(drop_first(points, 1), initial, smooth_point)),
        )
        .select(*_COUNTY_SERIES_KEYS, quarter_start(), "sales", "smoothed")
    )


def flag_unusual_quarters(
    spark: SparkSession,
    input_dir: str,
    *,
    min_quarters: int = 12,
    max_distance: float = 6.0
) -> DataFrame:
    """Detect outliers in reported quarterly sales using the median absolute deviation (``mad``).

    An outlier is more than ``max_distance`` times ``mad`` from its series' median. Series shorter
    than ``min_quarters`` or with a ``mad`` of 0 are skipped.
    """
    facts = read_reported_facts(
        spark, input_dir, QUARTERLY, known=["naics", "period_start"]
    )
    amounts = col("points.sales")
    median = col("median")
    mad = col("mad")
    outliers = F.filter(
        "points", lambda point: F.abs(point["sales"] - median) > max_distance * mad
    )
    return (
        _build_quarterly_series(facts, _LOCATION_SERIES_KEYS)
        .filter(size("points") >= min_quarters)
        .withColumn("median", array_median(amounts))
        .withColumn(
            "mad", array_median(transform(amounts, lambda sales: F.abs(sales - median)))
        )
        .select(
            *_LOCATION_SERIES_KEYS, "median", "mad", inline(when(mad > 0, outliers))
        )
        .select(*_LOCATION_SERIES_KEYS, quarter_start(), "sales", "median", "mad")
    )


def _build_quarterly_series(
    facts: DataFrame, series_keys: tuple[str, ...]
) -> DataFrame:
    """Return one row per series, with its quarterly totals in time order as ``points``."""
    points = sort_array(collect_list(struct("quarter_no", "sales")))
    return (
        sum_sales_by(facts, *series_keys, quarter_number())
        .groupBy(*series_keys)
        .agg(points.alias("points"))
    )


def decline_streaks(
    spark: SparkSession, input_dir: str, *, min_years: int = 2
) -> DataFrame:
    """Find consecutive years of declining sales per location. A missing year ends a streak."""
    facts = read_facts(spark, input_dir, ANNUAL, known=["period_start"])
    year_window = Window.partitionBy("location_id").orderBy("year")
    return (
        sum_sales_by(facts, "location_id", calendar_year())
        .withColumn(
            "prior_sales", first("sales").over(year_window.rangeBetween(-1, -1))
        )
        .filter(col("sales") < col("prior_sales"))
        # Gaps and islands: year minus row number is constant within a streak.
        .withColumn("run", col("year") - row_number().over(year_window))
        .groupBy("location_id", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("prior_sales").alias("sales_before"),
            F.min("sales").alias("sales_after"),
        )
        .filter(col("last_year") - col("first_year") + 1 >= min_years)
        .drop("run")
    )


def fit_sales_trends(
    spark: SparkSession, input_dir: str, *, min_years: int = 3
) -> DataFrame:
    """Fit a constant growth rate to the annual sales of each location and sector.

    Uses log-linear least-squares regression on each year's latest reported amount.
    ``next_sales`` is the one-year-ahead forecast.
    """
    facts = read_reported_facts(
        spark, input_dir, ANNUAL, known=["naics", "period_start"]
    )
    latest_facts = get_max_row_per_key(
        facts, [*_LOCATION_SERIES_KEYS, calendar_year()], ranking=["loaded_at", "sales"]
    )
    slope = regr_slope(log("sales"), "year")
    next_log_sales = avg(log("sales")) + slope * (F.max("year") + 1 - avg("year"))
    return (
        latest_facts.filter(col("sales") > 0)
        .groupBy(*_LOCATION_SERIES_KEYS)
        .agg(
            count("*").cast("int").alias("n_years"),
            F.max("year").alias("last_year"),
            exp(slope).alias("growth_factor"),
            exp(next_log_sales).alias("next_sales"),
        )
        .filter(col("n_years") >= min_years)
    )

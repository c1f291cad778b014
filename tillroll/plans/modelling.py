"""Modelling jobs for forecasting, imputation, adjustment and county similarity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.periods import ANNUAL, GRAINS, QUARTERLY, calendar_year
from tillroll.models.balancing import balance_quarters
from tillroll.models.clustering import cluster_mixes
from tillroll.models.components import compute_principal_components
from tillroll.models.expected_sales import (
    predict_sales,
    build_location_baskets,
    fit_sector_effects,
)
from tillroll.models.forecast import evaluate_forecasts, forecast_quarterly_sales
from tillroll.models.imputation import evaluate_estimates, impute_figures
from tillroll.models.level_shifts import level_shifts
from tillroll.models.mixes import compute_sector_mixes
from tillroll.models.peers import find_nearest_peers
from tillroll.operators.totals import sum_sales_by
from tillroll.plans.inputs import read_facts, read_reported_facts
from tillroll.sources.workspace import (
    checkpoint_dataframe,
    resolve_output_folder,
    write_table,
)


def detect_level_shifts(
    spark: SparkSession,
    input_dir: str,
    *,
    min_factor: float = 1.25,
    min_score: float = 5.0,
    min_sector_series: int = 10,
    growth_limit: float = 0.5,
) -> DataFrame:
    """Detect permanent level shifts in a location's quarterly sales, e.g. after a boundary change.

    Trend, seasonality and general downturns are removed first. A shift must raise or lower the
    level by ``min_factor`` and reach ``min_score`` standard errors, given the location's noise.

    The baseline for a quarter is its sector's mean log growth. Sectors with fewer than
    ``min_sector_series`` series use the all-sector mean, so no location is compared with itself.
    Each series' contribution is clipped to ``growth_limit`` for robustness to spikes and shifts.

    Growth is measured year over year, so shifts in the first year of a series are not detected.
    Neither are shifts in its last two quarters.
    """
    facts = read_reported_facts(
        spark, input_dir, QUARTERLY, known=["naics", "period_start"]
    )
    return level_shifts(facts, min_factor, min_score, min_sector_series, growth_limit)


def balance_quarters_to_years(
    spark: SparkSession, input_dir: str, *, sweeps: int = 20
) -> DataFrame:
    """Reconcile each sector's quarters to its annual total, preserving the county's seasonality."""
    facts = read_facts(
        spark, input_dir, *GRAINS, known=["county_name", "naics", "period_start"]
    )
    return balance_quarters(facts, sweeps)


def expected_location_sales(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate expected sales per location and sector from location size and sector size.

    Sales above ``expected_sales`` indicate that a location draws trade from surrounding areas.
    Writes the fitted ``sector_effects``.
    """
    facts = read_reported_facts(
        spark, input_dir, ANNUAL, known=["naics", "period_start"]
    )
    sales = sum_sales_by(facts, calendar_year(), "location_id", "naics").filter(
        col("sales") > 0
    )
    baskets = checkpoint_dataframe(build_location_baskets(sales))
    effects = write_table(
        fit_sector_effects(baskets),
        f"{resolve_output_folder(spark, output_dir)}/sector_effects",
    )
    return predict_sales(baskets, effects)


def forecast_county_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2016,
) -> DataFrame:
    """Forecast each county's quarterly sales for ``year`` from prior years and evaluate the result.

    Writes ``forecasts``, and the model and baseline errors for that year to ``forecast_errors``.
    """
    folder = resolve_output_folder(spark, output_dir)
    facts = read_facts(
        spark, input_dir, QUARTERLY, known=["county_name", "period_start"]
    )
    forecasts = write_table(
        forecast_quarterly_sales(facts, year), f"{folder}/forecasts"
    )
    write_table(evaluate_forecasts(forecasts), f"{folder}/forecast_errors")
    return forecasts


def impute_suppressed_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    held_back_from: date = date(2016, 1, 1),
) -> DataFrame:
    """Impute suppressed amounts instead of treating them as zero, and evaluate the estimates.

    Reported amounts dated ``held_back_from`` or later form a holdout set: they are also estimated
    and have an ``actual``. Writes ``estimates``, and the model and baseline holdout errors to
    ``estimate_errors``.
    """
    folder = resolve_output_folder(spark, output_dir)
    facts = read_facts(spark, input_dir, *GRAINS, known=["naics", "period_start"])
    estimates = write_table(
        impute_figures(facts, held_back_from), f"{folder}/estimates"
    )
    write_table(evaluate_estimates(estimates), f"{folder}/estimate_errors")
    return estimates.drop("baseline")


def similar_counties(
    spark: SparkSession,
    input_dir: str,
    *,
    peers: int = 5,
    tolerance: float = 0.02,
    reach: float = 0.5,
) -> DataFrame:
    """Find each county's approximate nearest neighbours by sector mix.

    Nearly every ``similarity`` is within ``tolerance`` of that of the exact neighbour at the same
    rank. Setting ``reach`` to 1 is slower but guarantees this bound for every result.
    """
    return find_nearest_peers(_read_mixes(spark, input_dir), peers, tolerance, reach)


def cluster_counties(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 5,
) -> DataFrame:
    """Cluster counties by sector mix.

    Writes ``county_clusters``, and each cluster's mean sector shares to ``cluster_centres``.
    """
    folder = resolve_output_folder(spark, output_dir)
    assignments, centroids = cluster_mixes(_read_mixes(spark, input_dir), clusters)
    write_table(centroids, f"{folder}/cluster_centres")
    return write_table(assignments, f"{folder}/county_clusters")


def sector_mix_components(
    spark: SparkSession, input_dir: str, *, components: int = 3
) -> DataFrame:
    """Compute the principal components of the county sector mixes."""
    return compute_principal_components(_read_mixes(spark, input_dir), components)


def _read_mixes(spark: SparkSession, input_dir: str) -> DataFrame:
    facts = read_facts(spark, input_dir, ANNUAL, known=["county_name", "naics"])
    return compute_sector_mixes(facts.filter(col("sales") > 0))

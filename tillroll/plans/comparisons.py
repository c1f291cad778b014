"""Jobs that compare annual sales across counties, locations and sectors."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    first,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.amounts import safe_ratio, sum_where, widen_amount
from tillroll.functions.periods import ANNUAL, GRAINS, calendar_year
from tillroll.functions.places import is_county_marker
from tillroll.operators.distributions import (
    compute_concentration,
    compute_exact_quantiles,
    with_rank_and_cumulative_share,
)
from tillroll.operators.task_sizes import compute_task_count
from tillroll.operators.totals import sum_sales_by, sum_measures
from tillroll.plans.inputs import read_facts, read_reported_facts, hash_row_position

# Each cube task holds up to eight subtotals per input row.
CUBE_ROWS_PER_TASK = 200_000

_COUNTY_SECTOR_PERIOD_KEYS = ("county_name", "naics", "period_start")
_SECTOR_PERIOD_KEYS = ("naics", "period_start")


def sales_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Precompute annual totals for every combination of county, sector and year.

    A null key means "all". ``n_locations`` is an exact distinct count, so it is not additive.
    """
    facts = read_facts(spark, input_dir, ANNUAL, known=_COUNTY_SECTOR_PERIOD_KEYS)
    keys = ["county_name", "naics", "year"]
    measures = sum_measures("sales", "units")
    base_totals = facts.groupBy(
        "location_id", "county_name", "naics", calendar_year()
    ).agg(*measures)
    grouping_sets = (
        struct(
            *(
                when(lit(is_included), col(key)).alias(key)
                for key, is_included in zip(keys, mask)
            )
        )
        for mask in product([True, False], repeat=len(keys))
    )
    # Repartition by location first so the eight grouping sets aggregate without another shuffle.
    # Set the partition count explicitly, since Spark would size it on the unexpanded rows.
    n_partitions = compute_task_count(spark, facts.count(), CUBE_ROWS_PER_TASK)
    expanded = base_totals.repartition(n_partitions, "location_id").select(
        "location_id", inline(array(*grouping_sets)), "sales", "units"
    )
    location_totals = expanded.groupBy("location_id", *keys).agg(*measures)
    return location_totals.groupBy(*keys).agg(
        *measures, count("location_id").alias("n_locations")
    )


def sector_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each sector's share of a county's annual sales with its statewide share.

    A ``location_quotient`` above 1 indicates that the county specialises in the sector.
    """
    facts = read_facts(spark, input_dir, ANNUAL, known=_COUNTY_SECTOR_PERIOD_KEYS)
    county_sector_sales = sum_sales_by(facts, "county_name", calendar_year(), "naics")
    county_total = F.sum(widen_amount("sales")).over(
        Window.partitionBy("county_name", "year")
    )
    shares = county_sector_sales.join(
        _compute_state_totals(county_sector_sales), ["year", "naics"]
    ).select(
        *county_sector_sales.columns,
        safe_ratio("sales", county_total).alias("county_share"),
        safe_ratio("sector_total", "state_total").alias("state_share"),
    )
    return shares.withColumn(
        "location_quotient", safe_ratio("county_share", "state_share")
    )


def shift_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each county's growth into state growth, sector mix and local residual effects.

    The effects are the successive differences between ``prior_sales``, ``at_state_growth``,
    ``at_sector_growth`` and ``sales``. Only positive county-sector totals are included.
    """
    facts = read_facts(spark, input_dir, ANNUAL, known=_COUNTY_SECTOR_PERIOD_KEYS)
    county_sector_sales = sum_sales_by(
        facts, "county_name", calendar_year(), "naics"
    ).filter(col("sales") > 0)

    next_year_window = Window.partitionBy("naics").orderBy("year").rangeBetween(1, 1)
    next_year_total = zeroifnull(F.max("sector_total").over(next_year_window))
    sector_growth = _compute_state_totals(county_sector_sales).withColumn(
        "growth", safe_ratio(next_year_total, "sector_total")
    )
    county_totals = (
        # Every row has a match, but an inner join would add a null filter to only one side,
        # preventing the two sides from reusing a single scan of the facts.
        county_sector_sales.join(sector_growth, ["year", "naics"], "left")
        .groupBy("county_name", "year")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(col("sales") * col("growth")).alias("grown_by_sector"),
            F.max("state_total").alias("state_total"),
        )
    )

    prior_year_window = (
        Window.partitionBy("county_name").orderBy("year").rangeBetween(-1, -1)
    )
    prior_totals = first(struct("sales", "grown_by_sector", "state_total")).over(
        prior_year_window
    )
    at_state_growth = col("prior.sales") * safe_ratio(
        "state_total", "prior.state_total"
    )
    return (
        county_totals.withColumn("prior", prior_totals)
        .filter(col("prior").isNotNull())
        .select(
            "county_name",
            "year",
            col("prior.sales").alias("prior_sales"),
            at_state_growth.alias("at_state_growth"),
            col("prior.grown_by_sector").alias("at_sector_growth"),
            "sales",
        )
    )


def _compute_state_totals(county_sector_sales: DataFrame) -> DataFrame:
    """Compute ``sector_total`` per year and sector, along with each year's ``state_total``."""
    sector_totals = county_sector_sales.groupBy("year", "naics").agg(
        F.sum(widen_amount("sales")).alias("sector_total")
    )
    return sector_totals.withColumn(
        "state_total", F.sum("sector_total").over(Window.partitionBy("year"))
    )


def unincorporated_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each county's sales per period between its unincorporated area and its towns."""
    facts = read_facts(spark, input_dir, *GRAINS, known=["county_name", "period_start"])
    is_unincorporated = is_county_marker(col("location_name"))
    unincorporated_sales = zeroifnull(sum_where(is_unincorporated))
    return facts.groupBy("county_name", "datetyp", "period_start").agg(
        unincorporated_sales.alias("unincorporated_sales"),
        zeroifnull(sum_where(~is_unincorporated)).alias("town_sales"),
        safe_ratio(unincorporated_sales, F.sum("sales")).alias("share"),
    )


def top_locations_by_sector(
    spark: SparkSession, input_dir: str, *, places: int = 10
) -> DataFrame:
    """Return the top ``places`` locations by annual sales for each sector and year."""
    facts = read_facts(spark, input_dir, ANNUAL, known=_SECTOR_PERIOD_KEYS)
    # Spark pushes the rank limit below the shuffle, so no task processes an entire sector.
    rank_window = Window.partitionBy("year", "naics").orderBy(
        desc("sales"), "location_id"
    )
    return (
        sum_sales_by(facts, calendar_year(), "naics", "location_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select("year", "naics", "place", "location_id", "sales")
    )


def rank_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank counties by annual sales, with year-over-year rank change and cumulative share."""
    facts = read_facts(spark, input_dir, ANNUAL, known=["county_name", "period_start"])
    ranked = with_rank_and_cumulative_share(
        sum_sales_by(facts, calendar_year(), "county_name"), ["year"], "sales"
    )
    prior_year_window = (
        Window.partitionBy("county_name").orderBy("year").rangeBetween(-1, -1)
    )
    rank_change = (first("place").over(prior_year_window) - col("place")).alias(
        "places_gained"
    )
    return ranked.select(
        "year", "county_name", "sales", "place", rank_change, "cumulative_share"
    )


def sector_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each sector's annual sales concentration across locations with positive sales."""
    facts = read_facts(spark, input_dir, ANNUAL, known=_SECTOR_PERIOD_KEYS)
    location_sales = sum_sales_by(
        facts, calendar_year(), "naics", "location_id"
    ).filter(col("sales") > 0)
    metrics = compute_concentration(
        location_sales, ["year", "naics"], "sales", tie_breaker="location_id"
    )
    return metrics.withColumnRenamed("n", "n_locations")


def sales_per_unit_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quartiles of reported annual sales per filer, by sector and year."""
    facts = read_reported_facts(spark, input_dir, ANNUAL, known=_SECTOR_PERIOD_KEYS)
    sales_per_unit = facts.filter(col("units") > 0).select(
        calendar_year(),
        "naics",
        (col("sales") / col("units")).alias("per_unit"),
        hash_row_position().alias("copy"),
    )
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    result = compute_exact_quantiles(
        sales_per_unit, ["year", "naics"], "per_unit", quartiles, tie_breaker="copy"
    )
    return result.withColumnRenamed("n", "n_values")

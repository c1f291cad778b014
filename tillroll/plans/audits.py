"""Data quality audits that reconcile totals and detect missing or misassigned data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    lower,
    min_by,
    regexp_replace,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.amounts import safe_ratio, sum_where
from tillroll.functions.periods import (
    ANNUAL,
    EXTRA_PERIODS,
    GRAINS,
    YEARS,
    calendar_year,
    build_period_tokens,
)
from tillroll.functions.places import is_statewide, opened_county
from tillroll.operators.counties import assign_report_counties
from tillroll.operators.coverage import missing_periods
from tillroll.operators.facts import latest_figures, filter_location_rows
from tillroll.operators.forms import (
    FIRST_LOCATION_POS,
    LAST_LOCATION_POS,
    extract_location_options,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.reports import is_loaded
from tillroll.operators.rows import all_not_null
from tillroll.operators.sectors import with_labels
from tillroll.operators.totals import sum_sales_by
from tillroll.plans.inputs import read_facts, read_parsed_reports, read_sectors
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_documents, read_table
from tillroll.sources.workspace import checkpoint_dataframe, measured

_PERIOD_SECTOR_KEYS = ("datetyp", "date", "naics")


def reconcile_statewide_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the source's Statewide reports against the sum of the location reports.

    ``gap`` is the amount suppressed or missing. Reports are deduplicated to their latest fetch.
    """
    figures = latest_figures(read_table(spark, input_dir, "slice_rows"))
    return _reconcile_statewide_sales(figures, _PERIOD_SECTOR_KEYS)


def allocate_withheld_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate the gap between each Statewide report and its locations to their suppressed cells.

    A run is a sequence of reports ending in a Statewide report, whose position is the ``run_seq``.
    The gap for each run, period and sector is split across its suppressed cells, weighted by filer
    count (minimum 1), so that a run's county totals can be reconciled to its state total.

    ``allocated_sales`` is null if there is no Statewide value, and 0 if the gap is not positive.
    ``n_lost_rows`` counts rows with an invalid measure in the same run, period and sector. If it is
    nonzero, the gap also includes those rows' sales and the allocation is overstated.
    """
    raw_rows = read_table(spark, input_dir, "slice_rows")
    reports = checkpoint_dataframe(
        raw_rows.select("location_seq", "location_id", "location_name").distinct()
    )
    report_lookup = _assign_runs(reports).join(
        assign_report_counties(filter_location_rows(reports)), "location_seq", "left"
    )
    figures = latest_figures(raw_rows, keep_invalid=True)
    figures = checkpoint_dataframe(
        figures.join(measured(report_lookup), "location_seq")
    )

    is_invalid = col("sales").isNull()
    is_suppressed = col("is_suppressed") & ~is_invalid & ~is_statewide()
    filer_weight = greatest("units", lit(1))
    group_keys = ["run_seq", *_PERIOD_SECTOR_KEYS]
    gaps = _reconcile_statewide_sales(
        figures,
        group_keys,
        sum_where(is_suppressed, filer_weight).alias("withheld_filers"),
        count_if(is_invalid & ~is_statewide()).alias("n_lost_rows"),
    )
    allocatable_sales = when(col("gap") < 0, 0).otherwise(col("gap"))
    return lookup_join(figures.filter(is_suppressed), gaps, group_keys, "left").select(
        "location_seq",
        "row_pos",
        "location_id",
        "county_name",
        *group_keys,
        (allocatable_sales * safe_ratio(filer_weight, "withheld_filers")).alias(
            "allocated_sales"
        ),
        "n_lost_rows",
    )


def _assign_runs(reports: DataFrame) -> DataFrame:
    """Map each ``location_seq`` to the ``run_seq`` of the first Statewide report at or after it."""
    run_end_seq = F.max(when(is_statewide(), col("location_seq"))).alias("closing")
    window = RangeWindow(
        reports.groupBy("location_seq").agg(run_end_seq), [desc("location_seq")]
    )
    return window.select(
        "location_seq", window.fill_forward(col("closing")).alias("run_seq")
    )


def _reconcile_statewide_sales(
    figures: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_state = is_statewide()
    return figures.groupBy(*keys).agg(
        sum_where(is_state).alias("reported_sales"),
        sum_where(~is_state).alias("location_sales"),
        (sum_where(is_state) - sum_where(~is_state)).alias("gap"),
        count_if(~is_state & col("is_suppressed")).alias("n_withheld"),
        *extra_aggs,
    )


def reconcile_quarters_with_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each county's four quarters against its separately reported annual total."""
    facts = read_facts(spark, input_dir, *GRAINS, known=["county_name", "period_start"])
    is_annual = col("datetyp") == ANNUAL
    quarter_bit = when(is_annual, 0).otherwise(
        expr("shiftleft(1, quarter(period_start))")
    )
    n_quarters = bit_count(bit_or(quarter_bit))
    units_ratio = try_divide(
        sum_where(~is_annual, "units"), sum_where(is_annual, "units")
    )
    return facts.groupBy("county_name", calendar_year()).agg(
        sum_where(is_annual).alias("annual_sales"),
        sum_where(~is_annual).alias("quarterly_sales"),
        n_quarters.alias("n_quarters"),
        when(n_quarters == 4, sum_where(~is_annual) - sum_where(is_annual)).alias(
            "gap"
        ),
        when(n_quarters == 4, units_ratio).alias("units_ratio"),
    )


def reconcile_export_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down the sales excluded from exports because of a missing county or unknown sector."""
    facts = read_facts(spark, input_dir, *GRAINS, known=["period_start"])
    period_keys = ["datetyp", "period_start"]
    totals = sum_sales_by(
        facts, *period_keys, "naics", all_not_null("county_name").alias("has_county")
    )
    has_county = col("has_county")
    has_label = all_not_null("short_names")
    return (
        with_labels(totals, read_sectors(spark, input_dir))
        .groupBy(*period_keys)
        .agg(
            F.sum("sales").alias("all_sales"),
            zeroifnull(sum_where(~has_county)).alias("no_county_sales"),
            zeroifnull(sum_where(has_county & ~has_label)).alias("no_sector_sales"),
            zeroifnull(sum_where(has_county & has_label)).alias("labelled_sales"),
        )
    )


def suppression_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rate of suppressed values, which count as zero and so understate totals."""
    facts = read_facts(spark, input_dir, *GRAINS, known=["county_name", "naics"])
    affected_location = when(col("is_suppressed"), col("location_id"))
    return facts.groupBy("county_name", "naics", "datetyp").agg(
        count("*").alias("n_rows"),
        count_if("is_suppressed").alias("n_suppressed"),
        (count_if("is_suppressed") / count("*")).alias("suppressed_share"),
        count_distinct(affected_location).alias("n_locations_affected"),
    )


def find_missing_periods(
    spark: SparkSession,
    input_dir: str,
    *,
    years: Sequence[int] = YEARS,
    extra_periods: Sequence[str] = EXTRA_PERIODS,
) -> DataFrame:
    """List the requested periods for which a location has no data.

    ``is_interior`` distinguishes a gap within a series from a late start or an early end.
    """
    return missing_periods(
        read_facts(spark, input_dir), build_period_tokens(years, extra_periods)
    )


def find_county_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find case and whitespace variants of a county name that split its totals.

    ``usual_name`` is the most frequent variant; ties go to the name that sorts last.
    """
    variants = checkpoint_dataframe(
        read_facts(spark, input_dir, known=["county_name"])
        .groupBy("county_name")
        .agg(count("*").alias("n_rows"), F.sum("sales").alias("sales"))
        .withColumn("plain_name", lower(regexp_replace("county_name", r"[\s\h]+", "")))
    )
    canonical_names = variants.groupBy("plain_name").agg(
        F.max(struct("n_rows", "county_name"))["county_name"].alias("usual_name")
    )
    return (
        lookup_join(variants, canonical_names, ["plain_name"], "inner")
        .filter(col("county_name") != col("usual_name"))
        .select("county_name", "usual_name", "n_rows", "sales")
    )


def find_misassigned_locations(
    spark: SparkSession,
    input_dir: str,
    *,
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """Find towns assigned to the wrong county because their county's first report never loaded.

    The forms list every county marker, so their order determines the expected county. The order of
    the loaded pages determines the county actually assigned to the facts.
    """
    forms = read_documents(spark, input_dir, "form_pages")
    pages = read_parsed_reports(spark, input_dir).filter(is_loaded() & ~is_statewide())
    listed_locations, loaded_locations = run_concurrently(
        spark,
        lambda: _assign_counties(
            extract_location_options(forms, first_pos, last_pos), ["page_id", "pos"]
        ),
        lambda: _assign_counties(pages, ["location_seq", "page_id"]),
    )
    expected_counties = listed_locations.groupBy("location_id").agg(
        min_by("county", struct("page_id", "pos")).alias("listed_county")
    )
    return (
        lookup_join(loaded_locations, expected_counties, ["location_id"], "inner")
        .filter(~col("county").eqNullSafe(col("listed_county")))
        .select(
            "page_id",
            "location_id",
            "listed_county",
            col("county").alias("loaded_county"),
        )
    )


def _assign_counties(locations: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Sorting samples its input first, so checkpoint to avoid parsing the pages twice.
    location_names = checkpoint_dataframe(
        locations.select(*order_by, "location_id", "location_name")
    )
    window = RangeWindow(location_names, order_by)
    county = window.fill_forward(opened_county(col("location_name")))
    return window.select(*order_by, "location_id", county.alias("county"))

"""Jobs that build chart data from wide sheets: stacked segments, axes, captions and geography menu.

Single-sheet jobs read the manually edited sheet in the input directory by default. If ``csv_dir``
is set (e.g. to an export's ``wide`` directory), its files are read in name order as one sheet.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, date_format, sort_array

from tillroll.functions.amounts import sum_where
from tillroll.functions.captions import axis_caption, segment_caption
from tillroll.functions.places import is_statewide
from tillroll.operators.charting import collect_sorted_points
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.rows import all_not_null
from tillroll.operators.stacking import (
    build_bars_from_files,
    compute_stack_max,
    build_bars_from_sheet,
    build_bars_from_sheet_parts,
    explode_stack_segments,
)
from tillroll.plans.inputs import read_csv_documents
from tillroll.sources.documents import read_csv_folder
from tillroll.sources.tables import read_table

DEFAULT_GEOGRAPHY = "Orvenmark County"

_SEGMENT_FIELDS = ("z", "y", "y0", "y1")


def stack_chart_files(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Read wide CSV files with unknown headers and stack their series for every geography.

    Reads ``csv_dir`` if set, otherwise the input table. Each file has date and geography columns
    followed by its own series. Missing cells get height 0; non-numeric cells get a null height.
    """
    files = read_csv_documents(spark, input_dir, "chart_files", "file_id", csv_dir)
    segments = explode_stack_segments(build_bars_from_files(files))
    return segments.select(
        "file_id", "record_no", "series_idx", "county", "x", *_SEGMENT_FIELDS
    )


def stacked_series(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Explode each row of the wide sheet into stacked segments, for all geographies."""
    segments = explode_stack_segments(_read_bars(spark, input_dir, csv_dir))
    return segments.select("line_no", "series_idx", "county", "x", *_SEGMENT_FIELDS)


def geography_chart(
    spark: SparkSession,
    input_dir: str,
    *,
    geography: str = DEFAULT_GEOGRAPHY,
    csv_dir: str | None = None,
) -> DataFrame:
    """Return one geography's stacked bars in date order, without merging rows that share a date."""
    is_selected = (col("county") == geography) & all_not_null("x")
    bars = _read_bars(spark, input_dir, csv_dir).filter(is_selected)
    window = RangeWindow(bars, order_by=["x", "line_no"])
    segments = explode_stack_segments(
        window.select("*", window.position().cast("int").alias("bar_pos"))
    )
    year_label = date_format("x", "yyyy").alias("year_label")
    return segments.select(
        "bar_pos", "series_idx", "line_no", "x", year_label, *_SEGMENT_FIELDS
    )


def nest_series(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Collect the points of each geography and series into a date-sorted array for charting."""
    segments = explode_stack_segments(
        _read_bars(spark, input_dir, csv_dir).filter(all_not_null("county", "x"))
    )
    return segments.groupBy("county", "z", "series_idx").agg(
        collect_sorted_points("y", "y0")
    )


def list_geographies(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """List the geographies of the wide sheet in order of first appearance, for the menu."""
    bars = _read_bars(spark, input_dir, csv_dir).filter(all_not_null("county"))
    geographies = bars.groupBy("county").agg(F.min("line_no").alias("first_line_no"))
    window = RangeWindow(geographies, order_by=["first_line_no"])
    return window.select("*", window.position().alias("menu_pos"))


def chart_axes(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Compute the x-axis dates and y-axis maximum for each geography."""
    bars = _read_bars(spark, input_dir, csv_dir).filter(all_not_null("county", "x"))
    y_max = F.max(compute_stack_max(col("values"))).alias("y_max")
    # collect_set is bounded because two-digit years limit the dates to one century.
    axes = bars.groupBy("county").agg(
        sort_array(collect_set("x")).alias("dates"), y_max
    )
    return axes.withColumn("y_max_label", axis_caption(col("y_max")))


def label_segments(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Format each chart segment's caption in whole billions and in whole millions."""
    return explode_stack_segments(_read_bars(spark, input_dir, csv_dir)).select(
        "line_no",
        "series_idx",
        "county",
        segment_caption(col("z"), col("y"), "B").alias("in_billions"),
        segment_caption(col("z"), col("y"), "M").alias("in_millions"),
    )


def reconcile_sheet_totals(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Reconcile the manually edited sheet's Statewide rows against the sum of its county rows.

    Duplicate rows are included, matching the chart. ``n_unreadable`` counts the non-numeric cells
    across both Statewide and county rows.
    """
    segments = explode_stack_segments(
        _read_bars(spark, input_dir, csv_dir).filter(all_not_null("county", "x"))
    )
    statewide_sales = sum_where(is_statewide("county"), "y")
    county_sales = sum_where(~is_statewide("county"), "y")
    return segments.groupBy("x", "series_idx", "z").agg(
        statewide_sales.alias("statewide_sales"),
        county_sales.alias("county_sales"),
        (statewide_sales - county_sales).alias("gap"),
        count_if(col("y").isNull()).alias("n_unreadable"),
    )


def _read_bars(spark: SparkSession, input_dir: str, csv_dir: str | None) -> DataFrame:
    if csv_dir:
        return build_bars_from_sheet_parts(read_csv_folder(spark, csv_dir, "file_id"))
    return build_bars_from_sheet(read_table(spark, input_dir, "wide_rows"))

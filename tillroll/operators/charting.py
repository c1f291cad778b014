"""Build the data a page needs to render a geography's stacked chart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform, when

from tillroll.functions.captions import axis_caption, segment_caption
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.rows import all_not_null
from tillroll.operators.stacking import compute_stack_max, explode_stack_segments
from tillroll.sources.workspace import checkpoint_dataframe


def collect_sorted_points(*fields: Column | str) -> Column:
    """Collect a group's segments as structs of ``x`` and ``fields``, sorted by date, then line."""
    sorted_points = sort_array(collect_list(struct("x", "line_no", *fields)))
    return transform(sorted_points, lambda point: point.dropFields("line_no")).alias(
        "points"
    )


def build_chart_series(bars: DataFrame, geography: str | None = None) -> DataFrame:
    """Aggregate bars into one row per sheet (``file_id``), geography and series.

    A geography's position in the sheet's menu is set by its first line, dated or not. Lines with
    a null date or geography produce no points.
    """
    # Wrap the sheet id in a struct to make the join key null-safe.
    sheet = struct("file_id").alias("sheet")
    chart_keys = ["sheet", "county"]
    bars = checkpoint_dataframe(
        bars.filter(all_not_null("county")).select("*", sheet).drop("file_id")
    )

    y_max = F.max(when(all_not_null("x"), compute_stack_max(col("values")))).alias(
        "y_max"
    )
    geographies = bars.groupBy(*chart_keys).agg(
        F.min("line_no").alias("first_line_no"), y_max
    )
    menu_window = RangeWindow(
        geographies, order_by=["first_line_no"], partition_by=["sheet"]
    )
    geographies = menu_window.select(
        *chart_keys, "y_max", menu_window.position().alias("menu_pos")
    )

    plotted_bars = bars.filter(all_not_null("x"))
    if geography is not None:
        plotted_bars = plotted_bars.filter(col("county") == geography)
    caption = segment_caption(col("z"), col("y")).alias("caption")
    series = explode_stack_segments(plotted_bars).groupBy(
        *chart_keys, "series_idx", "z"
    )
    return (
        series.agg(collect_sorted_points("y", "y0", caption))
        .join(geographies, chart_keys)
        .select(
            "sheet.file_id",
            "county",
            "series_idx",
            "menu_pos",
            "z",
            "points",
            "y_max",
            axis_caption(col("y_max")).alias("y_max_label"),
        )
    )

"""Assign each location the county of the nearest anchor at or before it in list order.

The global forward fill runs over a summary with one row per report or chunk, never over the rows
themselves. All functions expect cleaned names, and no ``Statewide`` rows: that report comes
last, so it would be assigned to the last county and double the state's total.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, max_by, when

from tillroll.functions.places import opened_county
from tillroll.operators.ordering import RangeWindow

CHUNK_ROWS = 50_000


def assign_report_counties(df: DataFrame) -> DataFrame:
    """Return ``location_seq, county_name``. Anchors at the same position resolve to the max name."""
    anchor_county = F.max(opened_county(col("location_name")))
    reports = (
        df.select("location_seq", "location_name")
        .distinct()
        .groupBy("location_seq")
        .agg(anchor_county.alias("opened"))
    )
    window = RangeWindow(reports, order_by=["location_seq"])
    return window.select(
        "location_seq", window.fill_forward(col("opened")).alias("county_name")
    )


def with_counties_by_location_seq(locations: DataFrame) -> DataFrame:
    """Add ``county_name`` to a DataFrame with exactly one row per ``location_seq``."""
    window = RangeWindow(locations, order_by=["location_seq"])
    county = window.fill_forward(opened_county(col("location_name")))
    return window.select("*", county.alias("county_name"))


def with_counties_by_record(
    records: DataFrame, stretch_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Add ``county_name`` to records ordered only by ``slice_no, record_no``.

    Files are split into chunks of at most ``stretch_rows`` records. Each is forward-filled
    independently, starting from the last county of the preceding chunks.
    """
    chunk_keys = ["slice_no", "stretch_no"]
    chunked = records.withColumn("stretch_no", floor(col("record_no") / stretch_rows))
    anchor_county = opened_county(col("location_name"))
    last_county = max_by(
        anchor_county, when(anchor_county.isNotNull(), col("record_no"))
    )
    summary_window = RangeWindow(
        chunked.groupBy(*chunk_keys).agg(last_county.alias("last")), order_by=chunk_keys
    )
    previous_county = summary_window.fill_forward(
        col("last"), include_current=False
    ).alias("left_open")

    chunk_window = Window.partitionBy(*chunk_keys).orderBy("record_no")
    county = coalesce(
        last(anchor_county, ignorenulls=True).over(chunk_window), "left_open"
    )
    joined = chunked.join(
        summary_window.select(*chunk_keys, previous_county), chunk_keys, "left"
    )
    return joined.select(*records.columns, county.alias("county_name"))

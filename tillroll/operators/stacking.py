"""Compute the data for stacked bar charts.

A *bar* is a row with a geography (``county``), a date (``x``), the names of its ``series`` and
their ``values``. Stacking is computed within each row, so it needs no shuffle or window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    size,
    transform,
    zeroifnull,
    zip_with,
)

from tillroll.functions.amounts import parse_chart_value
from tillroll.functions.arrays import scan_left
from tillroll.functions.periods import parse_sheet_date
from tillroll.operators.csv_documents import parse_file_records
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.reshape import WIDE_KEYS, pivot_by_label, pack_series
from tillroll.sources.workspace import checkpoint_dataframe


def build_bars_from_sheet(sheet_df: DataFrame) -> DataFrame:
    """Build one bar per row of a text sheet (``line_no, year_text, county``, then the series)."""
    return pack_series(sheet_df, n_keys=3).select(
        "line_no",
        "county",
        parse_sheet_date(col("year_text")).alias("x"),
        "series",
        transform("cells", parse_chart_value).alias("values"),
    )


def build_bars_from_files(files_df: DataFrame) -> DataFrame:
    """Build one bar per record of wide CSV files, taking series names from each file's header."""
    n_keys = len(WIDE_KEYS)
    series_names = F.slice("header", n_keys + 1, size("header"))
    cells = transform(series_names, lambda _, i: get("fields", i + n_keys))
    return parse_file_records(files_df).select(
        "file_id",
        "record_no",
        nullif(get("fields", 1), lit("")).alias("county"),
        parse_sheet_date(get("fields", 0)).alias("x"),
        series_names.alias("series"),
        transform(cells, parse_chart_value).alias("values"),
    )


def build_bars_from_sheet_parts(files_df: DataFrame) -> DataFrame:
    """Build `build_bars_from_sheet` output from a sheet's CSV part files, numbering lines from 1."""
    window = RangeWindow(
        checkpoint_dataframe(build_bars_from_files(files_df)),
        order_by=["file_id", "record_no"],
    )
    line_no = (window.position() + 1).alias("line_no")
    return window.select(line_no, "county", "x", "series", "values")


def build_bars_from_totals(totals_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build one bar per geography and date using `pivot_by_label`, filling missing sales with 0."""
    wide_df = pivot_by_label(totals_df, col("date"), labels).toDF(
        "x", "county", *labels
    )
    values = transform(
        col("cells").cast("array<double>"), lambda sales: zeroifnull(sales)
    )
    return pack_series(wide_df).select("county", "x", "series", values.alias("values"))


def compute_stack_max(values: Column) -> Column:
    """Return a bar's highest point, which may not be its last segment's top if values are negative."""
    return array_max(zip_with(compute_baselines(values), values, lambda y0, y: y0 + y))


def compute_baselines(values: Column) -> Column:
    """Return the prefix sum before each value, then the total. Negatives subtract; nulls add 0."""
    return scan_left(values, lit(0.0), lambda acc, y: acc + coalesce(y, lit(0.0)))


def explode_stack_segments(bars_df: DataFrame) -> DataFrame:
    """Explode bars into one segment per series: ``series_idx``, name ``z``, height ``y``, ``y0, y1``."""
    keys = bars_df.drop("series", "values").columns
    segments = arrays_zip(
        col("series").alias("z"),
        col("values").alias("y"),
        F.slice(compute_baselines(col("values")), 1, size("values")).alias("y0"),
    )
    return (
        bars_df.select(*keys, posexplode(segments).alias("series_idx", "segment"))
        .select(*keys, "series_idx", "segment.*")
        .withColumn("y1", col("y0") + col("y"))
    )

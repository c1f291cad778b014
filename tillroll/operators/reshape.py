"""Pivot and unpivot between long totals and wide chart tables: two keys, then one column per series.

Labels may contain dots or backticks, or differ only in case, so series columns are referenced by
position and renamed in the last step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, coalesce, col, lit, posexplode

from tillroll.functions.amounts import sum_where
from tillroll.functions.arrays import nested_literal
from tillroll.functions.periods import format_sheet_date
from tillroll.functions.places import STATEWIDE, is_statewide

WIDE_KEYS = ("year", "county")


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    column_names: Mapping[int | str, str],
    agg_expr: Column,
) -> DataFrame:
    """Pivot an aggregate into one column per entry of ``column_names``; null where no rows match.

    ``column_names`` maps values of ``pivot_col`` to output names. Unmapped values are ignored.
    """
    pivot_pos = array_position(lit(list(column_names)), col(pivot_col))
    filtered_df = df.filter(col(pivot_col).isin(*column_names)).withColumn(
        "place", pivot_pos
    )
    wide_df = (
        filtered_df.groupBy(*keys)
        .pivot("place", list(range(1, len(column_names) + 1)))
        .agg(agg_expr)
    )
    return wide_df.toDF(*keys, *column_names.values())


def collect_distinct_labels(totals_df: DataFrame) -> list[str]:
    """Collect distinct labels in code point (stacking) order. The sector lookup has at most 100."""
    labels_df = (
        totals_df.filter(~is_statewide("county_name")).select("short_names").distinct()
    )
    return sorted(label for (label,) in labels_df.collect())


def pivot_by_label(
    totals_df: DataFrame, period: Column, labels: Sequence[str]
) -> DataFrame:
    """Pivot sales by label per ``period`` and ``county``, with Statewide, in one aggregation.

    Input counties named like the Statewide subtotal are excluded. Labels with no rows are null.
    """
    counties_df = totals_df.filter(~is_statewide("county_name")).withColumn(
        "period", period
    )
    keys = ["period", "county_name"]
    label_sums = [
        sum_where(col("short_names") == label).alias(f"series_{i}")
        for i, label in enumerate(labels)
    ]
    county = coalesce("county_name", lit(STATEWIDE)).alias("county")
    return (
        counties_df.groupingSets([keys, keys[:1]], *keys)
        .agg(county, *label_sums)
        .drop("county_name")
    )


def build_wide_table(totals_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot sales by county, label and date into one row per year and geography, in that order."""
    wide_df = pivot_by_label(totals_df, format_sheet_date("date"), labels)
    return wide_df.orderBy("period", "county").toDF(*WIDE_KEYS, *labels)


def pack_series(wide_df: DataFrame, n_keys: int = len(WIDE_KEYS)) -> DataFrame:
    """Pack columns after the first ``n_keys`` into name (``series``) and value (``cells``) arrays."""
    keys = wide_df.columns[:n_keys]
    series_names = wide_df.columns[n_keys:]
    renamed_df = _rename_series_by_position(wide_df, n_keys)
    return renamed_df.select(
        *keys,
        nested_literal(series_names, "array<string>").alias("series"),
        array(*renamed_df.columns[n_keys:]).alias("cells"),
    )


def unpivot_wide_table(wide_df: DataFrame) -> DataFrame:
    """Unpivot `build_wide_table` output to one row per input row and label, including nulls."""
    exploded_df = pack_series(wide_df).select(
        "*", posexplode("cells").alias("series_idx", "sales")
    )
    label = col("series")[col("series_idx")]
    return exploded_df.select(
        *WIDE_KEYS, label.alias("label"), "series_idx", col("sales").cast("double")
    )


def _rename_series_by_position(wide_df: DataFrame, n_keys: int) -> DataFrame:
    n_series = len(wide_df.columns) - n_keys
    return wide_df.toDF(
        *wide_df.columns[:n_keys], *(f"series_{i}" for i in range(n_series))
    )

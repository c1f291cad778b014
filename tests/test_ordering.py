"""Tests that RangeWindow matches Spark's native window while splitting groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.comparing import collect_sorted_rows
from tillroll.operators.counties import with_counties_by_record
from tillroll.operators.ordering import RangeWindow
from tillroll.session import session_settings


@pytest.fixture
def rows(spark, as_if_large):
    """Yield a skewed DataFrame where two thirds of the rows share a key and most labels are null."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield spark.range(600).selectExpr(
            "id",
            "if(id % 3 > 0, 2, nullif(id % 5, 0)) AS key",
            "if(id % 211 = 50, 'label ' || id, NULL) AS label",
            "nullif(id % 7, 1) - 3 AS amount",
            "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2018-01-01') AS moment",
        )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_functions_match_native_window(rows, partition_by):
    label = col("label")
    amount = col("amount")
    timestamp = col("moment")
    range_window = RangeWindow(rows, [desc("id")], partition_by)
    actual_df = range_window.select(
        "id",
        range_window.position(),
        range_window.running_sum(amount),
        range_window.fill_forward(label),
        range_window.fill_forward(label, include_current=False),
        range_window.lag(amount),
        range_window.lead(timestamp),
    )
    native_window = Window.partitionBy(*partition_by).orderBy(desc("id"))
    expected_df = rows.select(
        "id",
        row_number().over(native_window) - 1,
        zeroifnull(F.sum(amount).over(native_window)),
        last(label, True).over(native_window),
        last(label, True).over(
            native_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lag(amount).over(native_window),
        lead(timestamp).over(native_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_skewed_group_is_split_across_partitions(rows):
    range_window = RangeWindow(rows, ["id"], ["key"])
    partition_sizes_df = (
        range_window.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 100


def test_empty_input_returns_no_rows(rows):
    range_window = RangeWindow(rows.filter("id < 0"), ["id"])
    assert range_window.select("*", range_window.position()).collect() == []


def test_counties_are_forward_filled_across_chunks_and_files(spark, as_if_large):
    anchor_ids = [7, 8, 31, 140]
    location_name = when(
        col("id").isin(anchor_ids), concat(lit("Unincorporated "), "id")
    )
    records_df = spark.range(160).selectExpr(
        "id", "id div 40 AS slice_no", "id % 40 AS record_no"
    )
    filled_df = with_counties_by_record(
        records_df.withColumn("location_name", location_name), stretch_rows=6
    )
    assert collect_sorted_rows(filled_df, "id", "county_name") == [
        (
            n,
            next(
                (
                    str(anchor_id)
                    for anchor_id in reversed(anchor_ids)
                    if anchor_id <= n
                ),
                None,
            ),
        )
        for n in range(160)
    ]

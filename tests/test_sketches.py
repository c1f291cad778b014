"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
from pyspark.sql import functions as F
from tests.comparing import run_sql
from tillroll.operators.heavy_hitters import compute_sales_lower_bounds


def sql_rows(sql: str, input_dir) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, input_dir).to_pylist()]


def test_error_bounds_hold_with_more_locations_than_counters(spark):
    facts = spark.range(120_000, numPartitions=2).selectExpr(
        "int(id % 2) AS naics",
        "string(if(id % 5 = 0, id % 7, id % 9001)) AS location_id",
        "1 + id % 13 AS sales",
    )
    exact = facts.groupBy("naics", "location_id").agg(
        F.sum("sales").alias("true_sales")
    )
    lower_bounds = compute_sales_lower_bounds(facts, counters=100, fold_rows=20_000)
    joined = exact.join(lower_bounds, ["naics", "location_id"], "left").toPandas()
    for _, sector in joined.groupby("naics"):
        assert 0 < sector["sales"].count() <= 2 * 100
        undercount = sector["true_sales"] - sector["sales"].fillna(0)
        assert undercount.between(0, sector["true_sales"].sum() / 101).all()

"""Window functions over a whole table, or over groups too large for one task."""

import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tillroll.functions.arrays import nested_literal
from tillroll.sources.workspace import checkpoint_dataframe

# Spark numbers part files with five digits; with more ranges, file name and row order would differ.
MAX_RANGES = 100_000

_RANGE_COLUMN = "_range"
_ROW_COLUMN = "_row_in_range"
_ROW_MASK = 2**33 - 1
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangeWindow:
    """An ordered window whose partitions may span any number of tasks.

    Spark's built-in window runs each partition in one task, or the whole table if unpartitioned.
    This class range-partitions the rows into roughly equal sorted ranges, splitting large groups.
    Each function is evaluated within a range and combined with the carry-over from other ranges.
    This requires one summary row per range, which is the only data collected to the driver.

    The methods return columns for `select`::

        window = RangeWindow(totals_df, order_by=[F.desc("sales")], partition_by=["year"])
        window.select("year", "sales", window.running_sum(F.col("sales")).alias("running_total"))

    Rows that tie on every sort key share a range, so the ordering should be close to unique.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        partition_by: Sequence[str] = (),
    ):
        sort_keys = [*partition_by, *order_by]
        if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_RANGES:
            partitioned_df = df.repartitionByRange(MAX_RANGES, *sort_keys)
        else:
            partitioned_df = df.repartitionByRange(*sort_keys)
        position_cols = {
            _RANGE_COLUMN: spark_partition_id(),
            _ROW_COLUMN: monotonically_increasing_id().bitwiseAND(_ROW_MASK),
        }
        # Range bounds are sampled, so without a checkpoint rows could change range on recomputation.
        self._rows = checkpoint_dataframe(
            partitioned_df.sortWithinPartitions(*sort_keys).withColumns(position_cols)
        )
        self._partition_by = partition_by
        self._group = struct(*partition_by) if partition_by else lit(True)
        self._local = Window.partitionBy(_RANGE_COLUMN, *partition_by).orderBy(
            _ROW_COLUMN
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select input columns and expressions built from this window's functions."""
        return self._rows.select(*columns).drop(_RANGE_COLUMN, _ROW_COLUMN)

    def position(self) -> Column:
        """Return the zero-based row number. If unpartitioned, it preserves order with no shuffle."""
        local_pos = (
            row_number().over(self._local) - 1
            if self._partition_by
            else col(_ROW_COLUMN)
        )
        return local_pos + coalesce(self._carried(count("*"), _add), lit(0))

    def running_sum(self, amount: Column) -> Column:
        """Return the cumulative sum through the current row, treating nulls as 0."""
        amount = coalesce(amount, lit(0))
        local_sum = F.sum(amount).over(
            self._local.rowsBetween(Window.unboundedPreceding, 0)
        )
        return local_sum + coalesce(self._carried(F.sum(amount), _add), lit(0))

    def fill_forward(self, value: Column, include_current: bool = True) -> Column:
        """Return the last non-null value up to the current row, inclusive if ``include_current``."""
        window_spec = self._local.rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        last_non_null = max_by(value, when(value.isNotNull(), col(_ROW_COLUMN)))
        carry = self._carried(
            last_non_null, lambda old, new: old if new is None else new
        )
        return coalesce(last(value, ignorenulls=True).over(window_spec), carry)

    def lag(self, value: Column) -> Column:
        """Return the value from the previous row."""
        carry = self._carried(max_by(value, _ROW_COLUMN), _take_last)
        is_first = F.lag(_ROW_COLUMN).over(self._local).isNull()
        return when(is_first, carry).otherwise(F.lag(value).over(self._local))

    def lead(self, value: Column) -> Column:
        """Return the value from the next row."""
        carry = self._carried(min_by(value, _ROW_COLUMN), _take_last, backward=True)
        is_last = F.lead(_ROW_COLUMN).over(self._local).isNull()
        return when(is_last, carry).otherwise(F.lead(value).over(self._local))

    def _carried(
        self,
        agg_expr: Column,
        combine: Callable[[Any, Any], Any],
        backward: bool = False,
    ) -> Column:
        """Combine ``agg_expr`` over the row's group in earlier ranges, or later if ``backward``."""
        boundary_agg = min_by if backward else max_by
        boundaries_df = (
            self._rows.groupBy(_RANGE_COLUMN, self._group.alias("group"))
            .agg(agg_expr.alias("value"), F.min(_ROW_COLUMN).alias(_ROW_COLUMN))
            .groupBy(_RANGE_COLUMN)
            .agg(boundary_agg(struct("group", "value"), _ROW_COLUMN).alias("edge"))
        )
        boundary_json = dict(
            boundaries_df.select(
                _RANGE_COLUMN, to_json("edge", _LOSSLESS_JSON_OPTIONS)
            ).collect()
        )

        carry_by_range = [None] * (max(boundary_json, default=0) + 1)
        carry = None
        for range_id in sorted(boundary_json, reverse=backward):
            carry_by_range[range_id] = carry
            boundary = json.loads(boundary_json[range_id])
            if carry and carry["group"] == boundary["group"]:
                boundary["value"] = combine(carry["value"], boundary["value"])
            carry = boundary

        carry_col = nested_literal(
            carry_by_range, ArrayType(boundaries_df.schema["edge"].dataType)
        )[col(_RANGE_COLUMN)]
        return when(carry_col["group"] == self._group, carry_col["value"])


def _add(old: Any, new: Any) -> Any:
    return old + new


def _take_last(old: Any, new: Any) -> Any:
    return new

"""Find each sector's heavy-hitter locations using bounded-size sketches.

Implements the weighted Misra-Gries sketch (Agarwal et al., "Mergeable Summaries", 2012). With c
counters it undercounts any location by at most 1 / (c + 1) of the sector's sales, and the bound
still holds after summing the sketches of all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.operators.totals import sum_sales_by

# Number of input rows a task buffers before merging them into its sketch.
MERGE_BATCH_ROWS = 500_000


def compute_sales_lower_bounds(
    facts_df: DataFrame, counters: int, fold_rows: int = MERGE_BATCH_ROWS
) -> DataFrame:
    """Compute lower bounds on the positive ``sales`` per ``naics`` and ``location_id``.

    Each task retains and shuffles at most ``counters`` locations per sector, for any input size.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_unmerged_rows = [], 0
        for batch in batches:
            buffer.append(pa.table(batch))
            n_unmerged_rows += batch.num_rows
            if n_unmerged_rows >= fold_rows:
                buffer = [_merge_counters(buffer, counters)]
                n_unmerged_rows = 0
        if buffer:
            yield from _merge_counters(buffer, counters).to_batches()

    sales_df = facts_df.select("naics", "location_id", "sales")
    sketches_df = sales_df.mapInArrow(
        sketch_partition, "naics int, location_id string, sales bigint"
    )
    return sum_sales_by(sketches_df, "naics", "location_id")


def _merge_counters(tables: list[pa.Table], counters: int) -> pa.Table:
    """Sum sales per location, then decrement each sector's sums by its largest evicted sum."""
    combined = pa.concat_tables(tables, promote_options="default")
    sums = combined.group_by(["naics", "location_id"], use_threads=False).aggregate(
        [("sales", "sum")]
    )
    sums = sums.sort_by([("naics", "ascending"), ("sales_sum", "descending")])

    sales = sums["sales_sum"].to_numpy().copy()
    _, starts, sizes = np.unique(
        sums["naics"].to_numpy(), return_index=True, return_counts=True
    )
    for start, size in zip(starts[sizes > counters], sizes[sizes > counters]):
        sales[start : start + size] -= sales[start + counters]
    decremented = sums.select(["naics", "location_id"]).append_column(
        "sales", pa.array(sales)
    )
    return decremented.filter(pa.array(sales > 0))

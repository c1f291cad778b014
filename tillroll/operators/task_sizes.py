"""Size tasks by row count.

Spark sizes tasks by compressed bytes. A fact row takes about 6 bytes in Parquet but well over 100
in a sort or a hash table, so a normally sized task can need gigabytes of memory.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, monotonically_increasing_id, spark_partition_id

from tillroll.sources.footers import count_rows_per_split

_RUNS_PER_TASK = 256


def compute_task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return the task count needed to average at most ``rows_per_task`` rows and use all cores."""
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def rebalance_scan(scan_df: DataFrame, rows_per_task: int) -> tuple[DataFrame, int]:
    """Limit partitions to about twice ``rows_per_task``; return the scan and its total row count.

    Shuffles only if a split exceeds the limit, e.g. due to one large row group. Rows move in
    contiguous chunks, which also spreads duplicates and, unlike round-robin, needs no sort.

    Parquet row counts come from the file footers, so they include rows that the scan filters out.
    Other sources require an extra pass to count their rows.
    """
    row_counts = count_rows_per_split(scan_df)
    if row_counts is None:
        row_counts = [
            count
            for _, count in scan_df.groupBy(spark_partition_id()).count().collect()
        ]
    n_rows = sum(row_counts)
    if n_rows and max(row_counts) > 2 * rows_per_task:
        chunk_id = floor(
            monotonically_increasing_id() / math.ceil(rows_per_task / _RUNS_PER_TASK)
        )
        scan_df = scan_df.repartition(
            compute_task_count(scan_df.sparkSession, n_rows, rows_per_task), chunk_id
        )
    return scan_df, n_rows

"""Join helpers that handle key skew and avoid shuffling large rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# With a few numeric columns per row, this keeps the broadcast hash table under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a lookup table of any size that was just aggregated to one row per join key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution splits a
    skewed key of ``df`` across several tasks, but only if both sides read directly from a
    shuffle. The rebalance hint ensures this by keeping the aggregation out of the join stage.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def is_broadcastable(keys_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the table is within the broadcast row limit.

    Expects a materialized table of a few numeric columns. Runs a count if broadcasts are enabled.
    """
    broadcast_disabled = keys_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and keys_df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; otherwise return it unchanged.

    Intended for filtering documents by id, where shuffling the other side would move the full text.
    """
    return broadcast(keys_df) if is_broadcastable(keys_df) else keys_df

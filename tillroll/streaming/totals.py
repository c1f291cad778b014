"""Incremental aggregation of county totals from figures and their restatements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tillroll.functions.periods import GRAINS
from tillroll.operators.figures import FIGURE_KEYS, LOCATION_PREFIX_EXPR, RECENCY_ORDER
from tillroll.operators.rows import all_not_null, get_max_row_per_key
from tillroll.operators.task_sizes import rebalance_scan, compute_task_count
from tillroll.operators.totals import sum_measures
from tillroll.session import session_settings
from tillroll.sources.store import Table, TableStore
from tillroll.sources.workspace import cached, resolve_output_folder
from tillroll.streaming.runner import FILES_PER_BATCH, run_stream, read_stream

# Selecting the latest row per key sorts all rows in a task, at about 170 bytes per row.
ROWS_PER_TASK = 1_000_000
_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "128k",
}
_AQE_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _sum_deltas(entries: DataFrame) -> DataFrame:
    """Sum deltas by county and period, dropping groups where all measures net to zero."""
    totals = entries.groupBy("county_name", "datetyp", "period_start")
    totals = totals.agg(*sum_measures("n_figures", "sales", "units"))
    return totals.filter(
        (col("n_figures") != 0) | (col("sales") != 0) | (col("units") != 0)
    )


# Latest row for each figure. The shard key follows how loads arrive: by period and district.
ACCEPTED_ROWS = Table(
    "accepted_rows",
    """location_id string, datetyp string, period_start date, naics int, loaded_at timestamp_ntz,
    sales bigint, units bigint, county_name string""",
    shard_by=f"struct(year(period_start), {LOCATION_PREFIX_EXPR})",
    resolve=lambda df: get_max_row_per_key(df, FIGURE_KEYS, RECENCY_ORDER),
)
COUNTY_TOTALS = Table(
    "totals",
    """county_name string, datetyp string, period_start date, n_figures bigint, sales bigint,
    units bigint""",
    shard_by="period_start",
    resolve=_sum_deltas,
)


def stream_county_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Update county totals as figures and restatements arrive, counting each figure once.

    A restatement retracts the figure's old amounts from its previous county and adds the new ones.
    Maintains the ``totals`` table in ``county_totals``; each batch appends one delta row per
    changed total. While the query runs, the session's file split size is set to 8 MB.
    """
    facts = (
        read_stream(spark, input_dir, "stored_facts", files_per_batch)
        .filter(
            col("datetyp").isin(*GRAINS) & all_not_null("county_name", *FIGURE_KEYS)
        )
        .select(*FIGURE_KEYS, struct(*RECENCY_ORDER).alias("new"))
    )
    store_dir = f"{resolve_output_folder(spark, output_dir)}/county_totals"
    # The file source re-reads its split size from the caller's session for every batch.
    with session_settings(spark, _FILE_SPLIT_CONF):
        store = run_stream(
            facts, store_dir, _apply_batch, poll_every, _AQE_PARTITION_CONF
        )
    return store.read(COUNTY_TOTALS)


def _apply_batch(store: TableStore, batch: DataFrame) -> None:
    """Apply a batch, scaling shuffle partitions to the rows in the batch and affected shards."""
    spark = batch.sparkSession
    existing = store.read(ACCEPTED_ROWS, touched_by=batch)
    incoming, n_incoming = rebalance_scan(batch, ROWS_PER_TASK)
    n_tasks = compute_task_count(spark, n_incoming + existing.count(), ROWS_PER_TASK)
    n_partitions = max(n_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    with session_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}):
        _update_county_totals(store, existing, incoming)


def _update_county_totals(
    store: TableStore, existing: DataFrame, incoming: DataFrame
) -> None:
    matched = existing.join(
        incoming.select(*FIGURE_KEYS).distinct(), list(FIGURE_KEYS), "left_semi"
    ).select(*FIGURE_KEYS, struct(*RECENCY_ORDER).alias("old"))
    old, new = col("old"), col("new")
    changes = (
        incoming.unionByName(matched, allowMissingColumns=True)
        .groupBy(*FIGURE_KEYS)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .filter(old.isNull() | (new > old))
    )
    with cached(changes, eager=False):
        deltas_expr = inline(array(_build_delta(new, 1), _build_delta(old, -1)))
        deltas = changes.select("datetyp", "period_start", deltas_expr)
        store.append(ACCEPTED_ROWS, changes.select(*FIGURE_KEYS, "new.*"))
        store.append(
            COUNTY_TOTALS, _sum_deltas(deltas.filter(all_not_null("county_name")))
        )


def _build_delta(row: Column, sign: int) -> Column:
    """Build a row's delta to its county total; ``sign`` is 1 to add or -1 to retract."""
    return struct(
        row["county_name"].alias("county_name"),
        lit(sign).alias("n_figures"),
        (sign * row["sales"]).alias("sales"),
        (sign * row["units"]).alias("units"),
    )

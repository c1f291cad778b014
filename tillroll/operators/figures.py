"""Upserts, version history and point-in-time totals for sales figures.

A *figure* is identified by location, period and sector. The stored facts contain a row for each
load of a figure, plus any number of duplicates of that row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    greatest,
    lag,
    lit,
    make_date,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.rows import all_not_null, get_max_row_per_key
from tillroll.operators.totals import sum_measures
from tillroll.sources.workspace import checkpoint_dataframe

FIGURE_KEYS = ("location_id", "datetyp", "period_start", "naics")
# A figure's current row is the maximum by these columns, compared in order.
RECENCY_ORDER = ("loaded_at", "sales", "units", "county_name")
# Groups neighbouring locations, whose codes differ only in their last two characters.
LOCATION_PREFIX_EXPR = "left(location_id, length(location_id) - 2)"


def merge_figures(
    current_df: DataFrame, stored_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Upsert figures, returning one row per figure with its ``action``: inserted, updated or kept.

    ``current_df`` holds the result of earlier merges, and ``is_change`` flags rows that differ from
    it. The latest load takes precedence; ties prefer a new row, then greater sales, units and
    county. A single aggregation over all inputs replaces separate deduplications and outer joins.
    """

    def tag_source(df: DataFrame, source: str, precedence: Column | int) -> DataFrame:
        source_cols = lit(source).alias("side"), lit(precedence).alias("precedence")
        return df.filter(all_not_null(*FIGURE_KEYS)).select(
            *FIGURE_KEYS, *RECENCY_ORDER, *source_cols
        )

    # A row inserted or updated by an earlier merge still takes precedence over a stored row on a tie.
    was_upserted = (col("action") != "kept").cast("int")
    existing_df = tag_source(stored_df, "stored", 0).union(
        tag_source(current_df, "current", was_upserted)
    )
    combined_df = existing_df.union(tag_source(new_df, "new", 2))
    figures_df = combined_df.groupBy(*FIGURE_KEYS).agg(
        F.max(struct("loaded_at", "precedence", *RECENCY_ORDER[1:], "side")).alias(
            "winner"
        ),
        F.max(when(col("side") == "current", struct(*RECENCY_ORDER))).alias("before"),
        bool_and(col("side") == "new").alias("only_new"),
    )
    latest_cols = [col("winner")[name].alias(name) for name in RECENCY_ORDER]
    action = when(col("only_new"), "inserted").when(
        col("winner.side") == "new", "updated"
    )
    return figures_df.select(
        *FIGURE_KEYS,
        *latest_cols,
        action.otherwise("kept").alias("action"),
        (~struct(*latest_cols).eqNullSafe(col("before"))).alias("is_change"),
    )


def build_figure_versions(facts_df: DataFrame) -> DataFrame:
    """Build each figure's SCD Type 2 history: versions numbered from 1, with validity intervals.

    Most figures never change and get their single version from an aggregation. Only the loads of
    restated figures are sorted.
    """
    is_restated = (F.min("sales") != F.max("sales")) | (
        F.min("units") != F.max("units")
    )
    figures_df = checkpoint_dataframe(
        facts_df.groupBy(*FIGURE_KEYS).agg(
            lit(1).alias("version_no"),
            F.max("sales").alias("sales"),
            F.max("units").alias("units"),
            F.min("loaded_at").alias("valid_from"),
            is_restated.alias("is_restated"),
        )
    )
    restated_df = lookup_join(
        facts_df,
        figures_df.filter("is_restated").select(*FIGURE_KEYS),
        FIGURE_KEYS,
        "left_semi",
    )
    unchanged_df = figures_df.filter(~col("is_restated")).drop("is_restated")
    return unchanged_df.unionByName(
        _number_versions(restated_df), allowMissingColumns=True
    )


def _number_versions(facts_df: DataFrame) -> DataFrame:
    loads_df = facts_df.groupBy(struct(*FIGURE_KEYS).alias("figure"), "loaded_at").agg(
        F.max(struct("sales", "units")).alias("amounts")
    )
    load_window = RangeWindow(loads_df, order_by=["loaded_at"], partition_by=["figure"])
    changes_df = (
        load_window.select("*", load_window.lag(col("amounts")).alias("before"))
        .filter(~col("amounts").eqNullSafe(col("before")))
        .drop("before")
    )
    version_window = RangeWindow(
        changes_df, order_by=["loaded_at"], partition_by=["figure"]
    )
    return version_window.select(
        "figure.*",
        (version_window.position() + 1).cast("int").alias("version_no"),
        "amounts.*",
        col("loaded_at").alias("valid_from"),
        version_window.lead(col("loaded_at")).alias("valid_to"),
    )


def compute_totals_as_of(
    facts_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute totals per period as of 1 January of each year, counting each figure once.

    A figure contributes a delta only when it changes. Deltas are aggregated before being exploded
    across later cutoffs, so the facts do not fan out by the number of cutoffs.
    """
    known_from = greatest(year("loaded_at") + 1, lit(first_year))
    eligible_df = facts_df.withColumn("known_from", known_from).filter(
        col("known_from") <= last_year
    )
    latest_df = get_max_row_per_key(
        eligible_df, [*FIGURE_KEYS, "known_from"], ["loaded_at", "sales", "units"]
    )
    cutoff_window = Window.partitionBy(*FIGURE_KEYS).orderBy("known_from")

    def compute_delta(amount: Column) -> Column:
        return amount - lag(amount, default=0).over(cutoff_window)

    period_keys = ["datetyp", "period_start"]
    measures = sum_measures("n_figures", "sales", "units")
    deltas_df = latest_df.select(
        *period_keys,
        "known_from",
        (row_number().over(cutoff_window) == 1).cast("int").alias("n_figures"),
        compute_delta(col("sales")).alias("sales"),
        compute_delta(col("units")).alias("units"),
    )
    return (
        deltas_df.groupBy(*period_keys, "known_from")
        .agg(*measures)
        .withColumn("year", explode(sequence("known_from", lit(last_year))))
        .groupBy(make_date("year", lit(1), lit(1)).alias("as_of"), *period_keys)
        .agg(*measures)
    )

"""Upserts and change tracking for late-arriving, duplicate and restated figures."""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.amounts import widen_amount
from tillroll.functions.periods import ANNUAL, GRAINS
from tillroll.operators.facts import clean_facts, rejected_rows, to_stored_schema
from tillroll.operators.figures import (
    FIGURE_KEYS,
    LOCATION_PREFIX_EXPR,
    RECENCY_ORDER,
    build_figure_versions,
    merge_figures,
    compute_totals_as_of,
)
from tillroll.operators.refetches import diff_reports
from tillroll.operators.rows import get_max_row_per_key
from tillroll.operators.totals import sum_measures
from tillroll.plans.inputs import read_facts
from tillroll.session import run_concurrently
from tillroll.sources.folders import Folder
from tillroll.sources.stages import fingerprint_files
from tillroll.sources.store import Table, TableStore
from tillroll.sources.tables import read_documents, read_table, table_path
from tillroll.sources.workspace import (
    measured,
    resolve_output_folder,
    scratch,
    write_table,
)

CURRENT_FIGURES = Table(
    "figures",
    """location_id string, datetyp string, period_start date, naics int, county_name string,
    sales bigint, units bigint, loaded_at timestamp_ntz, action string, merge_no int""",
    shard_by=LOCATION_PREFIX_EXPR,
    resolve=lambda df: get_max_row_per_key(
        df, FIGURE_KEYS, ["merge_no", "action", *RECENCY_ORDER]
    ),
)

_ANNUAL_TOTALS_SCHEMA = "county_name string, sales bigint, units bigint, rewritten boolean, period_start date"
_CHECKSUMS_FILE = "annual_totals.json"


def upsert_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly collected rows on top of the stored facts, keeping one current row per figure.

    The stored facts are not modified. They are included in the first merge into
    ``current_figures``, and again whenever their files change. A merge reads only the shards of
    the incoming locations and writes only changed figures. ``action`` reports the outcome of this
    merge. Rows with an invalid measure or an incomplete key are written to ``rejected_rows``.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = TableStore(spark, f"{folder}/current_figures")
    raw_df = read_table(spark, input_dir, "slice_rows")
    new_df = to_stored_schema(clean_facts(raw_df))

    stored_df = new_df.limit(0)
    if not store.version or Folder(spark, str(input_dir)).has("stored_facts.parquet"):
        fingerprint = fingerprint_files(spark, [table_path(input_dir, "stored_facts")])
        if fingerprint != store.notes.get("stored_facts"):
            stored_df, store.notes["stored_facts"] = (
                read_facts(spark, input_dir),
                fingerprint,
            )

    merged_df, _ = run_concurrently(
        spark,
        lambda: merge_into(store, stored_df, new_df),
        lambda: write_table(
            rejected_rows(raw_df, need_key=True), f"{folder}/rejected_rows"
        ),
    )
    return merged_df


def merge_into(store: TableStore, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge facts into the current figures table in a single commit and return the full table."""
    merge_no = lit(store.version + 1)
    locations = new_df.select("location_id").union(stored_df.select("location_id"))
    with scratch(new_df.sparkSession) as materialize:
        merged_df = materialize(
            merge_figures(store.read(CURRENT_FIGURES, locations), stored_df, new_df)
        )
        store.append(
            CURRENT_FIGURES,
            merged_df.filter("is_change").withColumn("merge_no", merge_no),
        )
        # A new row that duplicates the current one still takes precedence, but is not rewritten.
        duplicates = merged_df.filter(~col("is_change") & (col("action") != "kept"))
        duplicates = measured(
            duplicates.select(*FIGURE_KEYS, col("action").alias("repeat"))
        )
    store.commit()

    written_action = when(col("merge_no") == merge_no, col("action"))
    figures = store.read(CURRENT_FIGURES).join(duplicates, list(FIGURE_KEYS), "left")
    action = coalesce(written_action, "repeat", lit("kept"))
    return figures.withColumn("action", action).drop("merge_no", "repeat")


def export_current_figures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    merged_dir: str | None = None,
) -> DataFrame:
    """Export the latest snapshot of the merged figures as plain Parquet for downstream readers.

    ``merged_dir`` is an output folder of `upsert_facts`. If omitted, the input is first merged
    into a new shared folder. Writes ``figures``.
    """
    if merged_dir is None:
        upsert_facts(spark, input_dir, merged_dir := resolve_output_folder(spark, None))
    store = TableStore(spark, f"{merged_dir}/current_figures")
    if not store.version:
        raise FileNotFoundError(f"no figures have been merged into {merged_dir}")
    figures = store.read(CURRENT_FIGURES).drop("action", "merge_no")
    return write_table(figures, f"{resolve_output_folder(spark, output_dir)}/figures")


def refresh_annual_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = datetime(2016, 1, 1),
) -> DataFrame:
    """Incrementally refresh county totals, overwriting only the years whose facts changed.

    If ``annual_totals`` does not exist yet, it is first built from the loads before ``since``.
    ``checksums`` stores a checksum of each year's source facts. A year whose facts have changed is
    recomputed regardless of load time; other partitions are left untouched.
    ``rewritten`` flags the years that have a load at or after ``since``.
    """
    folder = resolve_output_folder(spark, output_dir)
    path = f"{folder}/annual_totals"
    checksum_folder = Folder(spark, f"{folder}/checksums")
    facts = read_facts(spark, input_dir, ANNUAL, known=["county_name", "period_start"])
    is_late = col("loaded_at") >= since.isoformat()

    def refresh_partitions(df: DataFrame) -> None:
        previous = json.loads(checksum_folder.read(_CHECKSUMS_FILE) or "{}")
        current = _compute_period_checksums(df, is_late)
        stale = [
            period for period in current if current[period] != previous.get(period)
        ]
        removed = previous.keys() - current.keys()
        # Invalidate checksums first so these periods stay stale until written, even if facts revert.
        checksum_folder.write(
            _CHECKSUMS_FILE, json.dumps(previous | dict.fromkeys([*stale, *removed]))
        )

        period = col("period_start").cast("string")
        has_late_rows = period.isin(
            [start for start in stale if current[start]["has_late_rows"]]
        )
        totals = df.filter(period.isin(stale)).groupBy("county_name", "period_start")
        totals = totals.agg(
            *sum_measures("sales", "units"), has_late_rows.alias("rewritten")
        )
        writer = totals.hint("rebalance", "period_start").write.partitionBy(
            "period_start"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            path
        )
        for start in removed:
            write_table(
                totals.drop("period_start").limit(0), f"{path}/period_start={start}"
            )
        checksum_folder.write(_CHECKSUMS_FILE, json.dumps(current))

    if checksum_folder.read(_CHECKSUMS_FILE) is None:
        refresh_partitions(facts.filter(~is_late))
    refresh_partitions(facts)

    annual_totals = spark.read.schema(_ANNUAL_TOTALS_SCHEMA).parquet(path)
    return annual_totals.select(
        "county_name", "period_start", "sales", "units", "rewritten"
    )


def _compute_period_checksums(facts: DataFrame, is_late: Column) -> dict[str, dict]:
    """Return the row count, checksum and late-row flag for each period.

    Safe to collect because the calendar bounds the number of periods.
    """
    row_hash = widen_amount(xxhash64("county_name", "sales", "units"))
    summary = struct(
        count("*").alias("n_rows"),
        F.sum(row_hash).cast("string").alias("checksum"),
        bool_or(is_late).alias("has_late_rows"),
    )
    periods = facts.groupBy(col("period_start").cast("string")).agg(summary).collect()
    return {period: row.asDict() for period, row in periods}


def figure_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with a validity interval for each version.

    A load that repeats the previous value does not create a version. ``valid_to`` is exclusive,
    and null for the current version. Writes ``figure_history``.
    """
    history = build_figure_versions(read_facts(spark, input_dir, known=FIGURE_KEYS))
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/figure_history"
    )


def state_totals_as_of(
    spark: SparkSession,
    input_dir: str,
    *,
    first_year: int = 2006,
    last_year: int = 2019,
) -> DataFrame:
    """Compute state totals as of the start of each year, excluding later restatements."""
    facts = read_facts(spark, input_dir, *GRAINS, known=["county_name", *FIGURE_KEYS])
    return compute_totals_as_of(facts, first_year, last_year)


def audit_repeated_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find figures with duplicate rows and report how much they inflate the totals.

    ``n_values`` is 1 when the duplicates have identical measures. ``excess_sales`` is the sum of
    sales over all rows except the latest.
    """
    value_counts = (
        read_facts(spark, input_dir, known=FIGURE_KEYS)
        .groupBy(*FIGURE_KEYS, "sales", "units")
        .agg(count("*").alias("copies"), F.max("loaded_at").alias("loaded_at"))
    )
    current_sales = F.max(struct("loaded_at", "sales"))["sales"]
    figures = value_counts.groupBy(*FIGURE_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_values"),
        current_sales.alias("current_sales"),
        (F.sum(col("sales") * col("copies")) - current_sales).alias("excess_sales"),
    )
    return figures.filter(col("n_rows") > 1)


def compare_refetched_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows that the source added, removed or revised between fetches of a report."""
    return diff_reports(read_documents(spark, input_dir, "report_pages"))

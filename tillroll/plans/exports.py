"""Export totals as sorted CSV files. Rerunning into the same folder overwrites an export."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, col, lit

from tillroll.functions.periods import ANNUAL, GRAINS
from tillroll.operators import totals
from tillroll.operators.facts import clean_facts, rejected_rows
from tillroll.operators.figures import FIGURE_KEYS, RECENCY_ORDER
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.reshape import (
    collect_distinct_labels,
    pivot,
    unpivot_wide_table,
    build_wide_table,
)
from tillroll.operators.rows import all_not_null, get_max_row_per_key
from tillroll.operators.sectors import SECTOR_CODES
from tillroll.plans.inputs import read_facts, read_sectors, hash_row_position
from tillroll.session import session_settings, run_concurrently
from tillroll.sources.csv_files import read_csv, write_csv
from tillroll.sources.tables import read_table
from tillroll.sources.workspace import (
    cached,
    checkpoint_dataframe,
    resolve_output_folder,
    write_table,
)

# Cap the file size: a CSV file with quoted line breaks is not splittable, so one task reads it.
EXPORT_FILE_ROWS = 500_000
# Without this, Spark would use hash aggregation on rows that are already sorted by key.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

_COUNTY_SECTOR_SCHEMA = "county_name string, short_names string, naics int, date date, sales bigint, units bigint"


def publish_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four county exports from raw rows: by sector and overall, quarterly and annual.

    Rows with an invalid measure are written to ``rejected_rows``. Returns the union of all four
    exports, distinguished by ``detail`` (sector or all) and ``datetyp``.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw = read_table(spark, input_dir, "slice_rows")
    facts, sectors, _ = run_concurrently(
        spark,
        lambda: clean_facts(raw),
        lambda: checkpoint_dataframe(read_sectors(spark, input_dir)),
        lambda: write_table(rejected_rows(raw), f"{folder}/rejected_rows"),
    )
    return write_county_exports(facts, sectors, folder)


def publish_current_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the four county exports from the stored facts, deduplicated by figure key.

    The other exports count every stored row, so duplicates and restatements inflate them. This job
    keeps each figure's latest row with a county. The result has the schema of `publish_totals`.

    Rows without a sector have an incomplete key and cannot be deduplicated. Unlike in the other
    exports, they are excluded even from all-sector totals and written to ``rows_without_sector``.
    """
    folder = resolve_output_folder(spark, output_dir)
    facts = read_facts(spark, input_dir, *GRAINS, known=["county_name", "period_start"])
    latest = get_max_row_per_key(
        facts.filter(all_not_null(*FIGURE_KEYS)), FIGURE_KEYS, RECENCY_ORDER
    )
    sectors, _ = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(read_sectors(spark, input_dir)),
        lambda: write_table(
            facts.filter(col("naics").isNull()), f"{folder}/rows_without_sector"
        ),
    )
    return write_county_exports(
        latest.withColumnRenamed("period_start", "date"), sectors, folder
    )


def write_county_exports(
    facts: DataFrame, sectors: DataFrame, folder: str
) -> DataFrame:
    """Run `write_exports` for the four county exports and drop the constant ``scope`` column."""
    return write_exports(facts, sectors, folder, totals.COUNTY_EXPORTS).drop("scope")


def write_exports(
    facts: DataFrame,
    sectors: DataFrame,
    folder: str,
    exports: Sequence[totals.ExportSpec],
) -> DataFrame:
    """Write the given exports in a single pass over the facts and return their union.

    Exports are identified by ``scope`` (county or state), ``detail`` (sector or all) and
    ``datetyp``.
    """
    keys = totals.get_finest_keys(exports)
    base_totals = totals.preaggregate_totals(totals.filter_countable_facts(facts), keys)
    # Exports with the same leading key aggregate and sort within these range partitions, with no
    # extra shuffle. Pre-aggregation limits skew: each county has one row per period and sector.
    base_totals = base_totals.repartitionByRange(keys[0]).sortWithinPartitions(*keys)

    def aggregate_and_write(export: totals.ExportSpec) -> DataFrame:
        def key_or_null(name: str, data_type: str) -> Column:
            return (
                (col(name) if name in export.keys else lit(None))
                .cast(data_type)
                .alias(name)
            )

        rows = totals.compute_export_totals(
            base_totals, export, sectors, summed_by=keys
        )
        return _write_export(rows, export, folder).select(
            lit("county" if "county_name" in export.keys else "state").alias("scope"),
            lit("sector" if export.by_sector else "all").alias("detail"),
            lit(export.grain).alias("datetyp"),
            key_or_null("county_name", "string"),
            "date",
            key_or_null("naics", "int"),
            key_or_null("short_names", "string"),
            "sales",
            "units",
        )

    with cached(base_totals), session_settings(
        facts.sparkSession, _SORT_AGGREGATE_SETTINGS
    ):
        export_dfs = run_concurrently(
            facts.sparkSession,
            *(partial(aggregate_and_write, export) for export in exports),
        )
    return reduce(DataFrame.union, export_dfs)


def read_annual_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annual county-sector export with an explicit schema."""
    return read_csv(
        spark, f"{folder}/{totals.COUNTY_SECTOR_ANNUAL.name}", _COUNTY_SECTOR_SCHEMA
    )


def write_wide_file(annual: DataFrame, labels: Sequence[str], folder: str) -> DataFrame:
    """Write the chart's ``wide`` table from the annual county-sector export."""
    return write_csv(
        build_wide_table(annual, labels), f"{folder}/wide", EXPORT_FILE_ROWS
    )


def export_county_sector_quarterly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per county, known sector and quarter."""
    return _run_export(spark, input_dir, output_dir, totals.COUNTY_SECTOR_QUARTERLY)


def export_county_sector_annual(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per county, known sector and year."""
    return _run_export(spark, input_dir, output_dir, totals.COUNTY_SECTOR_ANNUAL)


def export_county_quarterly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per county and quarter across all sectors."""
    return _run_export(spark, input_dir, output_dir, totals.COUNTY_QUARTERLY)


def export_county_annual(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per county and year across all sectors.

    The established schema includes a ``naics`` column holding the sum of the rows' sector codes.
    """
    return _run_export(spark, input_dir, output_dir, totals.COUNTY_ANNUAL)


def export_state_quarterly(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per quarter, summed across all counties."""
    return _run_export(spark, input_dir, output_dir, totals.STATE_QUARTERLY)


def export_state_annual(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per year, summed across all counties."""
    return _run_export(spark, input_dir, output_dir, totals.STATE_ANNUAL)


def export_state_sector_annual(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales and units per known sector and year, summed across all counties."""
    return _run_export(spark, input_dir, output_dir, totals.STATE_SECTOR_ANNUAL)


def label_totals_with_statewide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum annual sales and units per county and sector label, including Statewide subtotals."""
    return totals.compute_label_totals(
        _aggregate_stored_facts(spark, input_dir, totals.COUNTY_SECTOR_ANNUAL)
    )


def export_wide_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the chart's wide table: annual sales per geography, one column per sector label.

    Writes ``county_sector_annual`` and derives ``wide`` from it, so the two are always consistent.
    The wide schema depends on the data, so the result is unpivoted to one row per written cell.
    """
    folder = resolve_output_folder(spark, output_dir)
    annual = export_county_sector_annual(spark, input_dir, folder)
    return unpivot_wide_table(
        write_wide_file(annual, collect_distinct_labels(annual), folder)
    )


def pivot_mean_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot mean annual sales per county and year into one column per sector code."""
    keys = ["county_name", "period_start"]
    facts = read_facts(spark, input_dir, ANNUAL, known=keys)
    return pivot(
        facts, keys, "naics", {code: f"n{code}" for code in SECTOR_CODES}, avg("sales")
    )


def export_sorted_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all annual and quarterly facts, globally sorted, with 1-based line numbers.

    Reading the ``sorted_facts`` files in name order yields the rows in line number order.
    """
    columns = [
        "county_name",
        "location_id",
        "datetyp",
        "period_start",
        "naics",
        "sales",
        "units",
    ]
    facts = read_facts(spark, input_dir, *GRAINS).select(
        *columns, hash_row_position().alias("copy")
    )
    window = RangeWindow(facts, order_by=[*map(asc_nulls_last, columns), "copy"])
    numbered_facts = window.select((window.position() + 1).alias("line_no"), *columns)
    return write_csv(
        numbered_facts, f"{resolve_output_folder(spark, output_dir)}/sorted_facts"
    )


def _aggregate_stored_facts(
    spark: SparkSession, input_dir: str, export: totals.ExportSpec
) -> DataFrame:
    facts = read_facts(spark, input_dir).withColumnRenamed("period_start", "date")
    sectors = read_sectors(spark, input_dir) if export.by_sector else None
    return totals.compute_export_totals(
        totals.filter_countable_facts(facts), export, sectors
    )


def _write_export(df: DataFrame, export: totals.ExportSpec, folder: str) -> DataFrame:
    return write_csv(
        df.orderBy(*export.keys), f"{folder}/{export.name}", EXPORT_FILE_ROWS
    )


def _run_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    export: totals.ExportSpec,
) -> DataFrame:
    rows = _aggregate_stored_facts(spark, input_dir, export)
    return _write_export(rows, export, resolve_output_folder(spark, output_dir))

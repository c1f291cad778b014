"""Jobs that clean raw rows into facts and build the sector and location dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.functions.places import is_county_marker
from tillroll.operators.counties import assign_report_counties, with_counties_by_record
from tillroll.operators.csv_documents import (
    parse_slice_records,
    get_well_formed_records,
)
from tillroll.operators.facts import (
    FACT_COLUMNS,
    InvalidMeasureError,
    validate_rows,
    clean_facts,
    filter_location_rows,
    rejected_rows,
    to_stored_schema,
    find_invalid_cells,
    with_counties,
)
from tillroll.operators.sectors import with_labels
from tillroll.plans.inputs import read_csv_documents, read_sectors
from tillroll.session import session_settings, run_concurrently
from tillroll.sources.tables import read_table, ensure_min_partitions, table_path
from tillroll.sources.workspace import (
    checkpoint_dataframe,
    resolve_output_folder,
    create_overwrite_writer,
    write_table,
)

# Without concurrent writers, each task would sort its rows by outcome to write one file at a time.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def build_sectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lookup table from sector code to name and chart label, sorted by code."""
    return read_sectors(spark, input_dir).orderBy("codes")


def build_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Clean raw report rows into typed facts with county, period and sector label.

    Writes facts to ``cleaned/outcome=fact`` and rows with an invalid measure to ``rejected_rows``.
    If ``strict`` is set, such a row raises `InvalidMeasureError` before anything is written.
    """
    raw_rows = read_table(spark, input_dir, "slice_rows")
    if strict and (row := rejected_rows(raw_rows).first()):
        raise InvalidMeasureError(
            f"{row.reason} in row {row.row_pos} of report {row.location_seq}: "
            f"total_taxable={row.total_taxable!r}, units={row.units!r}"
        )
    rows_with_counties, sectors = run_concurrently(
        spark,
        lambda: with_counties(ensure_min_partitions(raw_rows)),
        lambda: checkpoint_dataframe(read_sectors(spark, input_dir)),
    )
    return write_cleaned(
        rows_with_counties, sectors, resolve_output_folder(spark, output_dir)
    )


def write_cleaned(
    rows_with_counties: DataFrame,
    sectors: DataFrame,
    folder: str,
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Validate and cast county-assigned rows, write facts and rejects, and return the facts.

    Both are written in a single pass as the two partitions of ``cleaned``. The small rejected
    partition is then copied to ``rejected_rows`` in the raw schema.
    """
    outcome = (
        when(col("rejected").isNull(), "fact").otherwise("rejected").alias("outcome")
    )
    rows = with_labels(validate_rows(rows_with_counties), sectors)
    rows = rows.select(*columns, "short_names", "rejected", outcome)
    spark = rows.sparkSession
    path = f"{folder}/cleaned"
    with session_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        create_overwrite_writer(rows, path).partitionBy("outcome").parquet(path)
    cleaned_rows = spark.read.schema(rows.schema).parquet(path)
    rejected_rows = cleaned_rows.filter(col("outcome") == "rejected").select(
        "rejected.*"
    )
    write_table(rejected_rows, f"{folder}/rejected_rows")
    return cleaned_rows.filter(col("outcome") == "fact").drop("rejected", "outcome")


def store_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw rows into the stored facts schema for use by downstream jobs.

    Writes facts to ``stored_facts.parquet`` and rows with an invalid measure to ``rejected_rows``.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_rows = read_table(spark, input_dir, "slice_rows")
    facts, _ = run_concurrently(
        spark,
        lambda: write_table(
            to_stored_schema(clean_facts(raw_rows)), table_path(folder, "stored_facts")
        ),
        lambda: write_table(rejected_rows(raw_rows), f"{folder}/rejected_rows"),
    )
    return facts


def validate_slice_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List raw cells that fail type conversion, as a pre-load check. Writes ``untyped_cells``."""
    invalid_cells = find_invalid_cells(read_table(spark, input_dir, "slice_rows"))
    return write_table(
        invalid_cells, f"{resolve_output_folder(spark, output_dir)}/untyped_cells"
    )


def assign_counties(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each location a county based on its position in the location list.

    Locations before the first county marker get a null county. Writes ``location_directory``.
    """
    columns = ["location_seq", "location_id", "location_name"]
    location_names = (
        read_table(spark, input_dir, "slice_rows").select(*columns).distinct()
    )
    locations = checkpoint_dataframe(filter_location_rows(location_names).distinct())
    location_directory = locations.join(
        assign_report_counties(locations), "location_seq", "left"
    ).select(
        *columns,
        is_county_marker(col("location_name")).alias("is_anchor"),
        "county_name",
    )
    return write_table(
        location_directory,
        f"{resolve_output_folder(spark, output_dir)}/location_directory",
    )


def fill_counties_across_files(
    spark: SparkSession, input_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Forward-fill the county over CSV slice records, across any number of file boundaries."""
    files = read_csv_documents(spark, input_dir, "slice_files", "slice_no", csv_dir)
    records = filter_location_rows(get_well_formed_records(parse_slice_records(files)))
    return with_counties_by_record(
        checkpoint_dataframe(
            records.select("slice_no", "record_no", "location_id", "location_name")
        )
    )

"""Input table readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillroll.operators.reports import MIN_ROWS, parse_reports
from tillroll.operators.rows import all_not_null
from tillroll.operators.sectors import build_sector_lookup
from tillroll.sources.documents import read_csv_folder
from tillroll.sources.tables import read_documents, read_table


def read_facts(
    spark: SparkSession, input_dir: str, *grains: str, known: Sequence[str] = ()
) -> DataFrame:
    """Read stored facts at the given grains (default: all) whose ``known`` columns are non-null."""
    facts = read_table(spark, input_dir, "stored_facts").filter(all_not_null(*known))
    return facts.filter(col("datetyp").isin(*grains)) if grains else facts


def read_reported_facts(
    spark: SparkSession, input_dir: str, *grains: str, known: Sequence[str] = ()
) -> DataFrame:
    """Like `read_facts`, but exclude suppressed figures, whose 0 is only a placeholder."""
    return read_facts(spark, input_dir, *grains, known=known).filter(
        ~col("is_suppressed")
    )


def read_sectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the sector lookup from the stored sector pages and label overrides."""
    return build_sector_lookup(
        read_table(spark, input_dir, "sector_pages"),
        read_table(spark, input_dir, "sector_labels"),
    )


def read_parsed_reports(
    spark: SparkSession, input_dir: str, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Read and parse all stored report pages."""
    return parse_reports(read_documents(spark, input_dir, "report_pages"), min_rows)


def read_csv_documents(
    spark: SparkSession, input_dir: str, table: str, id_column: str, csv_dir: str | None
) -> DataFrame:
    """Read CSV documents from ``csv_dir`` if given, otherwise from the input table."""
    if csv_dir:
        return read_csv_folder(spark, csv_dir, id_column)
    return read_documents(spark, input_dir, table)


def hash_row_position() -> Column:
    """Hash a scanned row's file path and row index; the result is stable across task retries.

    As the last sort key, it salts large groups of identical rows across range partitions.
    """
    return xxhash64("_metadata.file_path", "_metadata.row_index")

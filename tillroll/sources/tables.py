"""Input tables, each stored in the input folder as a ``NAME.parquet`` file or folder."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Series columns of the manually edited chart sheet, in stacking order.
SHEET_SERIES = (
    "advisory",
    "agr_timber",
    "back_office",
    "building",
    "bulk_dealers",
    "care",
    "civic",
    "factories",
    "haulage",
    "inns",
    "loans",
    "leisure",
    "media",
    "other_public",
    "power_water",
    "quarrying",
    "repairs",
    "schooling",
    "shops",
)

SCHEMAS = {
    "form_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "report_pages": """
        page_id bigint, form_id bigint, location_seq bigint, url string,
        fetched_at timestamp_ntz, html string""",
    "sector_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "sector_labels": "long_name string, short_name string",
    "slice_files": "slice_no bigint, csv_text string",
    "slice_rows": """
        location_seq bigint, row_pos int, year_label string, naics string, description string,
        total_taxable string, units string, location_name string, location_id string,
        naicstyp string, fetched_at timestamp_ntz""",
    "stored_facts": """
        location_id string, location_name string, county_name string, datetyp string,
        period_start date, naics_typ int, naics int, sales bigint, units bigint,
        is_suppressed boolean, loaded_at timestamp_ntz""",
    "wide_rows": "line_no bigint, year_text string, county string, "
    + ", ".join(f"{series} string" for series in SHEET_SERIES),
    "chart_files": "file_id bigint, csv_text string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a table in the input folder."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table of pages or CSV files with enough partitions for parallel parsing."""
    return ensure_min_partitions(read_table(spark, input_dir, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of constants or model parameters, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_min_partitions(documents: DataFrame) -> DataFrame:
    """Repartition by the first column if there are fewer partitions than cores.

    Documents compress so well that a single split can take minutes to parse. Input that already
    has enough partitions is not shuffled.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, documents.columns[0])

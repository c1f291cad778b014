"""Parse stored report pages into page statuses and raw text rows. Parsing needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from tillroll.functions.arrays import bind, index_of, drop_first, take_while
from tillroll.functions.markup import table_rows, text_of, extract_texts
from tillroll.functions.urls import requested_level, requested_location
from tillroll.operators.rows import get_max_row_per_key

# Markers in the source HTML for an error page, an empty result and the location name.
ERROR_MARKER = "Runtime Error"
NO_RECORDS_MARKER = "That request does not appear to match any records in the database."
LOCATION_MARKER = 'Location: <span id="MainContent_lblLoc">'

# Required report headers, mapped to their raw column names.
REPORT_HEADERS = {
    "Year": "year_label",
    "NAICS": "naics",
    "Total Taxable": "total_taxable",
    "Units": "units",
}
REPORT_WIDTH = 5
# Existing runs cannot distinguish a single-row report from a rejected page, so they exclude it.
MIN_ROWS = 2

ERROR = "error"
EMPTY = "empty"
MALFORMED = "malformed"
SINGLE_ROW = "single_row"
LOADED = "loaded"

PARSED_PAGES_SCHEMA = """
    page_id bigint, form_id bigint, location_seq bigint, fetched_at timestamp_ntz,
    location_id string, naicstyp string, location_name string, status string, n_rows int,
    rows array<array<string>>"""
RAW_ROWS_SCHEMA = """
    page_id bigint, row_pos int, location_seq bigint, year_label string, naics string,
    total_taxable string, units string, location_name string, location_id string,
    naicstyp string"""


def has_failed(html: Column) -> Column:
    """Check whether the response is missing or is the source's error page."""
    return html.isNull() | html.contains(ERROR_MARKER)


def has_no_records(html: Column) -> Column:
    """Check whether the request succeeded but matched no records."""
    return ~has_failed(html) & html.contains(NO_RECORDS_MARKER)


def extract_report_location(html: Column) -> Column:
    """Return the report's location name, or null if it is missing."""
    name = regexp_extract(html, rf"\Q{LOCATION_MARKER}\E([^<]*+)", 1)
    return when(html.contains(LOCATION_MARKER), text_of(name))


def parse_reports(pages_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Parse stored responses with `parse_tables`, replacing ``url`` via `with_request_params`."""
    return parse_tables(with_request_params(pages_df), min_rows)


def with_request_params(pages_df: DataFrame) -> DataFrame:
    """Replace ``url`` with its ``location_id`` and ``naicstyp`` request parameters."""
    url = col("url")
    param_cols = {
        "location_id": requested_location(url),
        "naicstyp": requested_level(url),
    }
    return pages_df.withColumns(param_cols).drop("url")


def parse_tables(pages_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Parse each page once, returning one row per page. Never fails on malformed content.

    Replaces ``html`` with ``location_name``, ``status``, ``n_rows`` and, for loaded pages, ``rows``
    holding the four required text values of each data row. The table ends at the first row that is
    not five cells wide, which excludes the footer and the sample line below it. With
    ``min_rows=1``, single-row reports are also loaded.
    """
    html = col("html")
    grid = col("grid")
    header = col("header")
    rejection_reason = (
        when(html.contains(ERROR_MARKER), ERROR)
        .when(html.contains(NO_RECORDS_MARKER), EMPTY)
        .when(html.isNull() | ~html.contains(LOCATION_MARKER), MALFORMED)
    )
    tables_df = (
        pages_df.withColumn("rejection", rejection_reason)
        .withColumn("grid", when(col("rejection").isNull(), table_rows(html)))
        .withColumn("header", extract_texts(get(grid, 0)))
        .withColumn(
            "rows",
            take_while(drop_first(grid, 1), lambda row: size(row) == REPORT_WIDTH),
        )
    )

    n_rows = when(_is_report_header(header), size("rows")).otherwise(0)
    status = (
        when(n_rows == 0, MALFORMED)
        .when(n_rows < min_rows, SINGLE_ROW)
        .otherwise(LOADED)
    )
    parse_result = struct(
        coalesce("rejection", status).alias("status"),
        n_rows.alias("n_rows"),
        "header",
        "rows",
    )
    passthrough_cols = pages_df.drop("html").columns
    # `inline` blocks predicate pushdown; a filter pushed through a projection would parse again.
    tables_df = tables_df.select(
        *passthrough_cols,
        extract_report_location(html).alias("location_name"),
        inline(array(parse_result)),
    )
    return tables_df.withColumn("rows", when(is_loaded(), _select_report_cells())).drop(
        "header"
    )


def _select_report_cells() -> Column:
    """Select each row's cell text for the `REPORT_HEADERS` columns, in that order."""

    def extract_texts_at(indices: Column) -> Column:
        return transform(
            "rows", lambda row: extract_texts(transform(indices, lambda idx: row[idx]))
        )

    header_indices = transform(
        lit(list(REPORT_HEADERS)), lambda name: index_of(col("header"), name)
    )
    return bind(header_indices, extract_texts_at)


def _is_report_header(header: Column) -> Column:
    return (
        (size(header) == REPORT_WIDTH)
        & (size(array_distinct(header)) == REPORT_WIDTH)
        & (size(array_except(lit(list(REPORT_HEADERS)), header)) == 0)
    )


def is_loaded() -> Column:
    """Check whether a parsed page has status ``loaded`` and therefore produces rows."""
    return col("status") == LOADED


def page_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return parsed pages without their table rows."""
    return parsed_df.drop("rows")


def explode_report_rows(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode loaded pages into one text row per data row, with source page metadata."""
    metadata_cols = ["location_name", "location_id", "naicstyp", *extra_columns]
    exploded_rows = posexplode(when(is_loaded(), col("rows"))).alias("row_pos", "texts")
    rows_df = parsed_df.select("page_id", "location_seq", *metadata_cols, exploded_rows)
    cells = [
        col("texts")[i].alias(name) for i, name in enumerate(REPORT_HEADERS.values())
    ]
    return rows_df.select("page_id", "row_pos", "location_seq", *cells, *metadata_cols)


def get_latest_pages(pages_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest page per ``location_seq`` by ``fetched_at, page_id``, with ``columns``."""
    return get_max_row_per_key(
        pages_df, ["location_seq"], ["fetched_at", "page_id", *columns]
    )


def extract_table_cells(pages_df: DataFrame) -> DataFrame:
    """Extract each table's data cells, stopping at the first row not matching the header's width."""
    grid = col("grid")
    header_row = get(grid, 0)
    data_rows = take_while(
        drop_first(grid, 1), lambda row: size(row) == size(header_row)
    )
    return (
        pages_df.select("page_id", table_rows(col("html")).alias("grid"))
        .select("page_id", "grid", extract_texts(header_row).alias("headers"))
        .select("page_id", "headers", posexplode(data_rows).alias("row_pos", "cells"))
        .select(
            "page_id",
            "headers",
            "row_pos",
            posexplode("cells").alias("col_pos", "markup"),
        )
        .select(
            "page_id",
            "row_pos",
            "col_pos",
            col("headers")[col("col_pos")].alias("header"),
            text_of(col("markup")).alias("cell_text"),
        )
    )

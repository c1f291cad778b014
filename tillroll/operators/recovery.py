"""Lenient parsing of report pages that the strict parser rejects or only partially reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    exists,
    get,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tillroll.functions.arrays import index_of, drop_first, take_while
from tillroll.functions.markup import (
    closing_tag_pattern,
    extract_elements_lenient,
    opening_tag_pattern,
    extract_texts,
    visible,
)
from tillroll.operators.reports import (
    EMPTY,
    ERROR,
    REPORT_HEADERS,
    is_loaded,
    parse_reports,
)

_CELL_TAGS = ("td", "th")
_ROW_END = f"{closing_tag_pattern('tr', 'table', 'body', 'html')}|{opening_tag_pattern('table')}"
_PADDING = r"^[\s\h]++|(?<![\s\h])[\s\h]++\z"
_HEADER_KEYS = [header.lower() for header in REPORT_HEADERS]


def recover_rows(pages_df: DataFrame) -> DataFrame:
    """Recover all rows of each malformed report, parsing its table as a browser would.

    * A row or cell ends where the next begins, and cell text is trimmed.
    * The header is the first row with all four report headers, regardless of case or column count.
    * A single-cell note ends the data. Other rows of the wrong width are skipped as spacers.
    * The last row is dropped if its final cell may be truncated.

    ``defect`` classifies the problem with the page, and ``n_ingested`` counts the rows that strict
    parsing ingested from it; the recovered rows replace those. Well-formed pages produce no rows.
    """
    tables_df = _parse_tables_leniently(pages_df).withColumn(
        "defect", _classify_defect()
    )
    recovered_rows = when(col("defect").isNotNull(), col("rows"))
    report_cells = transform("places", lambda idx: col("cells")[idx])
    rows_df = tables_df.select(
        "*", posexplode(recovered_rows).alias("row_pos", "cells")
    )
    rows_df = rows_df.withColumn("texts", _extract_trimmed_texts(report_cells))
    cells = [
        col("texts")[i].alias(name) for i, name in enumerate(REPORT_HEADERS.values())
    ]
    metadata_cols = ["location_name", "location_id", "naicstyp", "defect", "n_ingested"]
    return rows_df.select("page_id", "row_pos", "location_seq", *cells, *metadata_cols)


def _parse_tables_leniently(pages_df: DataFrame) -> DataFrame:
    """Return each page's strict parse status, data ``rows`` and header indices (``places``)."""
    markup, rows, grid, header = map(col, ["markup", "row_markup", "grid", "header"])
    may_have_data = ~col("status").isin(ERROR, EMPTY)
    is_truncated = ~markup.rlike(
        closing_tag_pattern("body", "html")
    ) & _has_unclosed_tags("table")
    # Most pages were parsed up to their footer or last row, so their cells need no reparsing.
    next_row = get(rows, col("n_rows") + 1)
    is_fully_parsed = is_loaded() & (
        next_row.isNull() | (size(_extract_cells(next_row)) == 1)
    )
    body_rows = take_while(
        drop_first(grid, col("header_pos") + 1), lambda row: size(row) != 1
    )
    return (
        parse_reports(pages_df.withColumn("markup", visible(col("html"))))
        .withColumn("n_ingested", when(is_loaded(), col("n_rows")).otherwise(0))
        .withColumn("is_cut_off", is_truncated)
        .withColumn(
            "row_markup", when(may_have_data, extract_elements_lenient(markup, "tr"))
        )
        .withColumn(
            "grid",
            when(col("is_cut_off") | ~is_fully_parsed, _parse_cell_grid(rows, markup)),
        )
        .withColumn("header_pos", index_of(transform(grid, _is_header), True))
        .withColumn("header", _normalize_headers(get(grid, col("header_pos"))))
        .withColumn(
            "places", transform(lit(_HEADER_KEYS), lambda key: index_of(header, key))
        )
        .withColumn(
            "rows", F.filter(body_rows, lambda row: size(row) == array_size(header))
        )
    )


def _parse_cell_grid(rows: Column, markup: Column) -> Column:
    last_row = try_element_at(rows, lit(-1))
    is_cell_closed = last_row.rlike(
        rf"{_ROW_END}|{closing_tag_pattern(*_CELL_TAGS)}\s*+(?:</?[tTrR]*+)?\z"
    )
    is_truncated = markup.endswith(last_row) & ~is_cell_closed
    complete_rows = when(is_truncated, F.slice(rows, 1, size(rows) - 1)).otherwise(rows)
    return transform(complete_rows, _extract_cells)


def _extract_cells(row: Column) -> Column:
    return extract_elements_lenient(split(row, _ROW_END, 2)[0], *_CELL_TAGS)


def _extract_trimmed_texts(cells: Column) -> Column:
    return transform(
        extract_texts(cells), lambda text: regexp_replace(text, _PADDING, "")
    )


def _normalize_headers(cells: Column) -> Column:
    return transform(_extract_trimmed_texts(cells), lower)


def _is_header(cells: Column) -> Column:
    # A row with a dollar amount cannot be a header; checking this first skips decoding most rows.
    has_amount = exists(cells, lambda cell: cell.rlike(r"\$[0-9]"))
    return ~has_amount & (
        size(array_except(lit(_HEADER_KEYS), _normalize_headers(cells))) == 0
    )


def _has_unclosed_tags(*tags: str) -> Column:
    n_opening_tags = regexp_count("markup", lit(opening_tag_pattern(*tags)))
    return n_opening_tags > regexp_count("markup", lit(closing_tag_pattern(*tags)))


def _classify_defect() -> Column:
    return (
        when(col("is_cut_off"), "cut_off")
        .when(col("rows").isNull() | (size("rows") <= col("n_rows")), None)
        .when(_has_unclosed_tags("tr", *_CELL_TAGS), "omitted_closing_tags")
        .when(col("header_pos") > 0, "layout_table")
        .when(col("location_name").isNull(), "no_location")
        .when(col("n_rows") == 0, "irregular_header")
        .otherwise("spacer_row")
    )

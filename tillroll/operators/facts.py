"""Cast raw text rows to typed facts, and report the rows and cells that fail validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.amounts import (
    is_measure,
    is_withheld,
    parse_measure,
    parse_code,
)
from tillroll.functions.periods import period_grain, period_start
from tillroll.functions.places import STATE, clean_location_name, is_statewide
from tillroll.operators.counties import (
    assign_report_counties,
    with_counties_by_location_seq,
)
from tillroll.operators.joins import lookup_join
from tillroll.operators.reports import is_loaded, get_latest_pages, explode_report_rows
from tillroll.operators.rows import all_not_null
from tillroll.sources.tables import SCHEMAS
from tillroll.sources.workspace import measured

# Deduplication key: rows that match on these columns are duplicates of one source row.
ROW_IDENTITY = ("location_seq", "fetched_at", "row_pos")

FACT_COLUMNS = (
    "location_seq",
    "row_pos",
    "fetched_at",
    "state",
    "location_name",
    "location_id",
    "county_name",
    "datetyp",
    "date",
    "naics_typ",
    "naics",
    "sales",
    "units",
)

_MEASURES = ("total_taxable", "units")


class InvalidMeasureError(ValueError):
    """Raised when a strict load finds an amount or count that is not an integer."""


def filter_location_rows(raw: DataFrame) -> DataFrame:
    """Drop Statewide rows and clean the location names of the rest."""
    name = clean_location_name(col("location_name"))
    return raw.filter(~is_statewide()).withColumn("location_name", name)


def cast_valid_rows(raw: DataFrame) -> DataFrame:
    """Keep the rows where both measures are valid, and cast their cells.

    An unparseable code or period label becomes null and its row is kept. A suppressed amount
    becomes 0 with ``is_suppressed`` set.
    """
    return raw.filter(_has_valid_measures()).withColumns(_cast_cells())


def clean_facts(raw: DataFrame) -> DataFrame:
    """Return typed location-level facts with counties, and ``is_suppressed`` as the last column."""
    facts = cast_valid_rows(with_counties(raw)).withColumn("state", lit(STATE))
    return facts.select(*FACT_COLUMNS, "is_suppressed")


def with_counties(raw: DataFrame) -> DataFrame:
    """Apply `filter_location_rows` and add ``county_name``. Invalid rows still act as anchors."""
    rows = filter_location_rows(raw)
    return rows.join(measured(assign_report_counties(rows)), "location_seq", "left")


def assign_page_counties(parsed_pages: DataFrame) -> DataFrame:
    """Return ``page_id, county_name`` for each location's latest loaded page, computed once."""
    latest_pages = filter_location_rows(
        get_latest_pages(
            parsed_pages.filter(is_loaded()), "location_id", "location_name"
        )
    )
    return measured(
        with_counties_by_location_seq(latest_pages).select("page_id", "county_name")
    )


def get_latest_page_rows(
    parsed_pages: DataFrame, page_counties: DataFrame | None = None
) -> DataFrame:
    """Return the rows of each location's latest loaded page, with counties as in `with_counties`.

    Pages are selected and assigned counties first, so that no other page is exploded into rows.
    Pass ``page_counties`` to reuse an existing result of `assign_page_counties`.
    """
    if page_counties is None:
        page_counties = assign_page_counties(parsed_pages)
    loaded_pages = filter_location_rows(parsed_pages.filter(is_loaded()))
    return explode_report_rows(
        loaded_pages.join(page_counties, "page_id"), "fetched_at", "county_name"
    )


def get_rejected_page_rows(
    parsed_pages: DataFrame, page_counties: DataFrame
) -> DataFrame:
    """Return the rejects of `get_latest_page_rows`, filtering first so the join shuffles no pages."""
    rows = explode_report_rows(filter_location_rows(parsed_pages), "fetched_at")
    rejects = rejected_rows(rows).join(page_counties, "page_id")
    return rejects.select(*rows.columns, "county_name", "reason")


def validate_rows(df: DataFrame) -> DataFrame:
    """Validate and cast the output of `with_counties` in one pass, keeping every row.

    Where a measure is invalid, ``rejected`` holds the row's raw cells with the ``reason``.
    """
    reason = col("reason")
    rejected = when(reason != "", struct(*df.columns, reason))
    validated = df.withColumn("reason", _rejection_reason(_MEASURES))
    return validated.withColumns(
        {**_cast_cells(), "state": lit(STATE), "rejected": rejected}
    )


def to_stored_schema(facts: DataFrame) -> DataFrame:
    """Convert cleaned facts to the ``stored_facts`` schema, using fetch time as load time."""
    renamed = facts.withColumnsRenamed(
        {"date": "period_start", "fetched_at": "loaded_at"}
    )
    return renamed.select(*StructType.fromDDL(SCHEMAS["stored_facts"]).names)


def latest_figures(raw: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """Return the deduplicated, fully typed rows of each report's latest fetch, including Statewide.

    With ``keep_invalid``, rows that fail only on their measures are kept, with null ``sales``.
    """
    key_cols = ["datetyp", "date", "naics"]
    cells = _cast_cells()
    if keep_invalid:
        typed = raw.withColumns(
            cells | {"sales": when(_has_valid_measures(), cells["sales"])}
        )
    else:
        typed = cast_valid_rows(raw)
    deduplicated = (
        typed.select(
            *ROW_IDENTITY, "location_id", *key_cols, "sales", "units", "is_suppressed"
        )
        .filter(all_not_null(*key_cols))
        .distinct()
    )
    latest_fetches = raw.groupBy("location_seq").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return lookup_join(
        deduplicated, latest_fetches, ["location_seq", "fetched_at"], "left_semi"
    )


def rejected_rows(raw: DataFrame, need_key: bool = False) -> DataFrame:
    """Return the location rows that `clean_facts` drops, unchanged, with the ``reason``.

    With ``need_key``, also reject rows whose figure key lacks a valid period or sector.
    """
    reason = _rejection_reason(
        [*_MEASURES, "naics", "year_label"] if need_key else _MEASURES
    )
    return (
        raw.filter(~is_statewide())
        .withColumn("reason", reason)
        .filter(col("reason") != "")
    )


def find_invalid_cells(raw: DataFrame) -> DataFrame:
    """Return one finding per source row and unparseable cell, with the row's number of copies."""
    findings = [
        when(
            ~is_valid, struct(lit(field).alias("field"), col(field).alias("raw_value"))
        )
        for field, is_valid in _cell_checks().items()
    ]
    return (
        raw.filter(coalesce(*findings).isNotNull())
        .select(*ROW_IDENTITY, inline(array_compact(array(*findings))))
        .groupBy(*ROW_IDENTITY, "field", "raw_value")
        .agg(count("*").alias("n_copies"))
    )


def _cast_cells() -> dict[str, Column]:
    return {
        "datetyp": period_grain(col("year_label")),
        "date": period_start(col("year_label")),
        "naics_typ": parse_code(col("naicstyp")),
        "naics": parse_code(col("naics")),
        "sales": parse_measure(col("total_taxable")),
        "units": parse_measure(col("units")),
        "is_suppressed": is_withheld(col("total_taxable")),
    }


def _rejection_reason(fields: Sequence[str]) -> Column:
    """Build a message listing the invalid ``fields``; empty if all are valid."""
    checks = _cell_checks()
    return concat_ws(
        ", ", *(when(~checks[field], f"invalid {field}") for field in fields)
    )


def _has_valid_measures() -> Column:
    return is_measure(col("total_taxable")) & is_measure(col("units"))


def _cell_checks() -> dict[str, Column]:
    return {
        **{field: is_measure(col(field)) for field in _MEASURES},
        "naics": parse_code(col("naics")).isNotNull(),
        "year_label": period_start(col("year_label")).isNotNull(),
    }

"""Extract the location list from stored query forms and build the report request manifest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    transform,
)

from tillroll.functions.markup import extract_elements, text_of, visible
from tillroll.functions.places import STATEWIDE, extract_option_code, option_name
from tillroll.functions.urls import build_report_url
from tillroll.operators.ordering import RangeWindow

# Inclusive, zero-based bounds of the location options among all of a form's options.
FIRST_LOCATION_POS = 68
LAST_LOCATION_POS = 408


def extract_page_elements(pages_df: DataFrame, tag: str) -> DataFrame:
    """Return ``page_id, pos, text`` for every closed element with this tag, in document order."""
    exploded_elements = posexplode(extract_elements(visible(col("html")), tag)).alias(
        "pos", "markup"
    )
    return pages_df.select("page_id", exploded_elements).select(
        "page_id", "pos", text_of(col("markup")).alias("text")
    )


def extract_location_options(
    forms_df: DataFrame,
    first_pos: int = FIRST_LOCATION_POS,
    last_pos: int = LAST_LOCATION_POS,
) -> DataFrame:
    """Return ``page_id, pos, location_id, location_name`` for each form's location options."""
    options_df = extract_page_elements(forms_df, "option").filter(
        col("pos").between(first_pos, last_pos)
    )
    return options_df.select(
        "page_id",
        "pos",
        extract_option_code(col("text")).alias("location_id"),
        option_name(col("text")).alias("location_name"),
    )


def build_location_list(options_df: DataFrame) -> DataFrame:
    """Number the `extract_location_options` rows across all forms, with ``Statewide`` appended."""
    statewide_df = options_df.sparkSession.range(1, numPartitions=1).select(
        lit(STATEWIDE).alias("location_id")
    )
    locations_df = options_df.select("location_id", "page_id", "pos").unionByName(
        statewide_df, allowMissingColumns=True
    )
    window = RangeWindow(locations_df, order_by=[asc_nulls_last("page_id"), "pos"])
    return window.select(window.position().alias("list_pos"), *locations_df.columns)


def extract_location_codes(html: Column, first_pos: int, last_pos: int) -> Column:
    """Return an array of a single form's location codes, followed by ``Statewide``."""
    options = extract_elements(visible(coalesce(html, lit(""))), "option")
    location_options = F.filter(
        options, lambda _, pos: pos.between(first_pos, last_pos)
    )
    return array_append(
        transform(
            location_options, lambda option: extract_option_code(text_of(option))
        ),
        STATEWIDE,
    )


def request_manifest(
    locations_df: DataFrame, base_url: str, tokens: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Build one request, with its URL, per `build_location_list` entry and sector level."""
    exploded_levels = explode(array_distinct(lit(list(levels)).cast("array<string>")))
    return locations_df.select(
        "list_pos", exploded_levels.alias("naicstyp"), "location_id"
    ).withColumn(
        "url", build_report_url(base_url, tokens, col("naicstyp"), col("location_id"))
    )

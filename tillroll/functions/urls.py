"""Build report request URLs and extract request parameters from stored URLs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    when,
)

from tillroll.functions.places import STATEWIDE

REPORT_BASE_URL = "https://stats.revenue.example/results"

# Query string requesting all sectors as HTML. Placeholders: periods, sector level and location.
_REPORT_QUERY = (
    "?Year=%s&Code1=11&Code2=99&Sumby=n%s&SicNaics=2%s&Format=HTML&TaxType=45"
)


def build_report_url(
    base_url: str, tokens: Sequence[str], level: Column, location_id: Column
) -> Column:
    """Build a location's report URL for all given periods. Statewide URLs omit the location."""
    location_param = when(
        location_id != STATEWIDE, concat(lit("&Location="), location_id)
    )
    query = format_string(
        _REPORT_QUERY, lit(",".join(tokens)), level, location_param.otherwise("")
    )
    return concat(lit(base_url), query)


def requested_location(url: Column) -> Column:
    """Extract the location code from a request URL, defaulting to ``Statewide``."""
    return coalesce(_extract_value_after(url, "Location="), lit(STATEWIDE))


def requested_level(url: Column) -> Column:
    """Extract the sector level from a request URL, or null if it is absent."""
    return _extract_value_after(url, "Sumby=n")


def _extract_value_after(url: Column, prefix: str) -> Column:
    # Use a regex because codes are not URL-encoded and parse_url rejects URLs containing spaces.
    pattern = f"[?&]{prefix}([^&#]*)"
    return when(url.rlike(pattern), regexp_extract(url, pattern, 1))

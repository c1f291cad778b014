"""Helpers for parsing location codes and names.

The source has no county field. In its location list, each county starts with its unincorporated
area (the *county marker*), followed by the county's towns up to the next marker.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

STATE = "WA"
STATEWIDE = "Statewide"
COUNTY_MARKER = "Unincorporated"
CODE_LENGTH = 4


def extract_option_code(option_text: Column) -> Column:
    """Extract the untrimmed leading code from a form option such as ``0106 - Brannoch Ferry``."""
    return substring(option_text, 1, CODE_LENGTH)


def option_name(option_text: Column) -> Column:
    """Extract the name after the code in a form option, or an empty string if there is none."""
    return regexp_extract(option_text, "(?s) - (.*)", 1)


def clean_location_name(name: Column) -> Column:
    """Strip the closing HTML tag fragments found in location names in older slices."""
    return replace(replace(name, lit("<")), lit("/span>"))


def is_county_marker(name: Column) -> Column:
    """Return whether a location name marks the start of a county; false for null."""
    return coalesce(name.contains(COUNTY_MARKER), lit(False))


def opened_county(name: Column) -> Column:
    """Extract the county name from a county marker; null for any other location."""
    return when(name.contains(COUNTY_MARKER), replace(name, lit(f"{COUNTY_MARKER} ")))


def is_statewide(column: str = "location_id") -> Column:
    """Return whether a row is a statewide record; false for null."""
    return col(column).eqNullSafe(STATEWIDE)

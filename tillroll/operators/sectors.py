"""Lookup table mapping two-digit sector codes to names and chart labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    substring,
    when,
)

from tillroll.functions.markup import table_rows, extract_texts

# The source list has a header and this many sectors; it omits the code for other government filers.
LISTED_SECTORS = 20
UNLISTED_CODE = 99
UNLISTED_NAME = "Other Govmt."

# Codes in the current sector list, with ranges expanded.
SECTOR_CODES = (
    11,
    21,
    22,
    23,
    31,
    32,
    33,
    42,
    44,
    45,
    48,
    49,
    51,
    52,
    53,
    54,
    55,
    56,
    61,
    62,
    71,
    72,
    81,
    92,
    99,
)

_CODE_OR_RANGE = r"^[0-9]{2}(?:-[0-9]{2})?\z"


def build_sector_lookup(pages_df: DataFrame, renames_df: DataFrame) -> DataFrame:
    """Build ``codes, names, short_names`` from the latest complete snapshot of the sector list.

    Ranges such as ``31-33`` expand to one row per code, and duplicate codes keep their first entry.
    Labels come from ``renames_df`` (``long_name, short_name``), falling back to the sector name.
    """
    unlisted_df = pages_df.sparkSession.range(1, numPartitions=1).select(
        lit(LISTED_SECTORS).alias("pos"),
        lit(UNLISTED_CODE).alias("codes"),
        lit(UNLISTED_NAME).alias("names"),
    )
    return (
        _parse_sector_list(pages_df)
        .unionByName(unlisted_df)
        # Coalesce to avoid a shuffle; there are only twenty ranges of two-digit codes.
        .coalesce(1)
        .groupBy("codes")
        .agg(min_by("names", "pos").alias("names"))
        .join(renames_df, col("names") == col("long_name"), "left")
        .select("codes", "names", coalesce("short_name", "names").alias("short_names"))
    )


def _parse_sector_list(pages_df: DataFrame) -> DataFrame:
    latest_df = (
        pages_df.select("page_id", table_rows(col("html")).alias("grid"))
        .filter(size("grid") > LISTED_SECTORS)
        .orderBy(desc("page_id"))
        .limit(1)
    )
    rows_df = latest_df.select(
        posexplode(F.slice("grid", 2, LISTED_SECTORS)).alias("pos", "cells")
    )
    rows_df = rows_df.select("pos", extract_texts(col("cells")).alias("texts"))

    code, name = get("texts", 0), get("texts", 1)
    low = substring(code, 1, 2).try_cast("int")
    high = substring(code, -2, 2).try_cast("int")
    is_valid_entry = code.rlike(_CODE_OR_RANGE) & (low <= high) & name.isNotNull()
    codes = explode(when(is_valid_entry, sequence(low, high)))
    return rows_df.select("pos", codes.alias("codes"), name.alias("names"))


def with_labels(df: DataFrame, sectors_df: DataFrame, how: str = "left") -> DataFrame:
    """Add ``short_names`` by joining on ``naics``. Unmatched rows are kept unless ``how`` is inner."""
    # Always safe to broadcast: distinct two-digit codes limit the lookup to 100 rows.
    labels_df = broadcast(sectors_df.select("codes", "short_names"))
    return df.join(labels_df, col("naics") == col("codes"), how).drop("codes")

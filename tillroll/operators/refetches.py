"""Detect changes between successive fetches of the same report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    sha2,
    struct,
    to_json,
    when,
)

from tillroll.operators.joins import is_broadcastable, lookup_join
from tillroll.operators.ordering import RangeWindow
from tillroll.operators.reports import is_loaded, parse_reports, explode_report_rows
from tillroll.sources.workspace import measured


def diff_reports(pages_df: DataFrame) -> DataFrame:
    """Return the rows that differ between each loaded page and its location's previous loaded page.

    Rows match on period label and sector as strings; duplicate keys in a page use the first row.
    """
    loaded_df = measured(
        parse_reports(_filter_refetched_pages(pages_df)).filter(is_loaded())
    )
    # A page joins to at most two pairs: as the later page of one and the earlier page of the next.
    pair_pages_df = _find_changed_page_pairs(loaded_df).withColumn(
        "page_id", explode(array("later", "earlier"))
    )
    rows_df = explode_report_rows(
        loaded_df.join(measured(pair_pages_df), "page_id"), "later", "earlier"
    )

    row_struct = struct("row_pos", struct("total_taxable", "units").alias("cells"))
    comparison_df = rows_df.groupBy("later", "earlier", "year_label", "naics").agg(
        F.min(when(col("page_id") == col("earlier"), row_struct))["cells"].alias("old"),
        F.min(when(col("page_id") == col("later"), row_struct))["cells"].alias("new"),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return comparison_df.filter(~old.eqNullSafe(new)).select(
        col("later").alias("page_id"),
        "year_label",
        "naics",
        col("earlier").alias("previous_page_id"),
        change_type.alias("change"),
        old["total_taxable"].alias("old_taxable"),
        new["total_taxable"].alias("new_taxable"),
        old["units"].alias("old_units"),
        new["units"].alias("new_units"),
    )


def _filter_refetched_pages(pages_df: DataFrame) -> DataFrame:
    """Filter out locations with only one page, if possible without shuffling the documents.

    If there are too many refetched ids to broadcast, all pages are parsed in their existing
    partitions. Single pages are then dropped later because they have no page to pair with.
    """
    ids_df = pages_df.select("location_seq", "page_id")
    locations_df = ids_df.groupBy("location_seq").count().filter(col("count") > 1)
    refetched_df = measured(
        lookup_join(ids_df, locations_df, ["location_seq"], "semi").select("page_id")
    )
    return (
        pages_df.join(broadcast(refetched_df), "page_id", "semi")
        if is_broadcastable(refetched_df)
        else pages_df
    )


def _find_changed_page_pairs(loaded_df: DataFrame) -> DataFrame:
    """Return the ``later`` and ``earlier`` ids of successive pages whose tables differ."""
    digest = sha2(to_json("rows"), 256).alias("digest")
    digests_df = loaded_df.select("location_seq", "fetched_at", "page_id", digest)
    window = RangeWindow(
        digests_df, order_by=["fetched_at", "page_id"], partition_by=["location_seq"]
    )
    pairs_df = window.select(
        "*", window.lag(struct("page_id", "digest")).alias("before")
    )
    return pairs_df.filter(col("digest") != col("before.digest")).select(
        col("page_id").alias("later"), col("before.page_id").alias("earlier")
    )

"""Compute each county's *sector mix*: the share of each sector in its sales.

A mix is a sparse map from code to share, holding only the county's own codes. Dirty input can have
unbounded code cardinality, so no dense vector over all codes is ever built.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
)

from tillroll.functions.amounts import safe_ratio, widen_amount
from tillroll.sources.workspace import checkpoint_dataframe


def compute_sector_mixes(facts: DataFrame) -> DataFrame:
    """Return ``county_name, mix``. Every fact must have a county, a sector and positive sales."""
    sector_sales = facts.groupBy("county_name", "naics").agg(
        F.sum(widen_amount("sales")).alias("sales")
    )
    sales_by_code = map_from_entries(sort_array(collect_list(struct("naics", "sales"))))
    counties = sector_sales.groupBy("county_name").agg(
        sales_by_code.alias("mix"), F.sum("sales").alias("total")
    )
    mix = transform_values("mix", lambda _, sales: safe_ratio(sales, "total"))
    return checkpoint_dataframe(counties.select("county_name", mix.alias("mix")))


def explode_mixes(mixes: DataFrame) -> DataFrame:
    """Explode each ``mix`` into one row per entry, with ``naics`` and ``share``."""
    return mixes.select("*", explode("mix").alias("naics", "share")).drop("mix")

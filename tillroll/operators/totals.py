"""Sales and unit aggregations for the published exports.

Facts are not deduplicated. Facts with a null county or date are excluded, and facts with an unknown
sector count only toward all-sector totals. Annual totals are never derived from quarterly data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from tillroll.functions.periods import ANNUAL, GRAINS, QUARTERLY
from tillroll.functions.places import STATEWIDE
from tillroll.operators.rows import all_not_null
from tillroll.operators.sectors import with_labels


@dataclass(frozen=True)
class ExportSpec:
    """Layout of an export table. ``keys`` defines its leading columns and sort order."""

    name: str
    grain: str
    keys: tuple[str, ...]
    sums_codes: bool = False

    @property
    def by_sector(self) -> bool:
        """Whether the export is grouped by sector."""
        return "naics" in self.keys


FINEST_KEYS = ("county_name", "date", "naics")
_COUNTY_SECTOR_KEYS = ("county_name", "short_names", "naics", "date")

COUNTY_SECTOR_QUARTERLY = ExportSpec(
    "county_sector_quarterly", QUARTERLY, _COUNTY_SECTOR_KEYS
)
COUNTY_SECTOR_ANNUAL = ExportSpec("county_sector_annual", ANNUAL, _COUNTY_SECTOR_KEYS)
COUNTY_QUARTERLY = ExportSpec("county_quarterly", QUARTERLY, ("county_name", "date"))
# Downstream consumers of this export expect a column with the sum of the sector codes.
COUNTY_ANNUAL = ExportSpec(
    "county_annual", ANNUAL, ("county_name", "date"), sums_codes=True
)
STATE_QUARTERLY = ExportSpec("state_quarterly", QUARTERLY, ("date",))
STATE_ANNUAL = ExportSpec("state_annual", ANNUAL, ("date",))
STATE_SECTOR_ANNUAL = ExportSpec(
    "state_sector_annual", ANNUAL, ("naics", "short_names", "date")
)

COUNTY_EXPORTS = (
    COUNTY_SECTOR_QUARTERLY,
    COUNTY_SECTOR_ANNUAL,
    COUNTY_QUARTERLY,
    COUNTY_ANNUAL,
)
STATE_EXPORTS = (STATE_QUARTERLY, STATE_ANNUAL, STATE_SECTOR_ANNUAL)


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def sum_sales_by(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``sales`` grouped by ``keys``."""
    return facts.groupBy(*keys).agg(*sum_measures("sales"))


def filter_countable_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts eligible for totals and add the sector code as a ``code_sum`` measure."""
    return facts.filter(
        col("datetyp").isin(*GRAINS) & all_not_null("county_name", "date")
    ).select(
        "datetyp",
        "county_name",
        "date",
        "naics",
        coalesce("naics", lit(0)).alias("code_sum"),
        "sales",
        "units",
    )


def get_finest_keys(exports: Sequence[ExportSpec]) -> list[str]:
    """Return the subset of county, date and sector keys that any of the exports groups by."""
    return [key for key in FINEST_KEYS if any(key in export.keys for export in exports)]


def preaggregate_totals(
    facts: DataFrame, keys: Sequence[str] = FINEST_KEYS
) -> DataFrame:
    """Aggregate `filter_countable_facts` output by grain and ``keys`` for reuse across exports."""
    return facts.groupBy("datetyp", *keys).agg(
        *sum_measures("code_sum", "sales", "units")
    )


def compute_export_totals(
    facts: DataFrame,
    export: ExportSpec,
    sectors: DataFrame | None,
    summed_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `filter_countable_facts` output for one export, then join any sector labels.

    If the input comes from `preaggregate_totals`, pass its grouping keys as ``summed_by``. A
    sector-level export with exactly those keys skips re-aggregation.
    """
    measures = sum_measures("sales", "units")
    if export.sums_codes:
        measures.insert(0, F.sum("code_sum").alias("naics"))
    keys = [key for key in export.keys if key != "short_names"]
    totals = facts.filter(col("datetyp") == export.grain)
    is_aggregated = export.by_sector and set(keys) == set(summed_by)
    if not is_aggregated:
        totals = totals.groupBy(*keys).agg(*measures)
    if export.by_sector:
        totals = with_labels(totals, sectors, "inner").select(
            *export.keys, "sales", "units"
        )
    return totals


def compute_label_totals(labelled_rows: DataFrame) -> DataFrame:
    """Aggregate by county, label and date, computing ``Statewide`` subtotals in the same pass."""
    keys = ["county_name", "short_names", "date"]
    totals = labelled_rows.groupingSets([keys, keys[1:]], *keys).agg(
        (grouping("county_name") == 1).alias("is_subtotal"),
        *sum_measures("sales", "units")
    )
    county = when(col("is_subtotal"), STATEWIDE).otherwise(col("county_name"))
    return totals.select(
        "is_subtotal", county.alias("county_name"), *keys[1:], "sales", "units"
    )

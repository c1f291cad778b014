"""Reconcile quarterly sales with separately reported annual totals by iterative proportional fitting.

Each county's sector-by-quarter matrix is stored in one row per year. Alternating row and column
scaling multiplies each cell by a sector factor and a quarter factor, and the sector factors can be
derived from the quarter factors. The iteration therefore tracks only four values and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillroll.functions.amounts import sum_where
from tillroll.functions.arrays import array_sum, bind
from tillroll.functions.periods import ANNUAL, calendar_year
from tillroll.functions.quarters import all_positive, quarter_sums, year_total


def balance_quarters(facts: DataFrame, sweeps: int) -> DataFrame:
    """Return ``county_name, year, naics, quarter, sales, balanced_sales`` for complete sectors.

    A sector is complete if its annual total and all four quarters are positive. Each sweep scales
    the quarters to their initial shares of the annual total, then each sector to its annual sales.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be positive, not {sweeps}")
    annual_sales = sum_where(col("datetyp") == ANNUAL)
    sector = col("sector")
    cells = arrays_zip(
        sector["quarters"].alias("sales"),
        _apply_quarter_factors(sector, col("factors")).alias("balanced_sales"),
    )
    return (
        facts.groupBy("county_name", calendar_year(), "naics")
        .agg(annual_sales.alias("annual"), quarter_sums().alias("quarters"))
        .filter((col("annual") > 0) & all_positive(col("quarters")))
        .groupBy("county_name", "year")
        .agg(
            sort_array(collect_list(struct("naics", "annual", "quarters"))).alias(
                "sectors"
            )
        )
        .withColumn("factors", _fit_quarter_factors(col("sectors"), sweeps))
        .select("county_name", "year", "factors", explode("sectors").alias("sector"))
        .select(
            "county_name",
            "year",
            "sector.naics",
            posexplode(cells).alias("index", "cell"),
        )
        .select(
            "county_name",
            "year",
            "naics",
            (col("index") + 1).alias("quarter"),
            "cell.*",
        )
    )


def _fit_quarter_factors(sectors: Column, sweeps: int) -> Column:
    def fit_to_targets(targets: Column) -> Column:
        def update_factors(factors: Column, _: Column) -> Column:
            totals = _sum_by_quarter(
                transform(
                    sectors, lambda sector: _apply_quarter_factors(sector, factors)
                )
            )
            return transform(totals, lambda total, i: factors[i] * targets[i] / total)

        # Skip the first sweep: it scales all quarters equally, which sector scaling cancels out.
        remaining_sweeps = array_repeat(lit(0), sweeps - 1)
        return aggregate(remaining_sweeps, array_repeat(lit(1.0), 4), update_factors)

    initial_totals = _sum_by_quarter(sectors["quarters"])
    return bind(
        _scale_to_total(initial_totals, array_sum(sectors["annual"])), fit_to_targets
    )


def _apply_quarter_factors(sector: Column, factors: Column) -> Column:
    """Multiply a sector's quarterly sales by ``factors``, then rescale to its annual total."""
    weighted = zip_with(
        sector["quarters"], factors, lambda sales, factor: sales * factor
    )
    return _scale_to_total(weighted, sector["annual"])


def _scale_to_total(quarters: Column, total: Column) -> Column:
    return bind(
        quarters,
        lambda values: transform(values, lambda x: x * total / year_total(values)),
    )


def _sum_by_quarter(matrix: Column) -> Column:
    return aggregate(
        matrix,
        array_repeat(lit(0.0), 4),
        lambda totals, row: zip_with(totals, row, lambda total, cell: total + cell),
    )

"""Two-way fixed effects model of log sales by location and sector, solved exactly for each year.

There is one effect per location, but each is just the mean of that location's residuals.
Eliminating them leaves one normal equation per sector and year. Tasks compute partial sums of
those equations, the small system is solved, and the location effects are recovered row by row.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    exp,
    inline,
    log,
    size,
    struct,
    transform,
    zip_with,
)

from tillroll.functions.arrays import array_sum


def build_location_baskets(sector_sales: DataFrame) -> DataFrame:
    """Return one row per ``year`` and ``location_id``, with its ``codes`` and their ``amounts``."""
    baskets = sector_sales.groupBy("year", "location_id").agg(
        collect_list(struct("naics", "sales")).alias("cells")
    )
    return baskets.select(
        "year",
        "location_id",
        col("cells.naics").alias("codes"),
        col("cells.sales").alias("amounts"),
    )


def fit_sector_effects(baskets: DataFrame) -> DataFrame:
    """Return one row per ``year``, with ``effects`` mapping sectors to least-squares effects."""
    terms = baskets.select("year", "codes", "amounts").mapInPandas(
        _compute_equation_terms,
        "year int, naics int, other int, weight double, target double",
    )
    return (
        terms.groupBy("year", "naics", "other")
        .agg(F.sum("weight").alias("weight"), F.sum("target").alias("target"))
        .groupBy("year")
        .applyInPandas(_solve_effects, "year int, effects map<int, double>")
    )


def predict_sales(baskets: DataFrame, effects: DataFrame) -> DataFrame:
    """Return ``year, location_id, naics, sales, expected_sales`` for every observation."""
    residuals = zip_with(
        "amounts", "effects", lambda sales, effect: log(sales) - effect
    )
    location_effect = array_sum(residuals) / size("codes")
    exploded_sectors = inline(arrays_zip("codes", "amounts", "effects"))
    return (
        baskets.join(effects, "year")
        .withColumn("effects", transform("codes", lambda code: col("effects")[code]))
        .withColumn("level", location_effect)
        .select(
            "year",
            "location_id",
            "level",
            exploded_sectors.alias("naics", "sales", "effect"),
        )
        .withColumn("expected_sales", exp(col("level") + col("effect")))
        .drop("level", "effect")
    )


def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for ``weight @ effects = target``, one row per matrix entry."""
    for batch in batches:
        for year, baskets in batch.groupby("year"):
            sizes = baskets["codes"].map(len).to_numpy()
            basket_idx = np.repeat(np.arange(len(baskets)), sizes)
            codes, sector_idx = np.unique(
                np.concatenate(baskets["codes"].array), return_inverse=True
            )
            log_sales = np.log(np.concatenate(baskets["amounts"].array))

            incidence = np.zeros((len(baskets), len(codes)))
            incidence[basket_idx, sector_idx] = 1
            weight = np.diag(incidence.sum(axis=0)) - incidence.T @ (
                incidence / sizes[:, None]
            )
            target = np.bincount(
                sector_idx,
                log_sales - (np.bincount(basket_idx, log_sales) / sizes)[basket_idx],
            )

            i, j = np.nonzero(incidence.T @ incidence)
            yield pd.DataFrame(
                {
                    "year": year,
                    "naics": codes[i],
                    "other": codes[j],
                    "weight": weight[i, j],
                    "target": np.diag(target)[i, j],
                }
            )


def _solve_effects(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one year's normal equations.

    Effects are identified only up to a constant within each connected component of sectors linked
    by shared locations, so the effect of each component's first sector is fixed at 0.
    """
    weight = terms.pivot(index="naics", columns="other", values="weight")
    target = terms.groupby("naics")["target"].sum().to_numpy()
    is_free = _find_connected_components(weight.notna().to_numpy()) != np.arange(
        len(weight)
    )

    effects = np.zeros(len(weight))
    effects[is_free] = np.linalg.solve(
        weight.fillna(0).to_numpy()[np.ix_(is_free, is_free)], target[is_free]
    )
    effects_by_code = dict(zip(weight.index.tolist(), effects.tolist()))
    return pd.DataFrame({"year": [terms["year"].iloc[0]], "effects": [effects_by_code]})


def _find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each sector with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels

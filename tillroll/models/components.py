"""Principal component analysis of the sector mixes without materialising the covariance matrix.

Uses the locally optimal block conjugate gradient method (LOBPCG; Knyazev, 2001). A few dozen trial
vectors are stored in a table with one row per NAICS code. Each iteration multiplies them by the
covariance through two joins with the mixes, and collects only a small Gram matrix to the driver.
If there are no more codes than trial vectors, the first iteration is exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    expr,
    lit,
    posexplode,
    sequence,
    transform,
)

from tillroll.functions.arrays import nested_literal
from tillroll.models.mixes import explode_mixes
from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import create_small_table
from tillroll.sources.workspace import measured, scratch

# The trial vectors form three blocks of this size: estimates, residuals and search directions.
BLOCK_SIZE = 16
MAX_ITERATIONS = 500
# Convergence threshold on the norm of the residual ``covariance @ loading - variance * loading``.
TOLERANCE = 2e-7

_SCHEMA = "component int, naics int, variance double, loading double"


def compute_principal_components(mixes: DataFrame, n_components: int) -> DataFrame:
    """Return the mixes' leading covariance eigenvectors as ``component, naics, variance, loading``."""
    spark = mixes.sparkSession
    shares = explode_mixes(mixes)
    n_counties = mixes.count()
    if n_counties < 2:
        return create_small_table(spark, [], _SCHEMA)
    block_size = max(BLOCK_SIZE, 2 * n_components)
    initial_row = transform(
        sequence(lit(1), lit(3 * block_size)), lambda i: F.hash("naics", i) / 2**31
    )
    trial_vectors = shares.select("naics").distinct().withColumn("row", initial_row)

    with scratch(spark) as materialize:
        for _ in range(MAX_ITERATIONS):
            augmented = materialize(
                _with_moments(materialize(trial_vectors), shares, 3 * block_size)
            )
            variances, residual_norms, coefficients = _rayleigh_ritz(
                _compute_gram_matrix(augmented), block_size, n_counties
            )
            if residual_norms[:n_components].max() <= TOLERANCE:
                return measured(
                    _compute_loadings(
                        augmented, coefficients, variances[:n_components].clip(min=0)
                    )
                )
            trial_vectors = _multiply_by_matrix(augmented, coefficients)
    raise RuntimeError(f"the components did not settle in {MAX_ITERATIONS} iterations")


def _with_moments(trial_vectors: DataFrame, shares: DataFrame, width: int) -> DataFrame:
    """Return the augmented matrix [S, X'XS, column sums of X] for mixes X and trial vectors S."""
    scores = shares.join(trial_vectors, "naics").groupBy("county_name")
    scores = scores.agg(_weighted_sum("row", width).alias("scores"))
    moments = lookup_join(shares, scores, ["county_name"], "inner").groupBy("naics")
    moments = moments.agg(
        array_append(_weighted_sum("scores", width), F.sum("share")).alias("more")
    )
    return trial_vectors.join(moments, "naics").select(
        "naics", concat("row", "more").alias("row")
    )


def _weighted_sum(array_col: str, width: int) -> Column:
    """Sum an array column element-wise within a group, weighting each row by its ``share``."""
    sums = ", ".join(f"sum(share * {array_col}[{i}])" for i in range(width))
    return expr(f"array({sums})")


def _rayleigh_ritz(
    gram: np.ndarray, block_size: int, n_counties: int
) -> tuple[np.ndarray, ...]:
    """Return the leading Ritz values, their residual norms and the next trial vectors.

    Full-length vectors are represented by their coefficients over the columns of `_with_moments`.
    """
    width = 3 * block_size
    trial_vectors, moments, sums = np.split(
        np.eye(2 * width + 1), [width, 2 * width], axis=1
    )
    cov_products = (moments - sums @ (sums.T @ gram @ trial_vectors) / n_counties) / (
        n_counties - 1
    )

    scale = 1 / np.sqrt(np.diag(gram)[:width] + 1e-24)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[:width, :width] * np.outer(scale, scale)
    )
    is_independent = eigenvalues > 1e-6
    basis = (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
    variances, rotation = np.linalg.eigh(
        basis.T @ trial_vectors.T @ gram @ cov_products @ basis
    )
    variances = variances[::-1][:block_size]
    ritz_coeffs = basis @ rotation[:, ::-1][:, :block_size]

    residuals = cov_products @ ritz_coeffs - trial_vectors @ ritz_coeffs * variances
    coefficients = np.hstack(
        [
            trial_vectors @ ritz_coeffs,
            residuals,
            trial_vectors[:, block_size:] @ ritz_coeffs[block_size:],
        ]
    )
    residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))
    return (
        variances,
        residual_norms,
        np.pad(coefficients, [(0, 0), (0, width - coefficients.shape[1])]),
    )


def _compute_gram_matrix(rows: DataFrame) -> np.ndarray:
    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrices = (np.stack(batch["row"]) for batch in batches)
        total = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
        yield pd.DataFrame({"cell": range(len(total)), "product": total})

    sums = (
        rows.mapInPandas(compute_partial_gram, "cell int, product double")
        .groupBy("cell")
        .sum("product")
    )
    entries = np.array([product for _, product in sorted(sums.collect())])
    return entries.reshape(round(len(entries) ** 0.5), -1)


def _multiply_by_matrix(rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(row=list(np.stack(batch["row"]) @ matrix))

    return rows.mapInPandas(multiply, "naics int, row array<double>")


def _compute_loadings(
    augmented: DataFrame, coefficients: np.ndarray, variances: np.ndarray
) -> DataFrame:
    vectors = _multiply_by_matrix(augmented, coefficients[:, : len(variances)])
    variance = nested_literal(variances.tolist(), "array<double>")[col("place")]
    return vectors.select("naics", posexplode("row").alias("place", "loading")).select(
        (col("place") + 1).alias("component"),
        "naics",
        variance.alias("variance"),
        "loading",
    )

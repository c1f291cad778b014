"""Tests for sector mix peer search, clustering and PCA against brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests.building import append_rows, make_fact
from tests.comparing import collect_sorted_rows, run_sql
from tillroll.models.clustering import refine_clusters
from tillroll.models.components import TOLERANCE
from tillroll.models.peers import find_nearest_peers
from tillroll.plans.modelling import (
    cluster_counties,
    sector_mix_components,
    similar_counties,
)
from tillroll.sources.tables import create_small_table


def expected_mixes(input_dir) -> pd.DataFrame:
    sector_totals = run_sql(
        """SELECT county_name, naics, sum(sales)::DOUBLE AS sales FROM stored_facts
        WHERE datetyp = 'A' AND sales > 0 AND county_name IS NOT NULL AND naics IS NOT NULL
        GROUP BY ALL""",
        input_dir,
    )
    sales = (
        sector_totals.to_pandas()
        .pivot(index="county_name", columns="naics", values="sales")
        .fillna(0)
    )
    return sales.div(sales.sum(axis=1), axis=0)


def make_mixes_df(spark, mixes: pd.DataFrame):
    rows = ((county, list(mix[mix > 0].items())) for county, mix in mixes.iterrows())
    return create_small_table(spark, rows, "county_name string, mix map<int, double>")


def peer_similarity_gaps(peers_df: DataFrame, mixes: pd.DataFrame) -> np.ndarray:
    """Validate the peer rankings and return each similarity gap to the exact peer at that rank."""
    unit_vectors = mixes.div(np.linalg.norm(mixes, axis=1), axis=0)
    cosine_matrix = unit_vectors @ unit_vectors.T
    n_peers = min(5, len(mixes) - 1)
    gaps = []
    for county, peers in (
        peers_df.toPandas().sort_values("place").groupby("county_name")
    ):
        similarities = cosine_matrix[county].drop(county)
        assert (
            list(peers["place"]) == list(range(1, n_peers + 1))
            and peers["peer_name"].is_unique
        )
        assert peers["similarity"].is_monotonic_decreasing
        assert np.allclose(
            peers["similarity"], similarities[peers["peer_name"]], atol=1e-9
        )
        gaps.extend(
            similarities.nlargest(n_peers).to_numpy() - peers["similarity"] - 1e-9
        )
    assert len(gaps) == n_peers * len(mixes)
    return np.array(gaps)


def make_clustered_mixes(n_counties: int) -> pd.DataFrame:
    shares = np.random.default_rng(1).dirichlet([0.3] * 20, size=n_counties)
    shares[::3] = shares[0]
    return pd.DataFrame(shares, index=[f"County {n}" for n in range(n_counties)])


@pytest.fixture(params=["sample_dir", "awkward_dir", "many_codes_dir"])
def tables_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_codes_dir(spark, tmp_path_factory) -> str:
    """Write facts for 80 counties with 20 shared sectors and 5,000 rare nine-digit codes in total."""
    rng = np.random.default_rng(2)
    input_dir = tmp_path_factory.mktemp("many_codes")
    common_sales = [
        (n, code, rng.gamma(0.5, 300)) for n in range(80) for code in range(11, 31)
    ]
    rare_sales = [
        (n % 80, 900_000_000 + 7 * n, rng.gamma(0.5, 40)) for n in range(5000)
    ]
    facts = [
        make_fact(county_name=f"C{n}", naics=code, sales=1 + int(x))
        for n, code, x in common_sales + rare_sales
    ]
    append_rows(input_dir, "stored_facts", facts)
    return str(input_dir)


def test_peer_similarity_is_within_tolerance(spark, tables_dir):
    gaps = peer_similarity_gaps(
        similar_counties(spark, tables_dir), expected_mixes(tables_dir)
    )
    assert np.mean(gaps <= 0.02) >= 0.95


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_full_search_radius_finds_all_peers_within_tolerance(spark, tolerance):
    mixes = make_clustered_mixes(1200)
    peers_df = find_nearest_peers(
        make_mixes_df(spark, mixes), 5, tolerance, reach=1, block_rows=60
    )
    assert all(peer_similarity_gaps(peers_df, mixes) <= tolerance)


def test_half_search_radius_has_high_recall(spark):
    mixes = make_clustered_mixes(3600)
    peers_df = find_nearest_peers(make_mixes_df(spark, mixes), 5, 0.02, reach=0.5)
    assert np.mean(peer_similarity_gaps(peers_df, mixes) <= 0.02) > 0.99


def test_centroids_converge_to_cluster_means(spark, tables_dir, output_dir):
    mixes = expected_mixes(tables_dir)
    assignments = (
        cluster_counties(spark, tables_dir, output_dir)
        .toPandas()
        .set_index("county_name")
    )
    assignments = assignments.loc[mixes.index]
    centroids = mixes.groupby(assignments["cluster"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids.to_numpy(), axis=2)
    assert np.allclose(
        assignments["distance"], distances[range(len(mixes)), assignments["cluster"]]
    )
    assert np.mean(assignments["distance"] <= distances.min(axis=1) + 1e-9) >= 0.99
    saved_centroids = spark.read.parquet(f"{output_dir}/cluster_centres").toPandas()
    assert np.allclose(
        saved_centroids.pivot(index="cluster", columns="naics", values="share"),
        centroids,
    )


def test_empty_clusters_are_reinitialized(spark):
    mixes_df = make_mixes_df(
        spark, pd.DataFrame([[1, 0], [0.9, 0.1], [0, 1]], index=list("abc"))
    )
    assignments_df, _ = refine_clusters(mixes_df.selectExpr("*", "0 AS cluster"), k=3)
    assert collect_sorted_rows(assignments_df, "cluster") == [(0,), (1,), (2,)]


def test_components_are_the_leading_eigenvectors(spark, tables_dir):
    mixes = expected_mixes(tables_dir)
    covariance = np.cov(mixes, rowvar=False)
    eigenvalues = np.linalg.svd(mixes - mixes.mean(), compute_uv=False) ** 2 / (
        len(mixes) - 1
    )
    components = sector_mix_components(spark, tables_dir).toPandas()
    loadings = components.pivot(
        index="naics", columns="component", values="loading"
    ).to_numpy()
    variances = components.groupby("component")["variance"].first().to_numpy()
    assert np.allclose(variances, eigenvalues[:3])
    # Few codes use a direct solver; many codes use an iterative one that converges to TOLERANCE.
    tolerance = 1e-8 if len(covariance) < 48 else TOLERANCE
    assert np.allclose(covariance @ loadings, loadings * variances, atol=tolerance)
    assert np.allclose(loadings.T @ loadings, np.eye(3))


@pytest.mark.parametrize("n_counties, codes", [(1, [11, 44]), (3, [44]), (3, [11, 44])])
def test_models_handle_identical_sector_mixes(spark, input_dir, n_counties, codes):
    scale_factors = range(1, n_counties + 1)
    facts = [
        make_fact(county_name=f"C{n}", naics=code, sales=n * code)
        for n in scale_factors
        for code in codes
    ]
    append_rows(input_dir, "stored_facts", facts)

    assert all(
        peer_similarity_gaps(
            similar_counties(spark, input_dir), expected_mixes(input_dir)
        )
        <= 0
    )
    assert (
        collect_sorted_rows(cluster_counties(spark, input_dir), "cluster")
        == [(0,)] * n_counties
    )
    variances = [
        row.variance for row in sector_mix_components(spark, input_dir).collect()
    ]
    assert variances == pytest.approx([0] * len(codes) ** 2 if n_counties > 1 else [])

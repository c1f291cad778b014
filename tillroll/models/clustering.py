"""K-means clustering of counties by sector mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    lit,
    map_entries,
    map_filter,
    map_values,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.amounts import sum_where
from tillroll.functions.arrays import array_sum, index_of
from tillroll.models.mixes import explode_mixes
from tillroll.sources.tables import create_small_table
from tillroll.sources.workspace import checkpoint_dataframe, measured

SEED = 1
MAX_ITERATIONS = 300
# Clustering has converged once at most this fraction of counties would be reassigned.
REASSIGNMENT_TOLERANCE = 0.005
# NAICS codes are hashed into this many features for MLlib, so two-digit codes never collide.
HASHED_FEATURE_DIM = 101
# Minimum distance improvement for a reassignment, so rounding errors cannot cause oscillation.
_EPSILON = 1e-10
_MEMBERS_SCHEMA = "county_name string, cluster int, distance double"
_CENTROIDS_SCHEMA = "cluster int, naics int, share double"


def cluster_mixes(mixes: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Return assignments (``county_name, cluster, distance``) and centroids for ``k`` clusters.

    Clusters are never empty, and there are fewer than ``k`` only if there are fewer distinct mixes.
    MLlib clusters the hashed features, and the result is refined on the original mixes. Each
    centroid, as rows of ``cluster, naics, share``, is the exact mean of its members, and
    ``distance`` is Euclidean.
    """
    k = mixes.select(map_entries("mix")).distinct().limit(k).count()
    if k == 0:
        return tuple(
            create_small_table(mixes.sparkSession, [], schema)
            for schema in (_MEMBERS_SCHEMA, _CENTROIDS_SCHEMA)
        )
    if k == 1:
        return refine_clusters(mixes.withColumn("cluster", lit(0)), k)
    hashed_mixes = checkpoint_dataframe(
        mixes.withColumn("features", array_to_vector(_hash_features(col("mix"))))
    )
    model = KMeans(k=k, seed=SEED, predictionCol="cluster").fit(hashed_mixes)
    return refine_clusters(model.transform(hashed_mixes).drop("features"), k)


def refine_clusters(members: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Run Lloyd's algorithm from initial ``cluster`` assignments to convergence; see `cluster_mixes`.

    An empty cluster is reseeded with the county farthest from its centroid, excluding singleton
    clusters.
    """
    assigned_distance = col("distances")[col("cluster")]
    should_reassign = assigned_distance > array_min("distances") + _EPSILON
    for _ in range(MAX_ITERATIONS):
        counts = dict(members.groupBy("cluster").count().collect())
        sizes = [counts.get(cluster, 0) for cluster in range(k)]
        centroids = measured(_compute_centroids(members, sizes))
        members = checkpoint_dataframe(_with_distances(members, centroids, k))

        if 0 in sizes:
            candidates = members.filter(lit(sizes)[col("cluster")] > 1)
            (farthest_county,) = candidates.agg(
                F.max(struct(assigned_distance, "county_name"))["county_name"]
            ).first()
            cluster = when(col("county_name") == farthest_county, sizes.index(0))
        elif members.filter(should_reassign).count() > REASSIGNMENT_TOLERANCE * sum(
            sizes
        ):
            cluster = when(
                should_reassign, index_of(col("distances"), array_min("distances"))
            )
        else:
            shares = centroids.select(
                "naics", posexplode("shares").alias("cluster", "share")
            )
            assignments = members.select(
                "county_name", "cluster", assigned_distance.alias("distance")
            )
            return assignments, shares.select("cluster", "naics", "share")
        members = members.withColumn("cluster", coalesce(cluster, "cluster")).drop(
            "distances"
        )
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} iterations")


def _hash_features(mix: Column) -> Column:
    def sum_bucket(bucket: Column) -> Column:
        bucket_shares = map_filter(
            mix, lambda code, _: pmod(code, HASHED_FEATURE_DIM) == bucket
        )
        return array_sum(map_values(bucket_shares))

    return transform(sequence(lit(0), lit(HASHED_FEATURE_DIM - 1)), sum_bucket)


def _compute_centroids(members: DataFrame, sizes: list[int]) -> DataFrame:
    """Return one row per NAICS code, with ``shares`` holding its mean share in each cluster."""
    means = (
        zeroifnull(sum_where(col("cluster") == cluster, "share")) / max(size, 1)
        for cluster, size in enumerate(sizes)
    )
    return explode_mixes(members).groupBy("naics").agg(array(*means).alias("shares"))


def _with_distances(members: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Add the ``distances`` to all centroids, joining each county only on the codes in its mix."""
    shares = [col("shares")[cluster] for cluster in range(k)]
    centroid_stats = centroids.agg(
        *(struct(F.sum(c**2), count_if(c > 0)) for c in shares)
    ).first()

    def distance_to(centroid: Column, squared_norm: float, n_codes: int) -> Column:
        unmatched_sum_sq = when(
            count_if(centroid > 0) < n_codes, F.abs(squared_norm - F.sum(centroid**2))
        )
        return sqrt(
            F.sum((col("share") - centroid) ** 2) + zeroifnull(unmatched_sum_sq)
        )

    distances = array(
        *(
            distance_to(centroid, *stats)
            for centroid, stats in zip(shares, centroid_stats)
        )
    )
    by_county = explode_mixes(members).join(centroids, "naics").groupBy("county_name")
    return members.join(by_county.agg(distances.alias("distances")), "county_name")

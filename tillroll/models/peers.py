"""Find each county's most similar counties without an all-pairs comparison.

The search is a pivot-based k-nearest-neighbour join (Lu et al., VLDB 2012) on sparse unit vectors:

1. Sampled pivots partition the counties into cells. Inner pivots partition each large cell into
   subcells (``district``), and a subcell with many identical mixes is salted into blocks.
2. Each county finds its top k peers within its own block.
3. It then probes only the cells and subcells whose boundary is close enough for them to hold a peer
   that beats its k-th by more than ``tolerance``. The denser the data, the smaller this radius.

``reach`` shrinks the search radius. At 1, every similarity is guaranteed to be within the tolerance
of the true one at its rank, and tolerance 0 is then exact. But in high dimensions a close peer
rarely lies directly across a boundary, so the radius is multiplied by ``reach`` to the power of the
k-th peer's similarity: a reach of 0.5 finds nearly all peers with a fraction of the probes. No task
holds more than about ``block_rows`` counties on each side of the join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    inline,
    lit,
    map_keys,
    map_values,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from tillroll.functions.arrays import array_sum, bind
from tillroll.models.cosines import (
    find_cells_within_radius,
    compute_cosine_similarities,
)
from tillroll.operators.joins import lookup_join
from tillroll.sources.workspace import checkpoint_dataframe

BLOCK_ROWS = 2000
# Top-level pivots are sent to every task, so cap their total codes. Larger cells get more subcells.
MAX_PIVOT_CODES = 1_000_000

_POINT_COLUMNS = ["county_name", "codes", "weights"]
_SUBCELL_KEYS = ["cell", "district"]
_PEERS_SCHEMA = "peers array<string>, similarities array<double>"
_LOCAL_SEARCH_SCHEMA = f"""
    county_name string, codes array<int>, weights array<double>, cell int, district int, block int,
    radius double, {_PEERS_SCHEMA}"""


def find_nearest_peers(
    mixes: DataFrame,
    k: int,
    tolerance: float,
    reach: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` peers by cosine of mixes: ``county_name, place, peer_name, similarity``."""
    weights = _l2_normalize(map_values("mix")).alias("weights")
    points = mixes.select("county_name", map_keys("mix").alias("codes"), weights)
    pivots = _sample_pivots(points)
    cell_points = checkpoint_dataframe(
        _assign_cells(points.withColumn("radius", lit(0.0)), pivots)
    )
    inner_pivots = checkpoint_dataframe(_sample_inner_pivots(cell_points, block_rows))
    subcell_points = checkpoint_dataframe(
        _assign_subcells(cell_points, inner_pivots, block_rows)
    )
    candidates = checkpoint_dataframe(
        _add_salt(subcell_points, _SUBCELL_KEYS, "block", block_rows)
    )

    def search_local_block(block: pd.DataFrame) -> pd.DataFrame:
        matches = _find_top_peers(block, block, k)
        radii = [
            _compute_search_radius(scores, k, tolerance, reach)
            for scores in matches["similarities"]
        ]
        return matches.assign(radius=radii)

    local_matches = checkpoint_dataframe(
        candidates.groupBy(*_SUBCELL_KEYS, "block").applyInPandas(
            search_local_block, _LOCAL_SEARCH_SCHEMA
        )
    )
    queries = local_matches.where(col("radius") > 0).select(
        *_POINT_COLUMNS, "radius", _block_key().alias("home")
    )
    routed_queries = _assign_subcells(
        checkpoint_dataframe(_assign_cells(queries, pivots)), inner_pivots, block_rows
    )
    salted_queries = _add_salt(
        checkpoint_dataframe(routed_queries), _SUBCELL_KEYS, "party", block_rows
    )
    cross_block_matches = _search_other_blocks(salted_queries, candidates, k)
    return _rank_peers(
        local_matches.select(*cross_block_matches.columns).unionByName(
            cross_block_matches
        ),
        k,
    )


def _search_other_blocks(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Match a subcell's query batches against its candidate blocks, skipping each query's own."""
    replicated_queries = _replicate_for_salts(
        queries, candidates, _SUBCELL_KEYS, "block"
    ).where(_block_key() != col("home"))
    replicated_candidates = _replicate_for_salts(
        candidates, queries, _SUBCELL_KEYS, "party"
    )

    def search(query_batch: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if query_batch.empty or block.empty:
            return pd.DataFrame()
        return _find_top_peers(query_batch, block, k)[
            ["county_name", "peers", "similarities"]
        ]

    cogroup_keys = [*_SUBCELL_KEYS, "block", "party"]
    cogrouped = replicated_queries.groupBy(*cogroup_keys).cogroup(
        replicated_candidates.groupBy(*cogroup_keys)
    )
    return cogrouped.applyInPandas(search, f"county_name string, {_PEERS_SCHEMA}")


def _rank_peers(matches: DataFrame, k: int) -> DataFrame:
    exploded_peers = inline(arrays_zip("peers", "similarities")).alias(
        "peer_name", "similarity"
    )
    rank_window = Window.partitionBy("county_name").orderBy(
        desc("similarity"), "peer_name"
    )
    return (
        matches.select("county_name", exploded_peers)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .select("county_name", "place", "peer_name", "similarity")
    )


def _l2_normalize(vector: Column) -> Column:
    l2_norm = sqrt(array_sum(transform(vector, lambda x: x * x)))
    return bind(l2_norm, lambda norm: transform(vector, lambda x: x / norm))


def _block_key() -> Column:
    return array(*_SUBCELL_KEYS, "block")


def _sample_pivots(points: DataFrame) -> pd.DataFrame:
    """Sample about sqrt(n) distinct mixes from n points to use as pivots."""
    n_points, max_codes = points.agg(count("*"), F.max(size("codes"))).first()
    n_pivots = max(1, min(math.isqrt(n_points), MAX_PIVOT_CODES // (max_codes or 1)))
    # Downsample by hash first so that each task does not send a full top-N to be merged.
    county_hash = xxhash64("county_name")
    downsampled = points.where(
        pmod(county_hash, n_points // (4 * n_pivots + 100) + 1) == 0
    )
    sample = (
        downsampled.orderBy(county_hash)
        .limit(n_pivots)
        .select("codes", "weights")
        .distinct()
    )
    return sample.orderBy("codes", "weights").toArrow().to_pandas()


def _sample_inner_pivots(cell_points: DataFrame, block_rows: int) -> DataFrame:
    """Sample pivots in cells larger than a block, targeting about half a block per subcell."""
    large_cells = cell_points.groupBy("cell").count().where(col("count") > block_rows)
    sample = cell_points.where(
        pmod(F.hash("cell", "county_name"), max(1, block_rows // 2)) == 0
    )
    return (
        sample.join(large_cells, "cell", "semi")
        .select("cell", "codes", "weights")
        .distinct()
    )


def _assign_cells(points: DataFrame, pivots: pd.DataFrame) -> DataFrame:
    """Emit each point once for its own ``cell`` and once per other cell within its ``radius``."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_route_to_pivots(batch, pivots, "cell") for batch in batches)

    return points.mapInPandas(route, points.withColumn("cell", lit(0)).schema)


def _assign_subcells(
    points: DataFrame, inner_pivots: DataFrame, block_rows: int
) -> DataFrame:
    """Assign subcells (``district``) like `_assign_cells`, using only each cell's own pivots."""

    def route(batch: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if pivots.empty:
            return batch.assign(district=0)
        return _route_to_pivots(batch, pivots.sort_values("order"), "district")

    salted_points = _add_salt(points, ["cell"], "share", block_rows)
    hashed_pivots = inner_pivots.withColumn("order", xxhash64("codes", "weights"))
    pivots = _replicate_for_salts(hashed_pivots, salted_points, ["cell"], "share")
    cogrouped = salted_points.groupBy("cell", "share").cogroup(
        pivots.groupBy("cell", "share")
    )
    schema = salted_points.withColumn("district", lit(0)).schema
    return cogrouped.applyInPandas(route, schema).drop("share")


def _route_to_pivots(
    points: pd.DataFrame, pivots: pd.DataFrame, output_col: str
) -> pd.DataFrame:
    cells = list(find_cells_within_radius(points, pivots, points["radius"].to_numpy()))
    row_indices = np.repeat(np.arange(len(points)), list(map(len, cells)))
    return points.iloc[row_indices].assign(**{output_col: np.concatenate(cells)})


def _add_salt(
    df: DataFrame, keys: list[str], salt_col: str, bucket_rows: int
) -> DataFrame:
    """Add a salt column that hashes each key's rows into buckets of about ``bucket_rows``."""
    bucket_counts = df.groupBy(*keys).agg(
        ceil(count("*") / bucket_rows).cast("int").alias("parts")
    )
    salt = pmod(F.hash("county_name", lit(salt_col)), "parts")
    return (
        lookup_join(df, bucket_counts, keys, "inner")
        .withColumn(salt_col, salt)
        .drop("parts")
    )


def _replicate_for_salts(
    df: DataFrame, salted: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value that ``salted`` has for its key."""
    replicated = lookup_join(
        df, salted.select(*keys, salt_col).distinct(), keys, "inner"
    )
    # Re-alias the columns: the two sides of a cogroup must not share columns from a common lineage.
    return replicated.toDF(*replicated.columns)


def _find_top_peers(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """Add up to ``k`` nearest ``peers`` in a block, and their ``similarities``, to each query."""
    similarity = compute_cosine_similarities(queries, block)
    self_indices = pd.Index(block["county_name"]).get_indexer(queries["county_name"])
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf

    n_top = min(k, len(block))
    top_indices = np.argpartition(similarity, -n_top, axis=1)[:, -n_top:]
    scores = np.take_along_axis(similarity, top_indices, axis=1)
    names = block["county_name"].to_numpy()[top_indices]
    is_peer = np.isfinite(scores)
    return queries.assign(
        peers=[row[mask] for row, mask in zip(names, is_peer)],
        similarities=[row[mask] for row, mask in zip(scores, is_peer)],
    )


def _compute_search_radius(
    similarities: np.ndarray, k: int, tolerance: float, reach: float
) -> float:
    """Return the search radius. Past a boundary at distance d, cosine is at most sqrt(1 - d*d)."""
    if len(similarities) < k:
        return math.inf
    kth_similarity = min(similarities)
    return reach**kth_similarity * math.sqrt(
        max(0.0, 1 - (kth_similarity + tolerance) ** 2)
    )

"""Exact filters that find the pairs of sets which could link two groups, and lose none of them.

With shingles ordered from rare to common, two sets overlap at most in what follows the first one
they share (Xiao et al., 2008). That limits the size of a partner, the ``room``, at each shingle. A
passage that many documents share comes last, where no room is left.

Edited copies of one text pass that filter, so each set also has a bitmap of parities. Two sets
differ in at least as many shingles as their bitmaps do in bits (Sandes, Teodoro and Melo, 2020).
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    row_number,
    size,
)

from tillroll.llm.ragged import parent_indices
from tillroll.operators.joins import lookup_join

PARITY_WORDS = 32


def parity_bitmaps(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each set, a row of 64-bit words in which every element has flipped one bit."""
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    words, bits = np.divmod(elements % np.uint64(64 * PARITY_WORDS), np.uint64(64))
    places = parent_indices(np.diff(offsets)) * PARITY_WORDS + words.view(np.int64)
    np.bitwise_xor.at(bitmaps.reshape(-1), places, np.uint64(1) << bits)
    return bitmaps.view(np.int64)


def meets_threshold(part: Column, whole: Column, share: Fraction) -> Column:
    """Whether ``part / whole`` is at least a share, in whole numbers."""
    return part * share.denominator >= whole * share.numerator


def has_multiple_components() -> Column:
    """An aggregate: whether the rows differ in ``component_id``."""
    return F.min("component_id") != F.max("component_id")


def prefix_shingles(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Each shingle that could be the first which a set shares with a near set of another group.

    ``sets`` has ``doc_id``, ``component_id``, ``shingles`` and ``parity``. The result stays good
    when groups are merged later.
    """
    sized = sets.withColumn("size", size("shingles").cast("long"))
    held = sized.select(
        "doc_id", "component_id", "size", explode("shingles").alias("shingle")
    )
    uses = held.groupBy("shingle").agg(
        count("*").alias("uses"), has_multiple_components().alias("mixed")
    )
    from_the_end = Window.partitionBy("doc_id").orderBy(desc("uses"), "shingle")
    both = (
        col("rest")
        * (similarity.numerator + similarity.denominator)
        / similarity.numerator
    )
    return (
        lookup_join(held, uses.filter("mixed").drop("mixed"), ["shingle"], "inner")
        .withColumn("rest", row_number().over(from_the_end).cast("long"))
        .filter(meets_threshold(col("rest"), col("size"), similarity))
        .select("doc_id", "shingle", "size", (floor(both) - col("size")).alias("room"))
        .join(sets.select("doc_id", "parity"), "doc_id")
    )


def find_cross_group_pairs(entries: DataFrame, similarity: Fraction) -> DataFrame:
    """``a``, a set ``b`` of another group that is no larger, and the ``distance`` of their bitmaps.

    ``entries`` are `leading_shingles` with their ``component_id``. A pair comes once for each of
    those that it shares.
    """
    own = ["component_id", "doc_id", "size", "room", "parity"]
    others = entries.filter(col("size") <= col("room"))
    others = others.select(
        "shingle", *(col(name).alias(f"other_{name}") for name in own)
    )
    fits = (col("other_size") <= least("size", "room")) & (
        col("size") <= col("other_room")
    )

    # Entries meet one summary per group first, so members of a large group never meet each other.
    summaries = others.groupBy("shingle", "other_component_id").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_room").alias("other_room"),
        _map_bitmap_words("bit_and(other_parity[{0}])").alias("always"),
        _map_bitmap_words("bit_or(other_parity[{0}])").alias("ever"),
    )
    from_group = _count_set_bits(
        "always[{0}] & ~parity[{0}] | parity[{0}] & ~ever[{0}]"
    )
    promising = (
        lookup_join(entries, summaries, ["shingle"], "inner")
        .filter((col("component_id") != col("other_component_id")) & fits)
        .filter(_is_similar(from_group, 2 * col("size"), similarity))
        .select("shingle", "other_component_id", *own)
    )
    distance = _count_set_bits("parity[{0}] ^ other_parity[{0}]").alias("distance")
    return (
        promising.join(others, ["shingle", "other_component_id"])
        .filter(
            fits & _is_similar(distance, col("size") + col("other_size"), similarity)
        )
        .select(col("doc_id").alias("a"), col("other_doc_id").alias("b"), distance)
    )


def _is_similar(differing: Column, both_sizes: Column, similarity: Fraction) -> Column:
    return meets_threshold(both_sizes - differing, both_sizes + differing, similarity)


def _map_bitmap_words(template: str) -> Column:
    return expr(f"array({', '.join(map(template.format, range(PARITY_WORDS)))})")


def _count_set_bits(template: str) -> Column:
    """The bits that an expression has set over all words, spelt out to stay in generated code."""
    return expr(
        " + ".join(
            f"bit_count({template.format(word)})" for word in range(PARITY_WORDS)
        )
    )

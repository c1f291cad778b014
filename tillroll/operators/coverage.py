"""Find the requested periods that are missing for each location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    col,
    exists,
    expr,
    inline,
    when,
)

from tillroll.functions.arrays import nested_literal
from tillroll.functions.periods import parse_period_token
from tillroll.sources.tables import create_small_table

_WORD_BITS = 64


def missing_periods(facts: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Return ``location_id, token, datetyp, period_start, is_interior`` for each missing period.

    A gap is interior if the location has requested periods of that grain before and after it.
    """
    periods = {token: parse_period_token(token) for token in tokens}
    expected = nested_literal(
        [
            {"token": token, "datetyp": grain, "period_start": start_date}
            for token, (grain, start_date) in periods.items()
        ],
        "array<struct<token: string, datetyp: string, period_start: date>>",
    )

    def is_present(index: Column) -> Column:
        word = col("words")[(index / _WORD_BITS).cast("int")]
        return bit_get(word, index % _WORD_BITS) == 1

    gaps = _build_presence_bitmaps(facts, list(periods.values())).select(
        "location_id",
        F.filter(expected, lambda _, index: is_present(index)).alias("present"),
        inline(F.filter(expected, lambda _, index: ~is_present(index))),
    )
    same_grain = F.filter("present", lambda period: period["datetyp"] == col("datetyp"))
    present_dates = same_grain["period_start"]
    gap_date = col("period_start")
    is_interior = exists(present_dates, lambda d: d < gap_date) & exists(
        present_dates, lambda d: d > gap_date
    )
    return gaps.withColumn("is_interior", is_interior).drop("present")


def _build_presence_bitmaps(facts: DataFrame, periods: Sequence[tuple]) -> DataFrame:
    """Build a bitmap (``words``) per location, with a bit set for each period that has a row."""
    calendar = create_small_table(
        facts.sparkSession,
        [(*period, *divmod(index, _WORD_BITS)) for index, period in enumerate(periods)],
        "datetyp string, period_start date, word int, bit int",
    )
    words = [
        bit_or(when(col("word") == word_index, expr("shiftleft(1L, bit)")).otherwise(0))
        for word_index in range(len(periods) // _WORD_BITS + 1)
    ]
    return (
        facts.join(broadcast(calendar), ["datetyp", "period_start"], "left")
        .groupBy("location_id")
        .agg(array(*words).alias("words"))
    )

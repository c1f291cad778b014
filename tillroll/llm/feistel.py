"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    transform,
)

from tillroll.functions.arrays import drop_first

ROUNDS = 10


def digit(value: Column, radix: Column | int) -> Column:
    """Build a struct for one mixed-radix digit, with a ``value`` from 0 to ``radix - 1``."""
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def permute(digits: Column, key: str, tweak: Column) -> Column:
    """Permute a number using ``key`` and ``tweak``, returning digit values in the same radices.

    This is a Feistel network with digit-wise modular addition, as in FFX mode (Bellare, Rogaway
    and Spies, 2010). Each round adds a keyed hash of the right half to the left half and swaps the
    two. Every round is invertible, so distinct inputs always map to distinct outputs.
    """

    def feistel_round(halves: Column, round_number: Column) -> Column:
        def shift_digit(left_digit: Column, position: Column) -> Column:
            right = halves["right"]["value"].cast("array<string>")
            keyed_hash = sha2(
                concat_ws(",", lit(key), tweak, round_number, position, right), 384
            )
            shift = conv(F.left(keyed_hash, lit(15)), 16, 10).cast("long")
            return digit(
                (left_digit["value"] + shift) % left_digit["radix"], left_digit["radix"]
            )

        return _pack_halves(halves["right"], transform(halves["left"], shift_digit))

    midpoint = shiftright(size(digits), 1)
    return aggregate(
        sequence(lit(1), lit(ROUNDS)),
        _pack_halves(F.slice(digits, 1, midpoint), drop_first(digits, midpoint)),
        feistel_round,
        lambda halves: concat(halves["left"], halves["right"])["value"],
    )


def _pack_halves(left: Column, right: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"))

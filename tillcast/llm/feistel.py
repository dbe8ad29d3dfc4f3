"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Black and Rogaway, 2002). Rounds alternate between the digits
at even and odd positions, shifting one half by a keyed SHA-256 of the other. Every digit stays
below its radix, so the permutation is format-preserving without cycle walking.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from tillcast.llm.arrays import let

N_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by a secret key, or the inverse of that permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Apply the cipher to a digit array. Each tweak and radix array has its own permutation."""
        subkey = lit(hashlib.sha256(self.key.encode()).hexdigest())
        direction = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column, domain: Column) -> Column:
            radix = domain["radices"]
            fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
            message = [
                domain["tweak"],
                radix.cast("string"),
                round_index,
                fixed_half.cast("string"),
            ]

            def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                offset = conv(substring(sha2(concat(seed, i), 256), 1, 15), 16, 10)
                shifted = pmod(digit + direction * offset.cast("long"), radix[i])
                return when(i % 2 == round_index % 2, shifted).otherwise(digit)

            return let(
                sha2(concat_ws("|", subkey, *message), 256),
                lambda seed: transform(
                    state, lambda digit, i: shift_digit(seed, digit, i)
                ),
            )

        return let(
            struct(radices.alias("radices"), tweak.alias("tweak")),
            lambda domain: aggregate(
                lit(list(range(N_ROUNDS))[::direction]),
                digits.cast("array<long>"),
                lambda state, round_index: apply_round(state, round_index, domain),
            ),
        )

"""Column expressions over arrays, for the operators that use only built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(gaps: Column, values: Column) -> Column:
    """The first gap, the first value, the second gap and so on, as one string."""
    return array_join(
        zip_with(gaps, values, lambda gap, one: concat_ws("", gap, one)), ""
    )


def cumulative_sums(numbers: Column) -> Column:
    """The sum up to and including each element, by doubling in n log n steps."""

    def add_earlier(sums: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level.cast("int"))
        return transform(
            sums, lambda x, at: x + coalesce(get(sums, at - reach), lit(0))
        )

    def summed(values: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(values) + 1)))
        return aggregate(levels, values, add_earlier)

    return let(numbers.cast("array<long>"), summed)

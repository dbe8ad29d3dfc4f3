"""Column expression helpers shared by several operators."""

import json
import math
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    rint,
    shiftrightunsigned,
    size,
    xxhash64,
)


def sql_double(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"{float(value)!r}D"


def double_array_sql(values: Iterable[float]) -> str:
    """Format an array of doubles as a SQL literal."""
    return f"array({', '.join(map(sql_double, values))})"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quote_identifier(column: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + column.replace("`", "``") + "`"


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def poisson_draw(seed: int, *columns: Column | str) -> Column:
    """Draw a deterministic Poisson count with mean 1: the row's weight in a bootstrap resample."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(16)))
    draw = uniform_draw(seed, *columns)
    return size(F.filter(lit(cdf), lambda bound: bound <= draw))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round a double as NumPy does: scale, round to an integer with ties to even, scale back."""
    return rint(value * 10**decimals) / 10**decimals

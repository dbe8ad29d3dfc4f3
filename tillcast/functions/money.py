"""Exact money arithmetic.

Prices are decimals with a scale of 4, so products and sums are exact in any order and have enough
precision for any unit count. High-precision decimals are slow, so jobs aggregate units per product
first where possible.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def to_euros(amount: Column | str) -> Column:
    """Cast a decimal amount to a double in euros. Apply this last, after all aggregation."""
    return (col(amount) if isinstance(amount, str) else amount).cast("double")


def revenue() -> Column:
    """Compute a row's exact revenue from ``unitssold`` and the unit ``price``."""
    return expr("unitssold * price")


def cost_of_goods() -> Column:
    """Compute a row's exact cost from ``unitssold`` and the unit ``cost``."""
    return expr("unitssold * cost")


def profit() -> Column:
    """Compute a row's exact profit; null if its units, price or cost is null."""
    return expr("unitssold * (price - cost)")

"""Daily time series, packed as one row per series.

A packed series has its key columns and ``history``, an array of ``(ds, y)`` sorted by date. The
array has one element per day, so its size is bounded by the date range regardless of the number
of input lines. Once packed, a series can be split, fitted and predicted without another shuffle.
Days without an observation are omitted, not zero-filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    sort_array,
    struct,
)

HORIZON = 90
HOLDOUT = 30


def pack_series(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``(ds, y)`` into a sorted ``history``. Expects at most one row per key and day."""
    history = sort_array(collect_list(struct("ds", "y")))
    return daily.groupBy(*keys).agg(history.alias("history"))


def split_holdout(series: DataFrame, n_days: int = HOLDOUT) -> DataFrame:
    """Move the latest ``n_days`` observations, or all if fewer, from history to ``holdout``."""
    if n_days < 1:
        raise ValueError(f"A holdout needs at least one day, not {n_days}")
    n_train = f"greatest(size(history) - {n_days}, 0)"
    return series.withColumns(
        {
            "history": expr(f"slice(history, 1, {n_train})"),
            "holdout": expr(f"slice(history, {n_train} + 1, {n_days})"),
        }
    )


def split_at_cutoff(
    series: DataFrame, cutoff_col: str, n_days: int = HOLDOUT
) -> DataFrame:
    """End history at ``cutoff_col`` and use the next ``n_days`` calendar days as ``holdout``."""
    day_offset = f"datediff(day.ds, {cutoff_col})"
    return series.withColumns(
        {
            "history": expr(f"filter(history, day -> {day_offset} <= 0)"),
            "holdout": expr(
                f"filter(history, day -> {day_offset} BETWEEN 1 AND {n_days})"
            ),
        }
    )


def unpack_split(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per observation, with ``split`` 'train' (history) or 'test' (holdout)."""
    days = series.selectExpr(
        *keys,
        "size(history) AS n_train",
        "posexplode(concat(history, holdout)) AS (place, day)",
    )
    return days.selectExpr(
        *keys, "day.*", "if(place < n_train, 'train', 'test') AS split"
    )


def latest_day(series: DataFrame) -> Column:
    """Return the latest date across all series as a scalar subquery."""
    return series.selectExpr("max(array_max(history.ds))").scalar()


def days_after(start_col: str, horizon: int = HORIZON) -> Column:
    """Build a ``(ds, y)`` array of the ``horizon`` days after ``start_col``, with null ``y``."""
    if horizon < 0:
        raise ValueError(f"A horizon cannot be negative, as {horizon} is")
    day = "named_struct('ds', date_add(origin, ahead + 1), 'y', NULL)"
    return expr(
        f"transform(array_repeat({start_col}, {horizon}), (origin, ahead) -> {day})"
    )


def history_and_future(horizon: int = HORIZON) -> Column:
    """Concatenate a series' history with the ``horizon`` days after its ``last_ds``."""
    return concat("history", days_after("last_ds", horizon))


def gaps(days: DataFrame, keys: Sequence[str], min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` calendar days between the distinct dates of each key."""
    previous_ds = lag("ds").over(Window.partitionBy(*keys).orderBy("ds"))
    return days.select(
        *keys,
        date_add(previous_ds, 1).alias("gap_start"),
        date_sub("ds", 1).alias("gap_end"),
        (datediff("ds", previous_ds) - 1).alias("n_days"),
    ).filter(col("n_days") >= min_days)

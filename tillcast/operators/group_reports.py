"""Reports on any grouping of a store feature table, such as learned segments or known site types.

Means are unweighted across stores, so a group's ratio is the mean of its per-store ratios.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
)

from tillcast.functions.expressions import round_half_even
from tillcast.operators.execution import materialize
from tillcast.operators.feature_table import to_long
from tillcast.operators.lookup import lookup
from tillcast.operators.quantiles import QUARTILES, exact_quantiles

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

# Added to the range of the group means so equal means scale to 0 instead of dividing by zero.
_RANGE_FLOOR = 1e-9


def summary(stores_df: DataFrame, group_col: str, features: Sequence[str]) -> DataFrame:
    """Return ``n_stores`` and the feature means per group, rounded half-even to two decimals."""
    means = [round_half_even(avg(feature), 2).alias(feature) for feature in features]
    return stores_df.groupBy(group_col).agg(count("*").alias("n_stores"), *means)


def feature_means(
    stores_df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Return ``n_stores`` and ``mean_value`` for each group and ``feature``."""
    return (
        to_long(stores_df, [group_col], features)
        .groupBy(group_col, "feature")
        .agg(count("*").alias("n_stores"), avg("value").alias("mean_value"))
    )


def profile(stores_df: DataFrame, group_col: str, features: Sequence[str]) -> DataFrame:
    """Return the feature means with a ``normalized`` column, min-max scaled across groups."""
    feature_window = Window.partitionBy("feature")
    min_mean, max_mean = (
        agg_fn("mean_value").over(feature_window) for agg_fn in (F.min, F.max)
    )
    normalized = (col("mean_value") - min_mean) / (max_mean - min_mean + _RANGE_FLOOR)
    return feature_means(stores_df, group_col, features).withColumn(
        "normalized", normalized
    )


def paginate_members(
    stores_df: DataFrame, group_col: str, page_size: int = 1000
) -> DataFrame:
    """Return :func:`list_members` for each group, with at most ``page_size`` names per ``page``.

    The sort is range-partitioned, so no task has to hold a whole group. Page numbers are increasing
    but not consecutive.
    """
    sorted_df = stores_df.select(group_col, "storename", "store_id").orderBy(
        group_col, "storename", "store_id"
    )
    paged_df = sorted_df.withColumn(
        "page", expr(f"monotonically_increasing_id() div {page_size}")
    )
    return list_members(paged_df, group_col, "page")


def list_members(stores_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_stores`` and the sorted, comma-separated store names (``stores``) per group.

    The string grows with the group size. Use :func:`paginate_members` for large groups.
    """
    names = array_join(sort_array(collect_list("storename")), ", ")
    return stores_df.groupBy(*group_cols).agg(
        count("*").alias("n_stores"), names.alias("stores")
    )


def with_fences(
    stores_df: DataFrame, group_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Return the ``value`` per store and ``metric``, with its group's quartiles and Tukey fences."""
    values_df = to_long(stores_df, ["store_id", group_col], metrics).withColumnRenamed(
        "feature", "metric"
    )
    quartiles_df = materialize(exact_quantiles(values_df, [group_col, "metric"]))
    margin = IQR_MULTIPLIER * expr("q3 - q1")
    fences = {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    return lookup(values_df, quartiles_df.withColumns(fences), group_col, "metric")


def box_stats(fences_df: DataFrame, group_col: str) -> DataFrame:
    """Compute box plot statistics for each group and metric.

    Each whisker ends at the most extreme value within its fence, or at the quartile if that value
    lies inside the box.
    """
    return fences_df.groupBy(
        group_col, "metric", col("n").alias("n_stores"), *QUARTILES
    ).agg(
        expr("least(min(value) FILTER (WHERE value >= low_fence), q1) AS whisker_low"),
        expr(
            "greatest(max(value) FILTER (WHERE value <= high_fence), q3) AS whisker_high"
        ),
        expr("count_if(value < low_fence OR value > high_fence) AS n_outliers"),
    )


def find_outliers(fences_df: DataFrame, group_col: str) -> DataFrame:
    """Return values strictly outside the fences, with the ``side`` and ``fence`` they exceed."""
    return fences_df.filter("value < low_fence OR value > high_fence").selectExpr(
        "store_id",
        "metric",
        group_col,
        "if(value < low_fence, 'low', 'high') AS side",
        "value",
        "if(value < low_fence, low_fence, high_fence) AS fence",
    )

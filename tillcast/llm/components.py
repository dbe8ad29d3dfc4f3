"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
)

from tillcast.llm.corpus import checkpoint
from tillcast.llm.groups import with_group_aggregates


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges point from a ``node`` to a smaller ``parent``. The smallest node of a component has
    no output row. Each iteration redirects a node's edge from its smallest parent to that parent's
    smallest parent (pointer jumping), which halves the tree depth. The node's other edges move to
    its smallest parent, which merges trees. Iteration stops when all trees are stars.
    """
    edges = checkpoint(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        endpoints = edges.select(
            "node", "parent", explode(array("node", "parent")).alias("end")
        )
        # The minimum parent over an endpoint's incident edges is its smallest parent, or the
        # endpoint itself if it has none.
        min_parents = (
            with_group_aggregates(
                endpoints, "end", ["node", "parent"], lowest=(F.min, "parent")
            )
            .groupBy("node", "parent")
            .agg(
                max_by("lowest", "end").alias("best"),
                min_by("lowest", "end").alias("above"),
            )
        )
        source_node = expr("if(parent = best, node, best)")
        edges = checkpoint(
            min_parents.filter(source_node != col("above")).select(
                greatest(source_node, "above").alias("node"),
                least(source_node, "above").alias("parent"),
                expr("parent != best OR parent != above AS moved"),
            )
        )
    return edges.drop("moved")

"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic rather than linear in the length of the longest chain, and
the edge count never grows. A node's neighbours are only aggregated, never collected into a list,
and joins are salted to handle skew at star centres.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import materialize, release_materialized
from tagtide.operators.joins import salted_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the minimum node in that component.

    ``input_edges`` has each edge's endpoints in ``a`` and ``b``. The minimum node itself is omitted
    from the ``node`` column.
    """
    pairs = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(pairs.filter(F.col("high") != F.col("low")).distinct())
    while True:
        nodes = materialize(_summarize_neighbourhoods(edges))
        if nodes.filter("unsettled").isEmpty():
            release_materialized(nodes)
            return edges.toDF("node", "component")
        large_star_edges = materialize(_large_star(edges, nodes))
        release_materialized(edges, nodes)
        min_neighbours = materialize(
            large_star_edges.groupBy("high").agg(F.min("low").alias("least"))
        )
        edges = materialize(_small_star(large_star_edges, min_neighbours))
        release_materialized(large_star_edges, min_neighbours)


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute ``least``, the minimum of each node and its neighbours.

    ``unsettled`` flags nodes that are not yet a star centre or a leaf.
    """
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    min_node = F.min("low")
    is_unconverged = (min_node < F.col("node")) & (F.count("*") > 1)
    return endpoints.groupBy("node").agg(
        min_node.alias("least"), is_unconverged.alias("unsettled")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(edges, nodes.withColumnRenamed("node", "low"), "low")
    return joined.select("high", F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, min_neighbours, "high").filter(
        F.col("low") != F.col("least")
    )
    return (
        joined.select("low", "least")
        .union(min_neighbours)
        .toDF("high", "low")
        .distinct()
    )

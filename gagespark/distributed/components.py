"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and even a long chain needs only a logarithmic number of steps. All edges of a component end
up at its root, so the joins salt high-degree nodes to handle the skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from gagespark.distributed.joins import join_lookup
from gagespark.distributed.staging import IterationCheckpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    endpoint_cols = edge_list.columns
    checkpoint = IterationCheckpoint("edges")
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = checkpoint.replace(edges.where(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = checkpoint.replace(step(edges).distinct())
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges,
        _find_min_neighbours(edges).toDF("root", "smallest"),
        ["root"],
        "left",
        split_by="node",
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"], split_by="root")
    return joined.select(relinked_node.alias("node"), col("smallest").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the `smallest` neighbour of each `node` that has a smaller neighbour."""
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "node", "neighbour"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return node_stats.where(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()

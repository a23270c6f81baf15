"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.tables import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. In each iteration, every node merges into the
    node with the lowest hash among itself and its neighbours. This shrinks any graph by a constant
    factor, so even a long chain converges in a few iterations.
    """
    graph = checkpoint(_symmetrize_edges(edges))
    components = graph.select("node", F.col("node").alias("component")).distinct()
    for iteration in count():
        if graph.isEmpty():
            return components
        merges = checkpoint(_merges(graph, iteration))
        components = _relabel_nodes(components, "component", merges)
        contracted = _relabel_nodes(
            _relabel_nodes(graph, "node", merges), "neighbour", merges
        )
        graph = checkpoint(
            contracted.where(F.col("node") != F.col("neighbour")).distinct()
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def directed_edge(src: str, dst: str) -> Column:
        return F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))

    return edges.select(
        F.inline(F.array(directed_edge("a", "b"), directed_edge("b", "a")))
    )


def _merges(graph: DataFrame, iteration: int) -> DataFrame:
    def hash_node(name: str) -> Column:
        return F.struct(
            F.xxhash64(name, F.lit(iteration)).alias("lot"), F.col(name).alias("holder")
        )

    representative = F.min(F.least(hash_node("node"), hash_node("neighbour")))["holder"]
    return graph.groupBy(F.col("node").alias("merged")).agg(
        representative.alias("into")
    )


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, F.col(column) == F.col("merged"), "left")
    return joined.withColumn(column, F.coalesce("into", column)).select(df.columns)

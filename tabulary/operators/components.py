"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.operators.joins import null_safe_join
from tabulary.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node to the smallest id in its component, as (`node`, `root`) rows.

    `edge_list` has two columns of type long. Nodes that are their own root are omitted.

    Each iteration hooks every node to its smallest neighbour, shortcuts that edge to the grandparent
    and rewires the node's other edges to the parents of their endpoints (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components"). Path lengths halve on each iteration
    and the edge count never grows. A high-degree node costs only a partial min aggregation and a
    join that Spark can split.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = stage(edges.where(F.col("node") != F.col("root")), "links")
    edge_count = edges.count()
    changed = edge_count > 0
    while changed:
        edges = stage(
            _shortcut_edges(edges.select("node", "root")), "links", edge_count
        )
        changed = edges.where("moved").count() > 0
    return edges.select("node", "root")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    joined = null_safe_join(edges, parents, ["node"])
    joined = null_safe_join(joined, parents.toDF("root", "grandparent"), ["root"])
    new_dst = F.coalesce("grandparent", "root")
    is_parent_edge = F.col("root") == F.col("parent")
    new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    return (
        joined.where(new_dst != new_src)
        .groupBy(
            F.greatest(new_dst, new_src).alias("node"),
            F.least(new_dst, new_src).alias("root"),
        )
        .agg(
            F.bool_or(~is_parent_edge | F.col("grandparent").isNotNull()).alias("moved")
        )
    )


def replace_with_roots(df: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    """Replace the ids in `id_column` with their roots from `connected_components`."""
    joined = null_safe_join(df, roots.withColumnRenamed("node", id_column), [id_column])
    return joined.withColumn(id_column, F.coalesce("root", id_column)).drop("root")

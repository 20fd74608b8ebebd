"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, stack, when

from wearline.llm.frames import salted_left_join, materialise
from wearline.tasks import map_partition_rows


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return (node, root) for every non-root node, where the root is the smallest node in its component.

    `edges` should be materialised and have columns (node, other). Before any shuffle, each task contracts its
    partition locally, holding at most `edges_per_task` edges in memory.
    """
    edges = edges.select("node", "other")
    coalesced_df = edges.coalesce(edges.count() // edges_per_task + 1)
    contracted_df = materialise(
        map_partition_rows(
            coalesced_df,
            partial(_contract_edges, size=edges_per_task),
            edges.schema.toDDL(),
        )
    )
    edges = _orient_edges(contracted_df, "node", "other")
    while not _is_star_forest(edges):
        grandparents_df = _get_min_parents(edges).withColumnRenamed("node", "parent")
        edges = _orient_edges(
            salted_left_join(edges, grandparents_df, "parent", "node"),
            "node",
            "parent",
            "lowest",
        )
        joined_df = salted_left_join(edges, _get_min_parents(edges), "node", "parent")
        node_to_relink = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        edges = _orient_edges(
            joined_df.withColumn("moved", node_to_relink), "moved", "lowest"
        )
    return edges.withColumnRenamed("parent", "root")


def _contract_edges(edges: Iterator[dict], size: int) -> Iterator[tuple]:
    """Run union-find on batches of `size` edges, linking each node to the smallest node in its local component."""

    def find_root(node: object) -> object:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batched(((edge["node"], edge["other"]) for edge in edges), size):
        parents = {}
        for endpoints in batch:
            min_root, max_root = sorted(map(find_root, endpoints))
            parents[max_root] = min_root
        yield from ((node, find_root(node)) for node in parents)


def _orient_edges(df: DataFrame, *node_columns: str) -> DataFrame:
    """Return distinct edges from each row's largest node to its smallest, dropping self-loops."""
    edges = df.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("parent")
    )
    return materialise(edges.where(col("node") != col("parent")).distinct())


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has degree 1."""
    endpoints_df = edges.select(
        stack(lit(2), "node", lit(True), "parent", lit(False)).alias(
            "end", "has_parent"
        )
    )
    flagged_df = endpoints_df.groupBy("end").agg(
        (bool_or("has_parent") & (count("*") > 1)).alias("tangled")
    )
    return flagged_df.where("tangled").count() == 0

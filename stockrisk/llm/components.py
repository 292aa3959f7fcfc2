"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stockrisk.sources.scratch import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``label`` of each ``node`` connected to another node by an edge (``a``, ``b``).

    Each iteration relabels every node with its best-ranked neighbour and drops the resulting self-loops.
    The first iteration ranks nodes by id, which immediately contracts stars centred on their smallest
    node. Later ranks are random, so even long chains converge in a logarithmic number of iterations.
    Each iteration is materialized, and uses only aggregations and joins that scale to nodes of any degree.
    """
    label_mappings = []
    while not label_mappings or not edges.isEmpty():
        mapping_df = materialize_as_parquet(
            _select_best_neighbours(edges, len(label_mappings))
        )
        label_mappings.append(mapping_df)
        for node_col in ("a", "b"):
            edges = (
                edges.join(mapping_df.toDF(node_col, "label"), node_col)
                .withColumn(node_col, col("label"))
                .drop("label")
            )
        canonical_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize_as_parquet(
            canonical_edges.filter(col("a") != col("b")).distinct()
        )

    labels = label_mappings.pop()
    for mapping_df in reversed(label_mappings):
        joined_df = mapping_df.join(labels.toDF("label", "later"), "label", "left")
        labels = joined_df.select("node", coalesce("later", "label").alias("label"))
    return labels


def _select_best_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        rank = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(rank.alias("draw"), col(node_col).alias("name"))

    best_endpoint = least(build_rank_key("a"), build_rank_key("b")).alias("best")
    endpoints = edges.filter(col("a") != col("b")).select(
        explode(array("a", "b")).alias("node"), best_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("best")["name"].alias("label"))

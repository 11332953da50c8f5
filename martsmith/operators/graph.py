"""Compute connected components by iterative graph contraction.

In each iteration, every node is assigned to the lowest-hash node among itself and its neighbours, and the
resulting groups become the nodes of a smaller graph (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020). A path of n nodes takes about log n iterations, compared with n for label
propagation. Adjacency lists are never collected, so a high-degree node is as cheap as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from martsmith.operators.joins import join_dimension
from martsmith.session import materialize, materialize_result


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with a representative member as its ``component``.

    Nodes with no edge to another node are omitted.
    """
    return materialize_result(
        edges.sparkSession, lambda: _find_components_by_contraction(edges), "components"
    )


def _find_components_by_contraction(edges: DataFrame) -> DataFrame:
    edges = _normalize_edges(edges.toDF("one", "other"))
    mappings = []
    while not edges.isEmpty():
        # Two iterations with the same seed collapse any star graph: the first moves the lowest hash to its centre.
        mapping = materialize(
            _find_min_priority_neighbours(edges, seed=len(mappings) // 2), "node-groups"
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "one", mapping), "other", mapping)
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings[1:]):
        components = materialize(
            _relabel_nodes(mapping, "component", components), "components"
        )
    return (
        _relabel_nodes(mappings[0], "component", components) if mappings else components
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("one") != col("other"))
    canonical_edges = non_loop_edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return materialize(canonical_edges.distinct(), "edges")


def _find_min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("one") <= hash_node("other"), col("one")).otherwise(
        col("other")
    )
    return (
        edges.select(
            explode(array("one", "other")).alias("node"),
            min_endpoint.alias("lower_end"),
        )
        .groupBy("node")
        .agg(min_by("lower_end", hash_node("lower_end")).alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined_df = join_dimension(df, mapping.toDF(column, "_group"), column)
    return joined_df.withColumn(column, coalesce("_group", column)).select(*df.columns)

"""Connected components of nodes linked, directly or transitively, by shared keys.

Uses randomized graph contraction: each node merges into its minimum neighbour under an ordering
that changes every iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration removes a constant fraction of the nodes in expectation, so even a
long chain takes O(log n) iterations. Fully contracted components need no further processing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from martwright.operators.lookup import lookup
from martwright.sources.scratch import (
    materialize,
    release_scratch_folder,
    create_scratch_folder,
)


def connected_groups(node_keys: DataFrame) -> DataFrame:
    """Return (node, component, size) for each distinct node in the (node, key) rows.

    Nodes that share a non-null key are connected. `component` is the minimum node in the
    connected component, and `size` is its node count.
    """
    node_keys = materialize(node_keys.select("node", "key").distinct())
    nodes = node_keys.select("node").distinct()
    labelled = nodes.join(_label_components(_star_edges(node_keys)), "node", "left")
    return _relabel_by_min_node(
        labelled.select("node", coalesce("label", "node").alias("label"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each endpoint of the (node, other) edges."""
    return _relabel_by_min_node(_label_components(edges.select("node", "other")))


def _relabel_by_min_node(labelled: DataFrame) -> DataFrame:
    labelled = materialize(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labelled, components, "label").drop("label")


def _star_edges(node_keys: DataFrame) -> DataFrame:
    """Link each key's nodes to its minimum node, giving n - 1 edges rather than all pairs."""
    hubs = (
        node_keys.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("node").alias("other"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        lookup(node_keys, hubs, "key").filter("node <> other").select("node", "other")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label), where two nodes share a label if and only if they are connected."""
    spark = edges.sparkSession
    merge_history: list[DataFrame] = []
    folder = create_scratch_folder(spark)
    edges = materialize(edges, folder)
    while not merge_history or not edges.isEmpty():
        merges = materialize(_merge_targets(edges, seed=len(merge_history)))
        previous_folder = folder
        folder = create_scratch_folder(spark)
        edges = materialize(_merged_edges(edges, merges), folder)
        release_scratch_folder(spark, previous_folder)
        merge_history.append(merges)

    labels = merge_history.pop()
    for merges in reversed(merge_history):
        final_labels = labels.toDF("label", "final")
        labels = lookup(merges, final_labels, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours under the seeded ordering.

    Seed 0 uses the natural order, which contracts every simple star into its hub in one iteration.
    """

    def sort_key(column: str) -> Column:
        return xxhash64(lit(seed), column) if seed else col(column)

    min_node = when(sort_key("node") < sort_key("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), min_node.alias("label")
    )
    return endpoints.groupBy("node").agg(
        min_by("label", sort_key("label")).alias("label")
    )


def _merged_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    relabelled = lookup(edges, merges.toDF("node", "one"), "node")
    relabelled = lookup(
        relabelled, merges.toDF("other", "two"), "other", keys_like=edges
    )
    return (
        relabelled.filter("one <> two")
        .selectExpr("greatest(one, two) AS node", "least(one, two) AS other")
        .distinct()
    )

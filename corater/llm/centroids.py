"""Compute subtree sums over a forest using centroid decomposition.

The nodes that hold more than half of a component's mass form a *heavy path* from its root, and the
deepest of them is the *centroid*. The centroid's subtree is summed once and added to every node on
that path. Removing the centroid leaves one component under each of its children and one above it,
each with at most half the mass, and these are split recursively in parallel. Each descendant
contributes to a node exactly once, through the first centroid between them. The number of rounds
is therefore at most logarithmic in the mass, regardless of tree depth.

Whole trees and large components are split with distributed joins. Small components are batched,
and each batch finishes its recursion locally within a task.

A node is identified by its ``depth`` and a ``path`` from the root that passes through it.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.tables import join_counted
from corater.operators.skew import Stripes, compute_lookup_salts, salted_join
from corater.workspace import pin

NODE = ["path", "depth"]

# Components above this size count as large and are salted across tasks, this many nodes per salt.
NODES_PER_STRIPE = 256

# Target number of nodes per batch of small components.
NODES_PER_BATCH = 4_096

_TOP = ["top_path", "top_depth"]


def compute_subtree_totals(
    nodes: DataFrame, edges: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Sum the integer ``value_cols`` over the subtree of each ``NODE``, including the node itself.

    Both inputs must be materialized. For each ``path`` and ``depth``, ``edges`` holds the paths
    that identify the ``node`` there and its ``parent``. ``nodes`` holds that parent, the value
    columns and a ``mass``: the subtree sum of any positive weight, used only to choose centroids.
    """
    splits, small_components = decompose_by_centroid(
        nodes.select(*NODE, "parent", "mass", *value_cols), edges
    )
    rounds = [split.withColumn("round", F.lit(i)) for i, split in enumerate(splits)]
    large_components = reduce(DataFrame.unionByName, rounds)
    component_keys = ["round", *_TOP]
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    totals = pin(
        large_components.where("is_centroid OR is_below")
        .groupBy(*component_keys)
        .agg(*sum_exprs)
    )
    partial_sums = join_counted(
        large_components.where("on_path").select(*component_keys, *NODE),
        totals,
        component_keys,
    )
    partial_sums = partial_sums.select(*NODE, *value_cols)

    num_batches = max(math.ceil(nodes.count() / NODES_PER_BATCH), 1)
    local_sums = (
        small_components.withColumn(
            "batch", F.pmod(F.xxhash64(*_TOP), F.lit(num_batches))
        )
        .groupBy("batch")
        .applyInArrow(
            lambda batch: _solve_small_components(batch, value_cols),
            partial_sums.schema.simpleString(),
        )
    )
    return partial_sums.union(local_sums).groupBy(*NODE).agg(*sum_exprs)


def decompose_by_centroid(
    nodes: DataFrame, edges: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Recursively split the trees at their centroids until no large component remains.

    Returns each round's nodes with their position relative to the centroid, and the nodes of the
    remaining small components. Every row includes the root of its component.
    """
    path_salts = compute_lookup_salts(nodes, ["path"], NODES_PER_STRIPE)
    roots = edges.where("depth = 0").selectExpr(
        "path", "node AS top_path", "depth AS top_depth"
    )
    remaining = pin(salted_join(nodes, roots, ["path"], stripes=path_salts))
    component_salts = compute_lookup_salts(remaining, _TOP, NODES_PER_STRIPE)
    splits = []
    small_components = []
    column_updates = {
        "top_path": F.expr("if(is_below, branch, top_path)"),
        "top_depth": F.expr("if(is_below, cut_depth + 1, top_depth)"),
        "mass": F.expr("if(on_path, mass - cut_mass, mass)"),
    }
    while component_salts.needed or not splits:
        splits.append(
            pin(
                _with_centroid_sides(
                    _with_centroids(remaining, component_salts),
                    edges,
                    path_salts.needed,
                )
            )
        )
        subcomponents = (
            splits[-1]
            .where("NOT is_centroid")
            .withColumns(column_updates)
            .select(*remaining.columns)
        )
        component_salts = compute_lookup_salts(subcomponents, _TOP, NODES_PER_STRIPE)
        with_salt_counts = component_salts.with_count(subcomponents, "stripes")
        small_components.append(with_salt_counts.where("stripes = 1").drop("stripes"))
        remaining = with_salt_counts.where("stripes > 1").drop("stripes")
    return splits, reduce(DataFrame.unionByName, small_components)


def _with_centroids(nodes: DataFrame, component_salts: Stripes) -> DataFrame:
    """Add the key and mass of each component's centroid to all of its nodes."""

    def join_to_nodes(component_stats: DataFrame) -> DataFrame:
        return join_counted(nodes, pin(component_stats), _TOP, stripes=component_salts)

    heavy_nodes = join_to_nodes(
        nodes.groupBy(*_TOP).agg(F.max("mass").alias("whole"))
    ).where("2 * mass > whole")
    centroids = heavy_nodes.groupBy(*_TOP).agg(
        F.max_by("path", "depth").alias("cut_path"),
        F.max("depth").alias("cut_depth"),
        F.min("mass").alias("cut_mass"),
    )
    return join_to_nodes(centroids)


def _with_centroid_sides(
    nodes: DataFrame, edges: DataFrame, has_long_paths: bool
) -> DataFrame:
    """Flag each node's position relative to the centroid.

    A node is below the centroid if it is deeper and its own path passes through the centroid.
    """
    branches = edges.selectExpr(
        "path", "parent cut_path", "depth - 1 cut_depth", "node branch"
    )
    join_keys = ["path", "cut_path", "cut_depth"]
    salts = None if has_long_paths else Stripes.none()
    return salted_join(
        pin(nodes) if has_long_paths else nodes, branches, join_keys, "left", salts
    ).select(
        "*",
        F.expr("mass >= cut_mass AS on_path"),
        F.expr("mass = cut_mass AS is_centroid"),
        F.expr("depth > cut_depth AND branch IS NOT NULL AS is_below"),
    )


def _solve_small_components(nodes: pa.Table, value_cols: Sequence[str]) -> pa.Table:
    """Decompose a batch of complete components locally and return each node's partial sums."""
    path, depth, mass = (nodes[name].to_numpy().copy() for name in (*NODE, "mass"))
    parent_keys = pd.MultiIndex.from_arrays(
        [np.asarray(nodes["parent"].fill_null(0)), depth - 1]
    )
    parent = pd.MultiIndex.from_arrays([path, depth]).get_indexer(parent_keys)
    node_index = np.arange(len(path))
    parent = np.where(parent < 0, node_index, parent)
    values = np.column_stack([nodes[name] for name in value_cols]).astype(np.int64)
    partial_sums = np.zeros_like(values)
    root = _find_roots(parent)
    # A removed centroid remains in the arrays as a singleton component with zero mass.
    while (on_path := 2 * mass > mass[root]).any():
        centroid_mass = mass.copy()
        np.minimum.at(centroid_mass, root[on_path], mass[on_path])
        is_centroid = on_path & (mass == centroid_mass[root])
        parent = np.where(is_centroid | is_centroid[parent], node_index, parent)
        next_root = _find_roots(parent)
        totals = np.zeros_like(values)
        in_centroid_subtree = is_centroid | (next_root != root)
        np.add.at(totals, root[in_centroid_subtree], values[in_centroid_subtree])
        partial_sums[on_path] += totals[root[on_path]]
        mass[on_path] -= centroid_mass[root[on_path]]
        root = next_root
    return pa.table([path, depth, *partial_sums.T], [*NODE, *value_cols])


def _find_roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent

"""Iterative algorithms on the rating graph and on neighbour lists.

Every loop checkpoints its state to the shared directory, so a lost executor costs at most a few
iterations, and releases checkpoints that it no longer needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import CELL_KEY_COLUMNS, Axis
from corater.operators.sizing import guard_broadcast
from corater.operators.skew import compute_lookup_salts, salted_join
from corater.workspace import pin, release_materialized

STEPS_PER_JOB = 5


def compute_k_core(ratings: DataFrame, min_items: int, min_users: int) -> DataFrame:
    """Return the largest subset in which users have ``min_items`` items and items ``min_users`` users.

    Each iteration recomputes degrees from the materialized distinct pairs and materializes only the
    remaining ids, until no more items are removed. The pairs are compacted whenever half of them
    have been pruned.
    """
    pairs = pin(ratings.select(*CELL_KEY_COLUMNS).distinct())
    salts = {axis: compute_lookup_salts(pairs, [axis.column]) for axis in Axis}
    n_stored_pairs = salts[Axis.ITEM].load

    def filter_by_ids(edges: DataFrame, ids: DataFrame, axis: Axis) -> DataFrame:
        return salted_join(edges, ids, [axis.column], "left_semi", salts[axis])

    def find_ids_with_min_degree(
        edges: DataFrame, axis: Axis, min_degree: int
    ) -> DataFrame:
        return pin(
            edges.groupBy(axis.column).count().filter(F.col("count") >= min_degree)
        )

    items = find_ids_with_min_degree(pairs, Axis.ITEM, min_users)
    previous_n_items = items.count()
    while True:
        users = find_ids_with_min_degree(
            filter_by_ids(pairs, items, Axis.ITEM), Axis.USER, min_items
        )
        release_materialized(items)
        items = find_ids_with_min_degree(
            filter_by_ids(pairs, users, Axis.USER), Axis.ITEM, min_users
        )
        n_items, n_pairs = items.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
        if n_items == previous_n_items:
            break
        if n_pairs <= n_stored_pairs / 2:
            stale_pairs = pairs
            pairs, n_stored_pairs = (
                pin(
                    filter_by_ids(
                        filter_by_ids(pairs, users, Axis.USER), items, Axis.ITEM
                    )
                ),
                n_pairs,
            )
            release_materialized(stale_pairs)
        release_materialized(users)
        previous_n_items = n_items
    release_materialized(pairs)
    core_user_ratings = salted_join(ratings, users, ["user_id"], "left_semi")
    return salted_join(core_user_ratings, items, ["item_id"], "left_semi").select(
        *ratings.columns
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map every linked non-root ``id`` to the smallest id in its component (``group_id``).

    ``links`` has ``id_a`` < ``id_b``. The alternating large-star and small-star steps of Kiveris
    et al. (2014) turn each component into a star. The number of iterations grows with the
    logarithm of the component's size, not with its diameter.
    """
    edges = pin(links.select(F.col("id_b").alias("high"), F.col("id_a").alias("low")))
    while not _is_star_forest(edges):
        intermediates = edges, pin(_large_star(edges))
        edges = pin(_small_star(intermediates[1]))
        release_materialized(*intermediates)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("group_id"))


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node ``id`` with its component's smallest id (``group_id``) and ``group_size``."""
    roots = find_component_roots(links)
    labeled_nodes = nodes.join(roots, "id", "left").withColumn(
        "group_id", F.coalesce("group_id", "id")
    )
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    with_sizes = salted_join(labeled_nodes, sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
    return with_sizes.select("id", "group_id", "group_size")


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return the PageRank ``weight`` of each node ``id`` after ``steps`` iterations.

    A node distributes ``damping`` of its weight along its ``edges`` (a bounded neighbour list) in
    proportion to their positive ``similarity``. All other weight, including that of dangling nodes
    (nodes without edges), is spread uniformly. Weights sum to 1, so this teleport mass is whatever
    was not propagated.

    Adjacency lists built from a symmetric similarity never point to a dangling node. The teleport
    mass then has a closed form, and several iterations run as one job that shuffles the lists once.
    If an edge does point to a dangling node, each iteration is materialized and its mass summed.
    """
    adjacency = pin(
        edges.filter(F.col("similarity") > 0)
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("neighbor_id", "similarity")).alias("links"),
            F.sum("similarity").alias("outflow"),
        )
    )
    targets = adjacency.select(F.explode("links.neighbor_id").alias("id")).distinct()
    has_dangling_targets = not targets.join(
        guard_broadcast(adjacency.select("id")), "id", "left_anti"
    ).isEmpty()
    n_nodes = max(nodes.count(), 1)
    n_dangling = n_nodes - adjacency.count()
    received, teleport_weight = (
        nodes.withColumn("received", F.lit(0.0)).limit(0),
        1 / n_nodes,
    )
    checkpoint = received

    def with_weight(df: DataFrame) -> DataFrame:
        weight = F.zeroifnull("received") + teleport_weight
        return df.join(received.hint("shuffle_hash"), "id", "left").withColumn(
            "weight", weight
        )

    for step in range(1, steps + 1):
        rate = damping * F.col("weight") / F.col("outflow")
        contributions = with_weight(adjacency).select(
            rate.alias("rate"), F.inline("links")
        )
        received = contributions.groupBy(F.col("neighbor_id").alias("id")).agg(
            F.sum(F.col("rate") * F.col("similarity")).alias("received")
        )
        if has_dangling_targets or step % STEPS_PER_JOB == 0:
            received, stale_checkpoint = pin(received), checkpoint
            checkpoint = received
            release_materialized(stale_checkpoint)
        if has_dangling_targets:
            propagated_mass = received.agg(F.sum("received")).first()[0]
        else:
            propagated_mass = damping * (1 - n_dangling * teleport_weight)
        teleport_weight = (1 - propagated_mass) / n_nodes
    return with_weight(nodes).select("id", "weight")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = salted_join(
        edges, min_neighbors.withColumnRenamed("high", "low"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = salted_join(edges, min_neighbors, ["high"])
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("all"), F.sum("is_high").alias("down")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()

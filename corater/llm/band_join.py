"""Cluster similar sets that share an LSH bucket by comparing them with bucket representatives.

Each bucket member is compared with the most central member, the *representative*. This resolves
all buckets of size two and links large groups of near-duplicates in linear time. A bucket is
*unresolved* if its other members still span several components. Comparing those pairwise would be
quadratic, so they fall back to the exact trie join, which ensures no similar pair is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.llm.tables import join_counted
from corater.llm.trie_join import ShardedTrie
from corater.operators.graph import find_component_roots
from corater.operators.skew import compute_lookup_salts, salted_join
from corater.workspace import pin, release_materialized

# Number of candidate pairs for one set that a single task handles before the key is salted.
PAIRS_PER_STRIPE = 256


def find_shared_buckets(bands: DataFrame) -> DataFrame:
    """Materialize the (``key``, ``node``) rows whose key has multiple nodes. Rows must be unique.

    A node's ``centrality`` is the total size of the shared buckets it belongs to.
    """
    bucket_sizes = pin(bands.groupBy("key").count().filter("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return pin(
        join_counted(bands, bucket_sizes, ["key"]).select("key", "node", centrality)
    )


def find_bucket_components(
    buckets: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Map each non-root ``id`` to the smallest node in its connected component (``group_id``).

    Edges connect materialized ``sets`` of ``shingles`` with a Jaccard similarity of at least
    ``threshold_pct`` percent. Similar nodes that share a bucket from ``find_shared_buckets``
    always end up in the same component.
    """
    set_sizes = pin(
        sets.select("node", F.size("shingles").cast("bigint").alias("size"))
    )
    members = join_counted(buckets, set_sizes, ["node"])
    representative = F.max_by(
        F.struct("node", "size"), F.struct("centrality", "node")
    ).alias("central")
    members = join_counted(
        members, pin(members.groupBy("key").agg(representative)), ["key"]
    )
    other_members = members.filter("node != central.node")
    roots = find_component_roots(
        _verify_pairs(
            pin(_generate_candidate_pairs(other_members, threshold_pct)),
            sets,
            threshold_pct,
        )
    )

    unresolved_nodes = pin(_find_unresolved_nodes(other_members, roots))
    if unresolved_nodes.isEmpty():
        return roots
    unresolved_sets = pin(join_counted(sets, unresolved_nodes, ["node"], "left_semi"))
    trie = ShardedTrie.build(unresolved_sets, threshold_pct, join_counted)
    release_materialized(unresolved_sets)
    edges = roots.union(trie.groups()).selectExpr("group_id AS id_a", "id AS id_b")
    return find_component_roots(edges.distinct())


def _generate_candidate_pairs(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return member-representative pairs that pass the size filter, deduplicated across buckets."""
    size_cols = ["size", "central.size"]
    return (
        members.filter(
            _reaches(F.least(*size_cols), F.greatest(*size_cols), threshold_pct)
        )
        .selectExpr(
            "least(node, central.node) AS id_a", "greatest(node, central.node) AS id_b"
        )
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Filter the materialized ``pairs`` by their exact Jaccard similarity."""
    joined = pairs
    for side in "ab":
        join_keys = [f"id_{side}"]
        salts = compute_lookup_salts(pairs, join_keys, PAIRS_PER_STRIPE)
        side_sets = sets.select(
            F.col("node").alias(*join_keys), F.col("shingles").alias(side)
        )
        joined = salted_join(joined, side_sets, join_keys, stripes=salts)
    with_overlap = joined.withColumn(
        "common", F.size(F.array_intersect("a", "b")).cast("bigint")
    )
    union_size = F.size("a") - F.col("common") + F.size("b")
    verified_pairs = pin(
        with_overlap.filter(
            _reaches(F.col("common"), union_size, threshold_pct)
        ).select("id_a", "id_b")
    )
    release_materialized(pairs)
    return verified_pairs


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket with a member of another component."""
    labelled = join_counted(
        members, roots.withColumnRenamed("id", "node"), ["node"], "left"
    )
    component_id = F.coalesce("group_id", "node")
    bucket_status = labelled.groupBy("key").agg(
        (F.min(component_id) < F.max(component_id)).alias("is_open")
    )
    unresolved_keys = pin(bucket_status.filter("is_open").select("key"))
    return (
        join_counted(members, unresolved_keys, ["key"], "left_semi")
        .select("node")
        .distinct()
    )


def _reaches(
    intersection_size: Column, union_size: Column, threshold_pct: int
) -> Column:
    return 100 * intersection_size >= threshold_pct * union_size

"""Exact top-k neighbour lists that avoid pairing all the raters of a very popular item.

Only k neighbours per user are kept, so most pairs of a *hot* item's raters never need to be
generated. (When items are compared, swap "user" and "item" below.)

1. Each user's rating of their hottest item is deferred, and the other ratings are self-joined.
   Two users with two items in common still join on the less popular one; they are a *matched pair*.
2. Unmatched users share at most one item, so their similarity depends only on those two cells.
   Users with interchangeable cells form a *profile class* (``kind``): under cosine, for example,
   all who gave a single positive rating. Classes are compared instead of users, and since ties go
   to the smaller id, only the first members of the best classes can reach the top k. Classes with
   too few co-ratings yield no candidates.
3. The deferred co-ratings are looked up for the matched and candidate pairs. Every resulting pair
   has all its co-ratings, so the lists equal those of a full self-join.

The few hottest items, the *hubs*, are treated as a single item throughout, with one class per
combination of their ratings. This also avoids pairing all users who rated several popular items.
The hubs together form one *item group* (``venue``), and every other hot item forms its own.
"""

from collections.abc import Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import CELL_STAT_COLUMNS, Axis, key_by_axis
from corater.operators.numbering import add_group_row_number
from corater.operators.similarity import (
    Measure,
    to_directed_edges,
    join_co_rated_cells,
    compute_pair_statistics,
    rounded_similarity_expr,
    add_side_suffix,
    sum_co_ratings,
    aggregate_pair_blocks,
)
from corater.operators.sizing import guard_broadcast
from corater.operators.skew import (
    Stripes,
    explode_range,
    salted_join,
    compute_tile_salts,
    tiled_join,
)
from corater.workspace import pin, release_materialized

# An item with more raters than this is hot. With fewer, a full self-join is cheaper than pruning.
CROWD = 512

# Deferring hot items shuffles each matched pair this many extra times: twice to deduplicate the
# pairs, and twice to look up their cells.
EXTRA_SHUFFLES = 4

# Maximum number of items merged into the hub group; every other hot item is its own group.
MAX_HUBS = 8

# Cosine similarity is scale-invariant for a cell whose sum of squares lies in this range.
SCALABLE_SQUARES = (1e-100, 1e100)

_ABOVE_ALL = 2**31 - 1


def find_candidate_edges(
    cells: DataFrame,
    axis: Axis,
    measure: Measure,
    k: int,
    min_support: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``id`` to ``neighbor_id`` edges meeting ``min_support``, including each id's top ``k``.

    Hot items are deferred only if that saves more than it costs. Otherwise they produce at most a
    few times as many pairs as the other items do, so the work is linear either way.
    """
    rows = key_by_axis(cells, axis)
    join_keys = ["via_id", *scope]
    salts = compute_tile_salts(rows, join_keys)
    hot_keys = Stripes.find(rows, join_keys, CROWD) if salts.needed else salts
    n_non_hot_pairs = hot_keys.squared_load - hot_keys.hot_squared_load
    output_columns = (
        *scope,
        "id_a",
        "id_b",
        rounded_similarity_expr(measure).alias("similarity"),
        "co_count",
    )
    if hot_keys.hot_squared_load > EXTRA_SHUFFLES * n_non_hot_pairs:
        co_ratings = find_candidate_co_ratings(
            cells, axis, measure, k, min_support, scope, hot_keys
        )
        pair_stats = sum_co_ratings(co_ratings, scope)
    elif min_support > 1:
        pair_stats = compute_pair_statistics(cells, axis, scope, salts)
    else:
        # No pair is filtered out, so aggregating both directions is cheaper than shuffling the sums.
        n_edges = salts.squared_load
        aggregate_fn = partial(sum_co_ratings, scope=scope)
        pair_stats = aggregate_pair_blocks(
            cells, axis, scope, salts, n_edges, aggregate_fn, mirrored=True
        )
        return pair_stats.select(*output_columns).withColumnsRenamed(
            {"id_a": "id", "id_b": "neighbor_id"}
        )
    return to_directed_edges(
        pair_stats.filter(F.col("co_count") >= min_support).select(*output_columns)
    )


def find_candidate_co_ratings(
    cells: DataFrame,
    axis: Axis,
    measure: Measure,
    k: int,
    min_support: int,
    scope: Sequence[str] = (),
    hot_keys: Stripes | None = None,
) -> DataFrame:
    """Return the ``join_co_rated_cells`` rows for a superset of each id's top ``k`` pairs.

    A deferred item costs about ``k`` rows per rater plus one per matched pair, instead of one per
    pair of raters. If there are no hot items, all pairs are generated. Pass ``hot_keys`` if they
    have already been computed.
    """
    rows = key_by_axis(cells, axis)
    id_keys = ["id", *scope]
    hot_keys = hot_keys or Stripes.find(rows, ["via_id", *scope], CROWD)
    if not hot_keys.needed:
        return join_co_rated_cells(rows, axis, scope)
    hot_cells = pin(_select_hot_item_cells(rows, hot_keys, scope))
    top_groups = pin(
        hot_cells.groupBy(*id_keys).agg(
            F.max(F.struct("crowding", "venue")).alias("top")
        )
    )
    deferred_cells = salted_join(hot_cells, top_groups, id_keys).filter(
        "venue = top.venue"
    )
    cell_keys = [*id_keys, "via_id"]
    remaining_cells = rows.join(
        guard_broadcast(deferred_cells.select(*cell_keys)), cell_keys, "left_anti"
    )
    join_input = pin(salted_join(remaining_cells, top_groups, id_keys, "left"))

    salts = compute_tile_salts(join_input, ["via_id", *scope])
    matches = join_co_rated_cells(
        join_input.filter("top IS NOT NULL").drop(*CELL_STAT_COLUMNS),
        axis,
        scope,
        salts,
    )
    # If two users have different top item groups, only the less popular one can be common to both.
    deferred_group = F.least("top_a", "top_b")["venue"].alias("venue")
    matched_pairs = pin(
        matches.select(*scope, "id_a", "id_b", deferred_group).distinct()
    )

    profiles = pin(
        _build_user_profiles(
            salted_join(hot_cells, top_groups, id_keys),
            matched_pairs,
            k,
            min_support,
            scope,
        )
    )
    ranked_partners = _rank_partners(profiles, measure, min_support, scope)
    candidate_pairs = _join_top_entries(
        profiles.drop("profile", "is_top"), "depth", ranked_partners
    ).select(
        *scope,
        F.least("id", "partner").alias("id_a"),
        F.greatest("id", "partner").alias("id_b"),
        "venue",
    )
    lookup_pairs = pin(
        matched_pairs.unionByName(candidate_pairs.filter("id_a < id_b")).distinct()
    )
    release_materialized(top_groups, matched_pairs, profiles)
    co_ratings = join_co_rated_cells(join_input.drop("top"), axis, scope, salts)
    return co_ratings.unionByName(
        _lookup_co_ratings(lookup_pairs, hot_cells.drop("crowding"), scope)
    )


def _select_hot_item_cells(
    rows: DataFrame, hot_keys: Stripes, scope: Sequence[str]
) -> DataFrame:
    """Return the cells of hot items, with their group (``venue``) and popularity (``crowding``)."""
    with_popularity = hot_keys.with_count(rows, "crowding")
    hubs = _select_hub_items(with_popularity.filter("crowding > 1"), scope)
    is_hub = F.col("via_id").isin(hubs)
    group_columns = {
        "crowding": F.when(is_hub, _ABOVE_ALL).otherwise(F.col("crowding")),
        "venue": F.when(is_hub, F.lit(hubs[0])).otherwise(F.col("via_id")),
    }
    return with_popularity.withColumns(group_columns).filter("crowding > 1")


def _select_hub_items(hot_cells: DataFrame, scope: Sequence[str]) -> list:
    """Select the hub items in order of popularity, starting with the hottest.

    Items are added while each has at least twice as many raters as the resulting number of profile
    classes. On a continuous scale no two users rate several items identically, so there is one hub.
    """
    top_items = (
        hot_cells.groupBy("via_id")
        .count()
        .orderBy(F.desc("count"), "via_id")
        .take(MAX_HUBS)
    )
    items, rater_counts = zip(*top_items)
    if len(items) == 1:
        return list(items)
    cell_hash = F.xxhash64("via_id", *CELL_STAT_COLUMNS)
    profile_hashes = {
        f"up_to_{i}": F.bit_xor(
            F.when(F.col("via_id").isin(*items[: i + 1]), cell_hash)
        )
        for i in range(len(items))
    }
    class_counts = (
        hot_cells.filter(F.col("via_id").isin(*items))
        .groupBy("id", *scope)
        .agg(
            *[profile_hash.alias(name) for name, profile_hash in profile_hashes.items()]
        )
        .agg(*map(F.approx_count_distinct, profile_hashes))
        .first()
    )
    extra_indices = takewhile(
        lambda i: 2 * class_counts[i] <= rater_counts[i], range(1, len(items))
    )
    return [items[i] for i in (0, *extra_indices)]


def _build_user_profiles(
    hot_cells: DataFrame,
    matched_pairs: DataFrame,
    k: int,
    min_support: int,
    scope: Sequence[str],
) -> DataFrame:
    """Return the cell ``profile``, class (``kind``) and search ``depth`` per user and item group.

    The group's top ``depth`` partners include ``k`` that are neither the user nor already matched.
    """
    profile_keys = ["id", "venue", *scope]
    match_counts = to_directed_edges(matched_pairs).groupBy(*profile_keys).count()
    return (
        hot_cells.groupBy(*profile_keys, F.expr("venue = top.venue").alias("is_top"))
        .agg(
            F.sort_array(F.collect_list(F.struct("via_id", *CELL_STAT_COLUMNS))).alias(
                "profile"
            )
        )
        .withColumn("profile", _simplify_profile(F.col("profile"), min_support))
        .withColumn("kind", F.xxhash64(*scope, "is_top", "profile"))
        .join(guard_broadcast(match_counts), profile_keys, "left")
        .withColumn("depth", F.zeroifnull("count") + (k + 1))
        .drop("count")
    )


def _simplify_profile(profile: Column, min_support: int) -> Column:
    """Reduce a single cell of equal ratings to their sign and count, capped at ``min_support``."""
    cell = F.get(profile, 0)
    n = F.least(cell["n"], F.lit(min_support))
    sign = F.signum(cell["low"])
    values = cell["via_id"], n, n * sign, n.cast("double"), sign, sign
    canonical_cell = F.struct(
        *[
            value.alias(name)
            for value, name in zip(values, ("via_id", *CELL_STAT_COLUMNS))
        ]
    )
    is_reducible = (cell["low"] == cell["high"]) & cell["squares"].between(
        *SCALABLE_SQUARES
    )
    return F.when(
        (F.size(profile) == 1) & is_reducible, F.array(canonical_cell)
    ).otherwise(profile)


def _rank_partners(
    profiles: DataFrame, measure: Measure, min_support: int, scope: Sequence[str]
) -> DataFrame:
    """Rank (``place``) the ``partner`` ids of each class, down to its members' maximum depth."""
    class_pairs = pin(_score_profile_pairs(profiles, measure, min_support, scope))
    ranked_classes = add_group_row_number(
        class_pairs, ["asker"], [F.desc("similarity"), "first"], "standing"
    )
    # The first member of every higher-ranked class outranks all members of this one.
    class_limits = ranked_classes.selectExpr(
        "asker", "kind", "similarity", "least(members, depth - standing + 1) AS share"
    )
    partners = profiles.select("kind", F.col("id").alias("partner"))
    ranked_members = add_group_row_number(partners, ["kind"], ["partner"], "place")
    candidates = _join_top_entries(class_limits, "share", ranked_members)
    candidates = pin(
        candidates.select(F.col("asker").alias("kind"), "partner", "similarity")
    )
    ranked_partners = add_group_row_number(
        candidates, ["kind"], [F.desc("similarity"), "partner"], "place"
    )
    release_materialized(class_pairs, candidates)
    return ranked_partners.drop("similarity")


def _score_profile_pairs(
    profiles: DataFrame, measure: Measure, min_support: int, scope: Sequence[str]
) -> DataFrame:
    """Score each query class (``asker``) against each ``kind`` that may have unmatched members."""
    join_keys = ["via_id", *scope]
    class_cells = pin(
        profiles.groupBy(F.col("kind").alias("id"), *scope, "is_top", "profile")
        .agg(
            F.max("depth").alias("depth"),
            F.count("*").alias("size"),
            F.min("id").alias("first"),
        )
        .select("id", *scope, "is_top", "depth", "size", "first", F.inline("profile"))
    )
    salts = compute_tile_salts(class_cells, join_keys)
    co_ratings = tiled_join(
        add_side_suffix(class_cells, join_keys, "a"),
        add_side_suffix(class_cells, join_keys, "b"),
        join_keys,
        (salts, salts),
    )
    pair_stats = sum_co_ratings(
        co_ratings.filter("is_top_a OR is_top_b"), ["depth_a", "size_b", "first_b"]
    )
    supported = pair_stats.filter(F.col("co_count") >= min_support)
    scored = supported.select(
        "id_a", "depth_a", "id_b", "size_b", "first_b", rounded_similarity_expr(measure)
    )
    return scored.toDF("asker", "depth", "kind", "members", "first", "similarity")


def _join_top_entries(df: DataFrame, limit_col: str, lists: DataFrame) -> DataFrame:
    """Join each row to the first ``limit_col`` entries, by ``place``, of its ``kind``'s list."""
    return salted_join(explode_range(df, limit_col, "place"), lists, ["kind", "place"])


def _lookup_co_ratings(
    pairs: DataFrame, hot_cells: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Look up each pair's co-ratings within its item group (``venue``)."""
    cells_a, cells_b = (
        add_side_suffix(hot_cells, ["via_id", "venue", *scope], side) for side in "ab"
    )
    with_cells_a = salted_join(pairs, cells_a, ["id_a", "venue", *scope])
    return salted_join(with_cells_a, cells_b, ["id_b", "venue", "via_id", *scope]).drop(
        "venue"
    )

"""Exact item-item and user-user similarities, and the nearest-neighbour lists built from them.

A *co-rating* of two items is a pair of ratings (x, y), one for each item, by the same user; for
two users the roles are swapped. Both similarity measures are computed over co-ratings only.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.measures import cosine, pearson
from corater.functions.numbers import round_half_up
from corater.operators import parcels
from corater.operators.matrix import Axis, key_by_axis
from corater.operators.ranking import top_k_per_group
from corater.operators.skew import (
    ROWS_PER_TASK,
    Stripes,
    estimate_task_count,
    compute_tile_salts,
    tiled_join,
)

SIMILARITY_DECIMALS = 9
SUMS = ["co_count", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]

# An id with more cells than this is a hot key: it has too many co-ratings for a single task.
BUSY_CELLS = 16_384


class Measure(StrEnum):
    """The similarity measure computed from a pair's co-ratings."""

    COSINE = "cosine"
    PEARSON = "pearson"


def join_co_rated_cells(
    cells: DataFrame,
    axis: Axis,
    scope: Sequence[str] = (),
    stripes: Stripes | None = None,
) -> DataFrame:
    """Self-join the materialised ``cells`` on ``via_id``, returning pairs with ``id_a`` < ``id_b``.

    Hot keys are salted, and each unordered pair of salt buckets forms a tile handled by one task.
    Pass ``stripes`` to reuse an existing result of ``compute_tile_salts``.
    """
    key = ["via_id", *scope]
    keyed_cells = key_by_axis(cells, axis)
    stripes = stripes or compute_tile_salts(keyed_cells, key)
    left, right = (add_side_suffix(keyed_cells, key, side) for side in "ab")
    if not stripes.needed:
        return tiled_join(left, right, key, (stripes, stripes)).filter("id_a < id_b")
    left = stripes.copy(stripes.assign(left, "stripe_a", "id_a"), "stripe_b")
    right = stripes.copy(stripes.assign(right, "stripe_b", "id_b"), "stripe_a")
    no_salting = replace(stripes, hot_keys=0)
    upper_triangle = (side.filter("stripe_a <= stripe_b") for side in (left, right))
    joined = tiled_join(
        *upper_triangle, [*key, "stripe_a", "stripe_b"], (no_salting, no_salting)
    )
    return _orient_pairs_by_id(
        joined.filter("stripe_a < stripe_b OR id_a < id_b"), keyed_cells.drop(*key), key
    )


def join_incremental_co_ratings(
    new_cells: DataFrame, old_cells: DataFrame, axis: Axis, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the co-rated pairs that ``new_cells`` form with each other and with ``old_cells``."""
    key = ["via_id", *scope]
    all_cells = new_cells.withColumn("is_old", F.lit(False)).unionByName(
        old_cells.withColumn("is_old", F.lit(True))
    )
    left = add_side_suffix(key_by_axis(new_cells, axis), key, "a")
    right = add_side_suffix(key_by_axis(all_cells, axis), key, "b")
    joined = tiled_join(left, right, key).filter(
        "id_a < id_b OR is_old_b AND id_a > id_b"
    )
    return _orient_pairs_by_id(joined, key_by_axis(new_cells, axis).drop(*key), key)


def mirror_co_ratings(co_rated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each co-rated pair twice, once with its sides swapped. ``key`` columns are unchanged."""
    base_names = [
        name[:-2] for name in co_rated.drop(*key).columns if name.endswith("_a")
    ]
    duplicated = co_rated.withColumn("_stays", F.explode(F.lit([True, False])))
    return _swap_sides_unless("_stays", duplicated, base_names, key)


def summarise_pairs(
    co_rated: DataFrame,
    cells: DataFrame,
    axis: Axis,
    expected_rows: float,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarise`` to the co-ratings of ``cells``, passing all rows of an ``id_a`` together.

    Most pairs occur once, so map-side aggregation saves little. Partitioning by ``id_a`` alone
    keeps the rows of one cell together, where they compress well, and avoids another shuffle for
    any later grouping that includes ``id_a``. Only hot ids are pre-aggregated and then shuffled
    by pair.
    """
    num_tasks = estimate_task_count(cells.sparkSession, expected_rows)
    salts = Stripes.none()
    if expected_rows > ROWS_PER_TASK:
        salts = Stripes.find(
            key_by_axis(cells, axis).selectExpr("id AS id_a"), ["id_a"], BUSY_CELLS
        )
    if not salts.needed:
        return summarise(co_rated.repartition(num_tasks, "id_a"))
    with_counts = salts.with_count(co_rated, "_stripes")
    regular_rows, hot_rows = (
        with_counts.filter(f"_stripes {predicate}").drop("_stripes")
        for predicate in ("= 1", "> 1")
    )
    return summarise(regular_rows.repartition(num_tasks, "id_a")).unionByName(
        summarise(hot_rows)
    )


def aggregate_pair_blocks(
    cells: DataFrame,
    axis: Axis,
    scope: Sequence[str],
    stripes: Stripes,
    expected_rows: float,
    summarise: Callable[[DataFrame], DataFrame],
    mirrored: bool = False,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Run ``summarise_pairs`` on all co-ratings of ``cells``, shuffling them as packed blocks."""

    def unpack_and_summarise(partitioned: DataFrame) -> DataFrame:
        return summarise(
            parcels.unpack_blocks(
                partitioned.sortWithinPartitions("id_a"), passthrough_columns
            )
        )

    blocks = parcels.pack_blocks(
        key_by_axis(cells, axis), scope, stripes, mirrored, passthrough_columns
    )
    return summarise_pairs(
        parcels.sort_blocks_by_length(blocks),
        cells,
        axis,
        expected_rows,
        unpack_and_summarise,
    )


def co_rating_aggregates(condition: Column | None = None) -> dict[str, Column]:
    """Build the aggregates for ``SUMS``, ``n_common`` and ``both_vary`` over co-rated cells.

    Two cells with m and n ratings represent m * n co-ratings, whose sums are derived from the
    per-cell sums. If ``condition`` is given, only matching rows are aggregated.
    """

    def filtered_agg(agg_func: Callable[[Column], Column], expr: str) -> Column:
        return agg_func(
            F.expr(expr) if condition is None else F.when(condition, F.expr(expr))
        )

    a_varies, b_varies = (
        filtered_agg(F.min, f"low_{side}") < filtered_agg(F.max, f"high_{side}")
        for side in "ab"
    )
    return {
        "co_count": filtered_agg(F.sum, "n_a * n_b"),
        "sum_x": filtered_agg(F.sum, "total_a * n_b"),
        "sum_y": filtered_agg(F.sum, "total_b * n_a"),
        "sum_xx": filtered_agg(F.sum, "squares_a * n_b"),
        "sum_yy": filtered_agg(F.sum, "squares_b * n_a"),
        "sum_xy": filtered_agg(F.sum, "total_a * total_b"),
        "n_common": filtered_agg(F.count, "1"),
        "both_vary": a_varies & b_varies,
    }


def sum_co_ratings(co_rated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute ``co_rating_aggregates`` for each pair. Spark prunes any not used downstream."""
    aggregates = [expr.alias(name) for name, expr in co_rating_aggregates().items()]
    return co_rated.groupBy(*scope, "id_a", "id_b").agg(*aggregates)


def compute_pair_statistics(
    cells: DataFrame,
    axis: Axis,
    scope: Sequence[str] = (),
    stripes: Stripes | None = None,
) -> DataFrame:
    """Compute ``sum_co_ratings`` for every co-rated pair in a materialised table of cells."""
    stripes = stripes or compute_tile_salts(
        key_by_axis(cells, axis), ["via_id", *scope]
    )
    expected_rows = stripes.squared_load / 2
    aggregate = partial(sum_co_ratings, scope=scope)
    return aggregate_pair_blocks(cells, axis, scope, stripes, expected_rows, aggregate)


def similarity_expr(
    measure: Measure = Measure.COSINE, aggregates: Mapping[str, Column] | None = None
) -> Column:
    """Build the unrounded similarity from ``co_rating_aggregates``.

    If ``aggregates`` is omitted, they are read from the columns with the same names.
    """
    get_column = F.col if aggregates is None else aggregates.get
    if Measure(measure) is Measure.COSINE:
        return cosine(get_column("sum_xy"), get_column("sum_xx"), get_column("sum_yy"))
    return F.when(get_column("both_vary"), pearson(*map(get_column, SUMS))).otherwise(
        0.0
    )


def rounded_similarity_expr(
    measure: Measure, aggregates: Mapping[str, Column] | None = None
) -> Column:
    """Return ``similarity_expr`` rounded for ranking."""
    return round_half_up(similarity_expr(measure, aggregates), SIMILARITY_DECIMALS)


def similarities(
    cells: DataFrame,
    axis: Axis,
    measure: Measure = Measure.COSINE,
    scope: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Compute ``similarity``, ``co_count`` and ``n_common`` per co-rated pair ``id_a`` < ``id_b``.

    Use ``rounded`` for results that will be ranked, so that floating-point error does not break
    ties between mathematically equal similarities.
    """
    similarity = (
        rounded_similarity_expr(measure) if rounded else similarity_expr(measure)
    )
    return compute_pair_statistics(cells, axis, scope).select(
        *scope, "id_a", "id_b", similarity.alias("similarity"), "co_count", "n_common"
    )


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Subtract the approximate median from all ratings.

    Pearson correlation is shift-invariant, and centring avoids losing precision in its sums when
    the rating scale is far from zero.
    """
    median = ratings.agg(F.percentile_approx("rating", 0.5, 100)).first()[0]
    return ratings.withColumn("rating", F.col("rating") - (median or 0.0))


def rename_pair_columns(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Rename ``id_a`` and ``id_b`` after their axis, e.g. to ``item_a`` and ``item_b``."""
    return pairs.withColumnsRenamed({"id_a": f"{axis}_a", "id_b": f"{axis}_b"})


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each unordered pair into two directed edges from ``id`` to ``neighbor_id``."""
    edges = [
        F.struct(F.col(src).alias("id"), F.col(dst).alias("neighbor_id"))
        for src, dst in (("id_a", "id_b"), ("id_b", "id_a"))
    ]
    return pairs.select(F.inline(F.array(*edges)), *pairs.drop("id_a", "id_b").columns)


def find_nearest_neighbors(
    pairs: DataFrame, k: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` neighbours of each ``id`` with their ``rank``; smaller ids win ties."""
    return select_top_edges(to_directed_edges(pairs), k, scope)


def select_top_edges(edges: DataFrame, k: int, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the top ``k`` edges of each ``id`` by similarity, breaking ties by ``neighbor_id``."""
    order = [F.desc("similarity"), "neighbor_id"]
    # Pre-sorting on one numeric column uses a fast radix sort and halves the cost of the full sort.
    return top_k_per_group(edges.sortWithinPartitions("id"), ["id", *scope], order, k)


def add_side_suffix(cells: DataFrame, key: Sequence[str], side: str) -> DataFrame:
    """Suffix every non-key column with ``_a`` or ``_b`` to form one side of a self-join."""
    return cells.toDF(
        *[name if name in key else f"{name}_{side}" for name in cells.columns]
    )


def _orient_pairs_by_id(
    pairs: DataFrame, side_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Swap the ``_a`` and ``_b`` versions of the ``side_df`` columns where ``id_a`` is larger."""
    return _swap_sides_unless("id_a < id_b", pairs, side_df.columns, key)


def _swap_sides_unless(
    condition: str, pairs: DataFrame, base_names: Sequence[str], key: Sequence[str]
) -> DataFrame:
    swap_exprs = [
        f"if({condition}, {name}_{side}, {name}_{opposite}) AS {name}_{side}"
        for side, opposite in ("ab", "ba")
        for name in base_names
    ]
    return pairs.selectExpr(*key, *swap_exprs)

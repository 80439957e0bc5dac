"""Rolling hashes that identify every prefix of a conversation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corater.operators.numbering import add_group_row_number
from corater.operators.skew import compute_lookup_salts
from corater.workspace import pin

# Longer conversations are aggregated in parts of this size, so no task holds an entire one.
TURNS_PER_PART = 1_024

PREFIX_HASH = ["hash_a", "hash_b"]

Transform = Callable[[DataFrame], DataFrame]


def with_positions(turns: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Add ``place``, each turn's 1-based position in its conversation, sorted by ``order_by``."""
    return _apply_by_conversation_length(
        turns,
        lambda short_df: short_df.withColumn("place", _turn_position(order_by)),
        lambda long_df: add_group_row_number(long_df, ["conv_id"], order_by, "place"),
    )


def with_positions_and_prefix_hashes(
    turns: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Combine ``with_positions`` and ``with_prefix_hashes``.

    Conversations that fit in one part need only one shuffle.
    """
    conversation_window = Window.partitionBy("conv_id")
    running_window = conversation_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    window_columns = {
        name: F.bit_xor(term).over(running_window)
        for name, term in _hash_terms().items()
    }
    window_columns["last_place"] = F.max("place").over(conversation_window)
    return _apply_by_conversation_length(
        turns,
        lambda short_df: short_df.withColumn(
            "place", _turn_position(order_by)
        ).withColumns(window_columns),
        lambda long_df: with_prefix_hashes(
            pin(add_group_row_number(long_df, ["conv_id"], order_by, "place"))
        ),
    )


def with_prefix_hashes(
    turns: DataFrame, running_sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Add a 128-bit ``PREFIX_HASH`` of the turns so far, and the conversation's ``last_place``.

    ``turns`` must be materialised and have ``conv_id``, a ``place`` that is unique per
    conversation, and a hashable ``content`` column. The hash is the cumulative XOR of each turn's
    hash of ``place`` and ``content``. ``running_sum_columns`` are replaced by their running sums.
    """
    part_keys = ["conv_id", "part"]
    terms = _hash_terms()
    turns = turns.withColumns({**terms, "part": F.expr(f"place div {TURNS_PER_PART}")})
    aggregates = {name: F.bit_xor(name) for name in terms} | {
        name: F.sum(name) for name in running_sum_columns
    }

    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_offsets = (
        turns.groupBy(*part_keys)
        .agg(
            F.max("place").alias("place"),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
        .select(
            *part_keys,
            F.max("place").over(conversation_window).alias("last_place"),
            F.struct(
                *[
                    aggregates[name].over(preceding_window).alias(name)
                    for name in aggregates
                ]
            ).alias("carried"),
        )
    )
    running_window = (
        Window.partitionBy(*part_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_columns = {}
    for name, agg in aggregates.items():
        within_part = agg.over(running_window)
        offset = F.zeroifnull(f"carried.{name}")
        window_columns[name] = (
            within_part.bitwiseXOR(offset) if name in terms else within_part + offset
        )
    return (
        turns.join(part_offsets.hint("merge"), part_keys)
        .withColumns(window_columns)
        .drop("part", "carried")
    )


def _hash_terms() -> dict[str, Column]:
    return {name: F.xxhash64(F.lit(name), "place", "content") for name in PREFIX_HASH}


def _turn_position(order_by: Sequence[str | Column]) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*order_by))
        .cast("bigint")
    )


def _apply_by_conversation_length(
    turns: DataFrame, transform_short: Transform, transform_long: Transform
) -> DataFrame:
    """Apply ``transform_short`` to single-part conversations and ``transform_long`` to the rest.

    The two transforms must be logically equivalent.
    """
    salts = compute_lookup_salts(turns, ["conv_id"], TURNS_PER_PART)
    if not salts.needed:
        return transform_short(turns)
    counted_df = salts.with_count(turns, "_parts")
    short_df, long_df = (
        counted_df.filter(condition).drop("_parts")
        for condition in ("_parts = 1", "_parts > 1")
    )
    return transform_short(short_df).unionByName(transform_long(long_df))

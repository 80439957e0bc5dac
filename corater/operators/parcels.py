"""Co-ratings packed for a shuffle: one *block* per cell, with arrays of its partner cells.

Most cells hold a single rating that is a multiple of 0.5. Such a partner is encoded compactly as
its id and one byte, whereas a row per pair would repeat every aggregate of both cells. A numeric id
is combined with that byte into one integer, bit-packed to the width the partners need. Any other
partner is stored in full in the same block, so the encoding is lossless.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions.bits import (
    take_packed_numbers,
    get_packed_number,
    pack_numbers,
    packed_size,
)
from corater.operators.matrix import CELL_STAT_COLUMNS
from corater.operators.skew import Stripes, estimate_task_count

# Blocks with at least this many partners compress best next to other blocks from the same history.
LONG_BLOCK_LENGTH = 64

_IS_COMPACT_CELL = (
    "n = 1 AND low = total AND high = total AND squares = total * total"
    " AND abs(total) < 64 AND 2 * total = rint(2 * total)"
)


def pack_blocks(
    cells: DataFrame,
    scope: Sequence[str],
    salts: Stripes,
    mirrored: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Pack each axis-keyed cell, as side a, with the cells of larger ids that share its ``via_id``.

    If ``mirrored``, a block also includes cells of smaller ids. ``extra_columns`` names additional
    cell columns to keep. If a history is split across several ``salts``, each of its cells gets one
    block per salt.
    """
    cell_columns = ["id", *CELL_STAT_COLUMNS, *extra_columns]
    id_type = dict(cells.dtypes)["id"]
    compact_id_type = "int" if id_type == "bigint" else id_type
    is_compact = f"{_IS_COMPACT_CELL} AND try_cast(id AS {compact_id_type}) IS NOT NULL"
    with_steps = cells.withColumn(
        "steps", F.expr(f"if({is_compact}, tinyint(2 * total), NULL)")
    )

    array_columns = ["id", "steps", *extra_columns]
    partner_lists = (
        _pair_salt_buckets(
            with_steps, ["via_id", *scope], [*cell_columns, "steps"], salts
        )
        .withColumn(
            "plain", F.expr("reverse(filter(partners, cell -> cell.steps IS NOT NULL))")
        )
        .selectExpr(
            *scope,
            "cells",
            "side",
            "array_max(partners.id) AS last_id",
            "filter(partners, cell -> cell.steps IS NULL) AS others",
            *[f"plain.{name} AS {name}" for name in array_columns],
        )
    )
    payload_columns = array_columns
    if id_type == "bigint":
        partner_lists = _with_packed_values(partner_lists)
        payload_columns = ["least_steps", "span", "numbers", *extra_columns]
    blocks = partner_lists.withColumn(
        "own", F.explode(F.expr("filter(cells, cell -> cell.stripe = side)"))
    )
    output_columns = [
        *scope,
        *[f"own.{name} AS {name}_a" for name in cell_columns],
        *payload_columns,
        "others",
    ]
    if mirrored:
        return blocks.filter("last_id IS NOT NULL").selectExpr(*output_columns)
    larger_id_partners = {
        name: F.slice(name, 1, F.col("larger")) for name in array_columns
    }
    larger_id_partners["others"] = F.expr("filter(others, cell -> cell.id > own.id)")
    if "numbers" in payload_columns:
        larger_id_partners["numbers"] = take_packed_numbers(
            F.col("numbers"), F.col("larger")
        )
    return (
        blocks.filter("own.id < last_id")
        .withColumn("larger", F.expr("size(filter(id, other -> other > own.id))"))
        .withColumns(larger_id_partners)
        .selectExpr(*output_columns)
    )


def sort_blocks_by_length(blocks: DataFrame) -> DataFrame:
    """Sort short blocks by length within each partition, so that their headers compress well."""
    n_compact = _count_compact_partners(blocks)
    sort_key = F.when(
        n_compact < LONG_BLOCK_LENGTH, F.size("others") * LONG_BLOCK_LENGTH + n_compact
    )
    # Spark eliminates a sort that is followed by another, unless a step in between depends on order.
    return blocks.sortWithinPartitions(sort_key).filter(
        F.monotonically_increasing_id() >= 0
    )


def unpack_blocks(blocks: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per cell and partner with a different id, with columns suffixed _a and _b."""
    is_packed = "numbers" in blocks.columns
    index = F.col("place")
    rating = F.col("_rating")
    n_compact = _count_compact_partners(blocks)
    exploded = blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), n_compact + F.size("others") - 1))
    )
    partner_id = F.get("id", index)
    steps = F.get("steps", index)
    if is_packed:
        # Use a generator to decode each number once. If the expression were inlined into the filter
        # and every cell column, the generated code would be too large for the JVM to compile.
        exploded = exploded.withColumn(
            "_number", F.explode(F.array(get_packed_number(F.col("numbers"), index)))
        )
        step_offset = F.pmod("_number", "span")
        partner_id = F.call_function(
            "div", F.col("_number") - step_offset, F.col("span")
        )
        steps = F.col("least_steps") + step_offset
    compact_fields = {"id": partner_id} | {
        name: F.get(name, index) for name in extra_columns
    }
    compact_fields |= dict(
        zip(CELL_STAT_COLUMNS, (F.lit(1), rating, rating * rating, rating, rating))
    )
    others_index = index - n_compact
    side_b_columns = [
        F.when(others_index < 0, value)
        .otherwise(F.get("others", others_index)[name])
        .alias(f"{name}_b")
        for name, value in compact_fields.items()
    ]
    passthrough_columns = blocks.drop(
        "id", "steps", "least_steps", "span", "numbers", "others", *extra_columns
    ).columns
    return (
        exploded.withColumn("_rating", steps / 2)
        .select(*passthrough_columns, *side_b_columns)
        .filter("id_a != id_b")
    )


def _count_compact_partners(blocks: DataFrame) -> Column:
    """Return the number of compactly encoded partners in a block."""
    return (
        packed_size(F.col("numbers")) if "numbers" in blocks.columns else F.size("id")
    )


def _with_packed_values(partner_lists: DataFrame) -> DataFrame:
    """Add the bit-packed ``numbers``, encoding each partner as ``id * span + (steps - least_steps)``."""
    encoded = F.expr(
        "zip_with(id, steps, (one, step) -> one * span + (step - least_steps))"
    )
    return (
        partner_lists.withColumn("least_steps", F.array_min("steps").cast("int"))
        .withColumn("span", F.array_max("steps") - F.col("least_steps") + 1)
        .withColumn("numbers", pack_numbers(encoded))
    )


def _pair_salt_buckets(
    cells: DataFrame, key: Sequence[str], cell_columns: Sequence[str], salts: Stripes
) -> DataFrame:
    """Collect the sorted ``cells`` of every pair of salt buckets.

    Returns one row per ``side`` of the pair, with the opposite bucket's cells as ``partners``.
    """
    non_null_cells = cells.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in (*key, "id"))
    )
    tiled = salts.copy(salts.assign(non_null_cells, "stripe", "id"), "other").select(
        *key,
        *cell_columns,
        "stripe",
        F.least("stripe", "other").alias("lower"),
        F.greatest("stripe", "other").alias("upper"),
    )
    tile_key = [*key, "lower", "upper"]
    return (
        tiled.repartition(
            estimate_task_count(cells.sparkSession, salts.squared_load), *tile_key
        )
        .groupBy(*tile_key)
        .agg(
            F.sort_array(F.collect_list(F.struct(*cell_columns, "stripe"))).alias(
                "cells"
            )
        )
        .withColumn("side", F.explode(F.array_distinct(F.array("lower", "upper"))))
        .withColumn(
            "partners",
            F.expr("filter(cells, cell -> cell.stripe = lower + upper - side)"),
        )
    )

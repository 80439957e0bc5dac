"""Rating histories as sparse arrays: the rows or the columns of the matrix, for export.

An entry holds the id on the opposite axis, a rating and the number of ``times`` it was given.
Entries are sorted by id and then by rating. Duplicate ratings are aggregated first, so a history
grows only with its distinct entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.operators.matrix import CELL_KEY_COLUMNS, Axis, count_by_rating_value
from corater.operators.numbering import add_group_row_number
from corater.operators.skew import salted_join
from corater.workspace import pin

ENTRIES_PER_CHUNK = 256


def build_histories(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Return one row per user or item with its ``n_ratings`` and full ``history``.

    A history must fit in one task's memory; ``build_history_chunks`` has no such limit.
    """
    return (
        count_by_rating_value(ratings)
        .groupBy(axis.column)
        .agg(*_history_aggregates(axis))
    )


def build_history_chunks(
    ratings: DataFrame, axis: Axis, chunk_size: int = ENTRIES_PER_CHUNK
) -> DataFrame:
    """Split each history into rows of ``chunk_size`` entries; only the last may be shorter.

    ``chunk`` is the zero-based index among the history's ``n_chunks``, and ``n_ratings`` is per
    chunk. Single-chunk histories only need a group-by. Longer ones are numbered across tasks, so
    no task ever holds more of a history than one chunk or one sort partition.
    """
    if chunk_size < 1:
        raise ValueError(f"A chunk must hold at least 1 entry, not {chunk_size}")
    id_column = axis.column
    entries = pin(count_by_rating_value(ratings))
    chunk_counts = entries.groupBy(id_column).agg(
        F.expr(f"(count(*) - 1) div {chunk_size} + 1 AS n_chunks")
    )
    multi_chunk_ids = pin(chunk_counts.filter("n_chunks > 1"))
    single_chunk_entries = salted_join(
        entries, multi_chunk_ids, [id_column], "left_anti"
    )
    multi_chunk_entries = salted_join(entries, multi_chunk_ids, [id_column])
    numbered = add_group_row_number(
        multi_chunk_entries, [id_column], [axis.other.column, "rating"], "chunk"
    )
    chunked = numbered.withColumn(
        "chunk", F.expr(f"(chunk - 1) div {chunk_size}")
    ).unionByName(
        single_chunk_entries.withColumns({"chunk": F.lit(0), "n_chunks": F.lit(1)})
    )
    return chunked.groupBy(id_column, "chunk", "n_chunks").agg(
        *_history_aggregates(axis)
    )


def merge_history_chunks(chunks: DataFrame, axis: Axis) -> DataFrame:
    """Reassemble chunks into full histories; fails if a chunk is missing or duplicated."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk", "history")))
    is_complete = sorted_chunks["chunk"] == F.sequence(
        F.lit(0).cast("bigint"), F.max("n_chunks") - 1
    )
    error_message = F.concat(F.lit("Chunks are missing or repeated for "), axis.column)
    history = F.when(is_complete, F.flatten(sorted_chunks["history"])).otherwise(
        F.raise_error(error_message)
    )
    return chunks.groupBy(axis.column).agg(
        F.sum("n_ratings").alias("n_ratings"), history.alias("history")
    )


def histories_to_rating_counts(histories: DataFrame, axis: Axis) -> DataFrame:
    """Explode histories or their chunks back into ``count_by_rating_value`` rows, without a shuffle."""
    return histories.select(axis.column, F.inline("history")).select(
        *CELL_KEY_COLUMNS, "rating", "times"
    )


def _history_aggregates(axis: Axis) -> list[Column]:
    entry = F.struct(axis.other.column, "rating", "times")
    return [
        F.sum("times").alias("n_ratings"),
        F.sort_array(F.collect_list(entry)).alias("history"),
    ]

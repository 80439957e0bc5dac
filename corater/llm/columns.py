"""Helpers for computing columns in Python with Arrow UDFs.

Spark's default batch of 10,000 rows can hold tens of megabytes of documents, with several copies
off-heap. Creating one of these columns lowers the session's batch size limit unless one is set.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target number of text bytes or list elements per kernel call. Larger rows are never split.
SLICE_SIZE = 1 << 21

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 * SLICE_SIZE

Kernel = Callable[[pa.Array], pa.Array]


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def apply_kernel_with_setup(
    values: Column,
    kernel_factory: Callable[[], Kernel],
    result_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel, created once per task by ``kernel_factory``, to a string or array column.

    Only that column is serialized to Python. Kernels must be deterministic, but the UDF is marked
    nondeterministic so that filter pushdown never causes Spark to evaluate it twice.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            yield from map(kernel, iter_slices(batch, slice_size))
            pa.default_memory_pool().release_unused()

    return _apply_arrow_udf(values, apply, result_type)


def apply_kernel(
    values: Column, kernel: Kernel, result_type: str, slice_size: int
) -> Column:
    """Apply a kernel that needs no setup. Such columns share one Python worker per task."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(batch_slice) for batch_slice in iter_slices(batch, slice_size)]
        )

    return _apply_arrow_udf(values, apply, result_type)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Combine named arrays into a struct array, for kernels that return multiple fields."""
    return pa.record_batch(fields).to_struct_array()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``MAX_BATCH_BYTES`` unless the session already sets a limit."""
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY,
        spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES)),
    )


def iter_slices(batch: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into slices of about ``size`` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(np.asarray(length_fn(batch).fill_null(0)), dtype=np.int64) // size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))


def _apply_arrow_udf(values: Column, func: Callable, result_type: str) -> Column:
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, result_type).asNondeterministic()(values)

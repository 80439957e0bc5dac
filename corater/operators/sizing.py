"""Decide whether a table is safe to broadcast.

Spark estimates table size from compressed files, and Parquet can store millions of similar rows in
a few kilobytes. Tables below Spark's threshold are therefore also measured by their decoded size.
The row count is capped too, because the hash table built on the driver takes a hundred bytes or
more for even the narrowest row. The size limit scales down with the driver heap.
"""

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_SETTING = "spark.corater.broadcast.maxDecodedBytes"
BROADCAST_BYTES = 128 << 20
BROADCAST_ROWS = 500_000

# Fraction of the driver heap allowed per table. The driver holds several copies of a table while
# building a broadcast, and one step may need several broadcasts.
HEAP_SHARE = 1 / 32

# Per-row overhead of the hash table, excluding the row's values.
HASHED_ROW_BYTES = 100

# Size of a slot in Spark's row format, which holds a number or points to a variable-length value.
SLOT_BYTES = 8

_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()
_key_count_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], int]] = (
    WeakKeyDictionary()
)


def fits_broadcast(table: DataFrame, grouped_by: Sequence[str] = ()) -> bool:
    """Check that a table is within Spark's broadcast threshold and the row and decoded size limits.

    Hash table overhead counts towards the size. If the table will first be collected into arrays
    by the ``grouped_by`` key, each distinct key counts as one row.
    """
    max_bytes = get_broadcast_limit(table.sparkSession)
    if (
        not is_below_broadcast_threshold(table)
        or estimate_decoded_bytes(table) > max_bytes
    ):
        return False
    row_count, size_bytes = _measure_table_size(table)
    max_rows = min(BROADCAST_ROWS, (max_bytes - size_bytes) // HASHED_ROW_BYTES)
    if grouped_by and row_count > max_rows:
        row_count = _count_distinct_keys(table, tuple(grouped_by))
    return row_count <= max_rows


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the byte limit per broadcast: the session setting, or a default based on heap size."""
    default_limit = min(BROADCAST_BYTES, int(driver_heap(spark) * HEAP_SHARE))
    return int(spark.conf.get(BROADCAST_SETTING, str(default_limit)))


def driver_heap(spark: SparkSession) -> int:
    """Return the maximum heap size of the Spark driver in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def guard_broadcast(table: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a join input unless it passes ``fits_broadcast``.

    Pass only the columns that are used, as Spark estimates the size after column pruning.
    """
    return (
        table.hint("merge")
        if is_below_broadcast_threshold(table) and not fits_broadcast(table)
        else table
    )


def is_below_broadcast_threshold(table: DataFrame) -> bool:
    """Check whether Spark's size estimate is within its broadcast threshold. Reads no rows."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(size_bytes) <= conf.autoBroadcastJoinThreshold()


def estimate_decoded_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table. Scans it on first use and caches the result."""
    return _measure_table_size(table)[1]


def _measure_table_size(table: DataFrame) -> tuple[int, int]:
    if table not in _size_cache:
        total_bytes = F.zeroifnull(
            F.sum(_estimate_value_bytes(F.struct("*"), table.schema))
        )
        _size_cache[table] = tuple(table.agg(F.count("*"), total_bytes).collect()[0])
    return _size_cache[table]


def _count_distinct_keys(table: DataFrame, key: tuple[str, ...]) -> int:
    counts = _key_count_cache.setdefault(table, {})
    if key not in counts:
        counts[key] = table.select(*key).distinct().count()
    return counts[key]


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            field_bytes = [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ]
            payload_bytes = F.when(value.isNotNull(), sum(field_bytes))
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("bigint")
            payload_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_value_bytes(x, element_type)
            )
        case MapType():
            key_bytes = _estimate_value_bytes(
                F.map_keys(value), ArrayType(kind.keyType)
            )
            payload_bytes = key_bytes + _estimate_value_bytes(
                F.map_values(value), ArrayType(kind.valueType)
            )
        case _:
            return F.lit(SLOT_BYTES)
    return F.zeroifnull(payload_bytes) + SLOT_BYTES

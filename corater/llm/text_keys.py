"""Count text keys, such as words or n-grams, and look them up in tables of any size.

A corpus has a key for every word or byte, far too many to explode into rows, and its count tables
are too large to broadcast. Texts are therefore hash-partitioned into blocks. Each block requests
its distinct keys, Spark joins the requests with the table, and the results are shuffled to the
block's task. A key that occurs in every text is thus looked up once per block.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corater.llm.columns import limit_arrow_batch_size, iter_slices
from corater.llm.ragged import Ragged
from corater.workspace import pin, release_materialized

# Text bytes per block. A task holds the values of one block's distinct keys and streams its texts.
BLOCK_BYTES = 32 << 20

# One key per byte takes eight times the memory of the text, so slices are kept small.
SLICE_BYTES = 1 << 20

# Number of partial counts a task buffers before merging them by key or flushing them.
PENDING_COUNTS = 1 << 21

# Maps a batch of texts to one row of 64-bit keys per text.
Splitter = Callable[[pa.Array], Ragged]


@dataclass(frozen=True)
class KeyLookup:
    """A pair of functions: ``split`` extracts keys from texts and ``answer`` looks up their values.

    ``answer`` takes a materialized table with a ``key`` column and returns one row of ``key`` and
    ``value`` per known key. Unknown keys default to 0.
    """

    split: Splitter
    answer: Callable[[DataFrame], DataFrame]


def count_keys(documents: DataFrame, split: Splitter) -> DataFrame:
    """Return each distinct ``key`` with its ``count`` across all texts."""
    return (
        _count_keys_per_task(documents, split)
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def summarize_values(
    documents: DataFrame,
    lookups: Sequence[KeyLookup],
    summarize: Callable[..., dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``schema`` columns aggregated from its keys' values.

    ``summarize`` receives one ``Ragged`` of values per lookup, with one row per text in the batch.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("string"))
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 1
    )
    parallelism = spark.sparkContext.defaultParallelism
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES / parallelism) * parallelism
    texts = texts.withColumn("block", F.pmod(F.hash("doc_id", "text"), F.lit(n_blocks)))

    df = texts.withColumn("lookup", F.lit(len(lookups)))
    for i, lookup in enumerate(lookups):
        keys = _count_keys_per_task(
            texts.repartitionById(n_blocks, "block"), lookup.split
        )
        requests = pin(keys.select(F.spark_partition_id().alias("block"), "key"))
        values = lookup.answer(requests).select("key", F.col("value").cast("double"))
        results = pin(requests.join(values.hint("merge"), "key"))
        release_materialized(requests)
        df = df.unionByName(
            results.withColumn("lookup", F.lit(i)), allowMissingColumns=True
        )
    splitters = [lookup.split for lookup in lookups]
    return (
        df.repartitionById(n_blocks, "block")
        .sortWithinPartitions("lookup")
        .mapInArrow(
            lambda batches: _summarize_block(batches, splitters, summarize),
            f"doc_id {dict(texts.dtypes)['doc_id']}, {schema}",
        )
    )


class ValueTable:
    """A vectorized hash table. Key hashes are sorted, and their top bits index the scan start."""

    _SPREAD = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys.view(np.uint64) * self._SPREAD
        order = np.argsort(hashes)
        bits = len(keys).bit_length() + 1
        # Append a maximal sentinel hash so that every scan ends within bounds.
        self._hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self._values = np.append(values[order], 0.0)
        self._shift = np.uint64(64 - bits)
        bounds = np.arange(1 << bits, dtype=np.uint64) << self._shift
        self._starts = np.searchsorted(self._hashes, bounds).astype(np.int32)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * self._SPREAD
        positions = self._starts.take((hashes >> self._shift).view(np.int64)).astype(
            np.intp
        )
        unresolved = np.flatnonzero(self._hashes.take(positions) != hashes)
        while len(unresolved):
            should_advance = self._hashes[positions[unresolved]] < hashes[unresolved]
            positions[unresolved[~should_advance]] = -1
            unresolved = unresolved[should_advance]
            positions[unresolved] += 1
            unresolved = unresolved[
                self._hashes[positions[unresolved]] != hashes[unresolved]
            ]
        return self._values.take(positions)


def _count_keys_per_task(documents: DataFrame, split: Splitter) -> DataFrame:
    """Return ``key`` and ``count`` per task; a task that flushes its buffer may repeat keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                pending.append(np.unique(split(texts).values, return_counts=True))
            if sum(len(keys) for keys, _ in pending) > PENDING_COUNTS:
                pending = [_merge_counts(pending)]
                if 2 * len(pending[0][0]) > PENDING_COUNTS:
                    yield pa.record_batch(list(pending.pop()), ["key", "count"])
        if pending:
            yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("text").cast("string"))
    return texts.mapInArrow(count_partition, "key bigint, count bigint")


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _summarize_block(
    batches: Iterator[pa.RecordBatch],
    splitters: Sequence[Splitter],
    summarize: Callable[..., dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Build hash tables from a block's lookup results, which sort first, and summarize its texts."""
    lookup_results, tables = [[] for _ in splitters], []
    for batch in batches:
        lookup_ids = np.asarray(batch["lookup"])
        for i, chunks in enumerate(lookup_results):
            entries = batch.select(["key", "value"]).filter(lookup_ids == i)
            chunks.append(list(map(np.asarray, entries.columns)))
        text_rows = batch[np.searchsorted(lookup_ids, len(splitters)) :]
        offset = 0
        if len(text_rows) and not tables:
            tables = [
                ValueTable(*map(np.concatenate, zip(*chunks)))
                for chunks in lookup_results
            ]
            lookup_results = []
        for texts in iter_slices(text_rows["text"], SLICE_BYTES):
            key_arrays = [split(texts) for split in splitters]
            values = [
                keys.holding(table(keys.values))
                for keys, table in zip(key_arrays, tables)
            ]
            ids = text_rows["doc_id"][offset : offset + len(texts)]
            offset = offset + len(texts)
            yield pa.record_batch({"doc_id": ids, **summarize(*values)})

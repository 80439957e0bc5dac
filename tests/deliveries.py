"""Test helpers for delivering input incrementally and injecting mid-batch failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from corater.sources import files
from tests import odd_tables


def write_feed_slice(inbox: Path, slice_idx: int, num_slices: int) -> str:
    """Write one of ``num_slices`` interleaved slices of the edge-case feed to an inbox file."""
    rows = odd_tables.build()["rating_feed"][slice_idx::num_slices]
    return odd_tables.write_table(
        inbox / f"delivery-{slice_idx}.parquet", "rating_feed", rows
    )


@contextmanager
def stopped_before_finishing(table: str, batch_id: int | None = None) -> Iterator[None]:
    """Inject and expect a failure after a batch of ``table`` is written but before it commits."""
    original_touch = files.touch

    def failing_touch(spark, path):
        if f"/{table}/" in path and (
            batch_id is None or f"batch-{batch_id:010d}" in path
        ):
            raise OSError("stopped by the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "touch", failing_touch)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

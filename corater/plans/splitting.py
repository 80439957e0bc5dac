"""Split ratings into base (training) and test sets and write them for downstream jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.text import numeric_sort_key
from corater.operators import splits
from corater.operators.matrix import CELL_KEY_COLUMNS
from corater.operators.numbering import add_group_row_number
from corater.sources.dataset import Dataset
from corater.sources.lines import read_lines, read_numbered_lines
from corater.sources.readers import read_unfiltered_log
from corater.sources.sinks import write_lines, write_tab_ratings
from corater.workspace import new_temp_path, pin

FIRST_HELD_OUT, LAST_HELD_OUT = splits.HOLDOUTS["a"]


def make_standard_splits_job(
    spark: SparkSession, log: str, output: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Write sorted base and test sets for every fold and for holdouts a and b.

    Output is partitioned as ``sets/trial=<1, 2, ..., a, b>/split=<base, test>``. The log is
    range-partitioned once, before its rows are replicated for each trial.
    """
    rows = read_unfiltered_log(spark, log, f"{output}/garbled.parquet")
    rows = _with_fold_and_user_seq(rows, "user_id", folds)
    test_conditions = splits.standard_tests(folds)
    sort_cols = [*CELL_KEY_COLUMNS, "line_no"]
    trial_rows = splits.in_every_trial(
        rows.repartitionByRange(*sort_cols), "trial", test_conditions
    )
    sorted_rows = trial_rows.sortWithinPartitions("trial", "split", *sort_cols)
    write_tab_ratings(
        sorted_rows, f"{output}/sets", trial=test_conditions, split=splits.SIDES
    )
    holdouts = splits.holdout_tests()
    split_cols = [
        splits.side(is_test).alias(f"split_{name}")
        for name, is_test in holdouts.items()
    ]
    return rows.select("line_no", "fold", *split_cols)


def split_raw_rating_files_job(
    spark: SparkSession, inputs: Sequence[str], output: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Split raw lines into the standard folds and holdouts without validating or modifying them.

    The first token of a line identifies the user. Each set in ``sets/trial=.../split=...`` is
    sorted by the numeric prefixes of the first two tab-separated fields, then by the full line.
    Returns each line's ``split`` and its position (``pos``) in that set, for every trial.
    """
    lines = _with_fold_and_user_seq(
        _read_lines_with_users(spark, inputs), "user_token", folds
    )
    sort_keys = [
        numeric_sort_key(F.get(F.split("line", "\t", 3), index)) for index in (0, 1)
    ]
    keyed = lines.withColumns(dict(zip(["first", "second"], sort_keys)))
    test_conditions = splits.standard_tests(folds)
    sort_cols = ["first", "second", "line", "line_no"]
    trial_rows = splits.in_every_trial(keyed, "trial", test_conditions).select(
        "trial", "split", *sort_cols
    )
    numbered = add_group_row_number(trial_rows, ["trial", "split"], sort_cols, "pos")
    sorted_rows = numbered.orderBy("trial", "split", "pos")
    write_lines(
        sorted_rows,
        F.col("line"),
        f"{output}/sets",
        trial=test_conditions,
        split=splits.SIDES,
    )
    return numbered.select("trial", "line_no", "split", "pos", "line")


def holdout_split_capped_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    start: int = FIRST_HELD_OUT,
    stop: int = LAST_HELD_OUT,
    max_test: int = 0,
) -> DataFrame:
    """Hold out each user's lines ``start`` to ``stop``, capping the test set at ``max_test`` lines.

    The first token of a line identifies the user. Lines are written unchanged to
    ``sets/split=<base, test>``.
    """
    lines = _read_lines_with_users(spark, inputs)
    split_rows = pin(splits.with_holdout(lines, "user_token", ["line_no"], start, stop))
    capped = splits.cap_test_set(split_rows, "line_no", max_test)
    sorted_rows = capped.orderBy("split", "line_no")
    write_lines(sorted_rows, F.col("line"), f"{output}/sets", split=splits.SIDES)
    return capped.drop("line")


def holdout_split_latest_job(
    spark: SparkSession,
    log: str,
    output: str,
    start: int = FIRST_HELD_OUT,
    stop: int = LAST_HELD_OUT,
) -> DataFrame:
    """Hold out each user's latest ratings, so their test data never predates their training data."""
    newest_first = [F.desc_nulls_last("ts"), F.desc("line_no")]
    rows = read_unfiltered_log(spark, log, f"{output}/garbled.parquet")
    split_rows = splits.with_holdout(
        rows, "user_id", newest_first, start, stop, "recency"
    )
    write_tab_ratings(split_rows, f"{output}/sets", split=splits.SIDES)
    return split_rows.select("line_no", "recency", "split")


def make_standard_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's fold and its split in the two standard holdouts."""
    log = Dataset(spark, data_dir).path("rating_log")
    return make_standard_splits_job(spark, log, new_temp_path(spark, "splits"))


def split_raw_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tab-separated line's split and sort position in the seven standard trials."""
    inputs = [Dataset(spark, data_dir).path("tab_lines")]
    return split_raw_rating_files_job(spark, inputs, new_temp_path(spark, "raw-splits"))


def kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log row to one of five contiguous test folds."""
    return splits.with_folds(Dataset(spark, data_dir).table("rating_log"), "line_no")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the log rows per user and assign each user's first 10 to the test set."""
    log = Dataset(spark, data_dir).table("rating_log")
    return splits.with_holdout(
        log, "user_id", ["line_no"], FIRST_HELD_OUT, LAST_HELD_OUT
    )


def holdout_split_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tab-separated line's split, with the test set capped at 20% of all lines."""
    inputs = [Dataset(spark, data_dir).path("tab_lines")]
    max_test = read_lines(spark, inputs).count() // splits.FOLDS
    output = new_temp_path(spark, "holdout")
    return holdout_split_capped_job(spark, inputs, output, max_test=max_test)


def holdout_split_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the log rows by recency per user and assign each user's latest 10 to the test set."""
    log = Dataset(spark, data_dir).path("rating_log")
    return holdout_split_latest_job(spark, log, new_temp_path(spark, "latest"))


def _read_lines_with_users(spark: SparkSession, inputs: Sequence[str]) -> DataFrame:
    user_token = F.regexp_extract("line", r"\S+", 0).alias("user_token")
    return read_numbered_lines(spark, inputs).select("line_no", "line", user_token)


def _with_fold_and_user_seq(rows: DataFrame, user: str, folds: int) -> DataFrame:
    """Add ``fold`` and a per-user row number (``user_seq``), then materialize the result."""
    rows = splits.with_folds(rows, "line_no", folds)
    return pin(add_group_row_number(rows, [user], ["line_no"], "user_seq"))

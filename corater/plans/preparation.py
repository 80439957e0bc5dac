"""Filter, sample, reshape and export a rating log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corater.functions.ratings import is_on_scale, is_valid_rating
from corater.functions.text import quote_csv_field, concat_delimited
from corater.operators.catalog import has_complete_profile
from corater.operators.histories import (
    ENTRIES_PER_CHUNK,
    build_histories,
    build_history_chunks,
)
from corater.operators.matrix import (
    CELL_KEY_COLUMNS,
    Axis,
    count_ratings,
    with_min_interactions,
)
from corater.operators.numbering import add_global_row_number
from corater.operators.sampling import cap_interactions
from corater.operators.skew import salted_join
from corater.operators.spellings import standardize_ids, find_id_variants
from corater.sources.dataset import Dataset, read_table
from corater.sources.literals import create_literal_table
from corater.sources.readers import (
    read_heldout_files,
    read_log,
    read_log_ratings,
    read_rating_files,
    read_unfiltered_log,
)
from corater.sources.sinks import (
    quarantine,
    write_lines,
    write_tab_ratings,
    write_table,
)
from corater.workspace import new_temp_path, pin

# Minimum number of ratings a user needs to be included in a dataset release.
RELEASE_MIN_RATINGS = 20


def clean_dataset_job(
    spark: SparkSession,
    log: str,
    raters: str,
    output: str,
    min_ratings: int = RELEASE_MIN_RATINGS,
) -> DataFrame:
    """Build a dataset release of active users with complete profiles, reindexing IDs from 1."""
    ratings = read_log(spark, log, f"{output}/rejected.parquet").filter(
        is_valid_rating() & is_on_scale()
    )
    active_users = count_ratings(ratings, Axis.USER).filter(
        F.col("n_ratings") >= min_ratings
    )
    profiles = read_table(spark, "raters", raters).filter(has_complete_profile())
    users, n_users = add_global_row_number(
        profiles.join(active_users, "user_id", "left_semi"), ["user_id"], "user_no"
    )
    users.drop("user_id").write.parquet(f"{output}/users.parquet")
    user_id_map = write_table(
        users.select("user_id", "user_no"), f"{output}/user_numbers.parquet"
    )

    filtered_ratings = salted_join(ratings, user_id_map, ["user_id"])
    items, n_items = add_global_row_number(
        filtered_ratings.select("item_id").distinct(), ["item_id"], "item_no"
    )
    item_id_map = write_table(items, f"{output}/item_numbers.parquet")

    columns = ("user_no", "item_no", "rating", "ts")
    release = pin(
        salted_join(filtered_ratings, item_id_map, ["item_id"]).select(
            "line_no", *columns
        )
    )
    write_lines(release, concat_delimited("\t", *columns), f"{output}/ratings")
    counts = [(n_users, "users"), (n_items, "items"), (release.count(), "ratings")]
    summary = create_literal_table(spark, counts, "count bigint, what string")
    write_lines(summary, concat_delimited(" ", "count", "what"), f"{output}/counts")
    return release


def export_titled_ratings_job(
    spark: SparkSession, log: str, films: str, output: str
) -> DataFrame:
    """Export a log with numeric IDs as user|title|rating files and return their contents."""
    titles = read_table(spark, "films", films).select("item_id", "title")
    ratings = read_log(spark, log, f"{output}/rejected_lines.parquet")
    rejection_reason = (
        F.when(~is_valid_rating(), "unusable")
        .when(F.col("title").isNull(), "no_title")
        .when(F.col("title").rlike("[|\r\n]"), "title_breaks_line")
    )
    with_titles = salted_join(ratings, titles, ["item_id"], "left").withColumn(
        "fault", rejection_reason
    )
    valid_ratings = quarantine(with_titles, f"{output}/rejected.parquet")
    write_lines(
        valid_ratings,
        concat_delimited("|", "user_id", "title", "rating"),
        f"{output}/ratings",
    )
    return read_rating_files(spark, [f"{output}/ratings"]).withColumnRenamed(
        "item_id", "title"
    )


def unify_id_spellings_job(
    spark: SparkSession,
    training: Sequence[str],
    held_out: Sequence[str],
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Rewrite training and held-out files with one canonical ID per user and item across both.

    This prevents differences in case, whitespace padding or Unicode form from splitting a rating
    history. No ratings are merged or dropped, and line order is preserved. The mapping from
    variants to canonical IDs is written to ``respellings.parquet``.
    """
    rejected_paths = (
        f"{output}/rejected_training.parquet",
        f"{output}/rejected_held_out.parquet",
    )
    train_ratings = read_rating_files(
        spark, training, rejected_paths[0], strict, numbered=True
    )
    test_ratings = read_heldout_files(
        spark, held_out, rejected_paths[1], strict, numbered=True
    )
    splits = train_ratings.selectExpr("'train' source", "*"), test_ratings.selectExpr(
        "'test' source", "*"
    )
    ratings = pin(splits[0].unionByName(splits[1]))
    standardized = pin(
        standardize_ids(
            ratings,
            write_table(find_id_variants(ratings), f"{output}/respellings.parquet"),
        )
    )
    quoted = standardized.withColumns(
        {name: quote_csv_field(F.col(name), "|") for name in CELL_KEY_COLUMNS}
    )
    line = concat_delimited("|", *CELL_KEY_COLUMNS, "rating")
    write_lines(
        standardized.filter("source = 'train'").orderBy("line_no"),
        line,
        f"{output}/training",
    )
    write_lines(
        quoted.filter("source = 'test'").orderBy("line_no"), line, f"{output}/held_out"
    )
    return standardized


def sort_ratings_job(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Write a log as tab-separated files, sorted numerically by user ID and then item ID."""
    ratings = read_unfiltered_log(spark, log, f"{output}/garbled.parquet")
    ordered, _ = add_global_row_number(ratings, [*CELL_KEY_COLUMNS, "line_no"], "pos")
    write_tab_ratings(ordered.orderBy("pos"), f"{output}/ratings")
    return ordered.select("line_no", "pos", *CELL_KEY_COLUMNS)


def export_histories_job(
    spark: SparkSession,
    log: str,
    output: str,
    axis: Axis = Axis.USER,
    chunk_entries: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Write each user's or item's full rating history as sparse arrays of bounded length."""
    ratings = read_log_ratings(spark, log, f"{output}/rejected.parquet")
    chunks = build_history_chunks(ratings, Axis(axis), chunk_entries)
    return write_table(chunks, f"{output}/histories.parquet")


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of a dataset release, with reindexed user and item IDs."""
    data = Dataset(spark, data_dir)
    output = new_temp_path(spark, "release")
    return clean_dataset_job(
        spark, data.path("rating_log"), data.path("raters"), output
    )


def export_titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log with titles in place of item IDs and read the text files back."""
    data = Dataset(spark, data_dir)
    output = new_temp_path(spark, "titled")
    return export_titled_ratings_job(
        spark, data.path("rating_log"), data.path("films"), output
    )


def unify_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid training and held-out ratings with canonical user and item IDs."""
    data = Dataset(spark, data_dir)
    training = [data.path("train_lines")]
    held_out = [data.path("test_lines")]
    return unify_id_spellings_job(
        spark, training, held_out, new_temp_path(spark, "spellings")
    )


def sort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row's position in the sorted export."""
    log = Dataset(spark, data_dir).path("rating_log")
    return sort_ratings_job(spark, log, new_temp_path(spark, "sorted"))


def filter_min_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to users with at least two ratings, since a single rating produces no item pairs."""
    filtered_ratings = with_min_interactions(
        Dataset(spark, data_dir).ratings().drop("ts"), Axis.USER
    )
    return filtered_ratings.select("line_no", *CELL_KEY_COLUMNS, "rating", "n_ratings")


def cap_user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of at most 500 ratings per user."""
    return _sample_capped_histories(Dataset(spark, data_dir), Axis.USER)


def cap_item_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of at most 500 ratings per item."""
    return _sample_capped_histories(Dataset(spark, data_dir), Axis.ITEM)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full history as a sparse array (a row of the rating matrix)."""
    return build_histories(Dataset(spark, data_dir).ratings(), Axis.USER)


def item_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full history as a sparse array (a column of the rating matrix)."""
    return build_histories(Dataset(spark, data_dir).ratings(), Axis.ITEM)


def user_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full history in chunks of 256 entries to keep row size bounded."""
    log = Dataset(spark, data_dir).path("rating_log")
    return export_histories_job(
        spark, log, new_temp_path(spark, "histories"), Axis.USER
    )


def item_history_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's full history in chunks of 256 entries, even if every user rated it."""
    log = Dataset(spark, data_dir).path("rating_log")
    return export_histories_job(
        spark, log, new_temp_path(spark, "histories"), Axis.ITEM
    )


def _sample_capped_histories(data: Dataset, axis: Axis) -> DataFrame:
    sample = cap_interactions(data.ratings(), axis, "line_no")
    return sample.select(
        axis.column, "draw", "line_no", axis.other.column, "rating", "n_ratings"
    )

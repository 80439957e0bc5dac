"""Test the output files of the splitting and export jobs. All ratings here are synthetic."""

import csv
import random
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from corater.plans import preparation, recommending, splitting
from corater.sources.dataset import Dataset
from tests.support import (
    assert_same_rows,
    read_part_file_lines,
    collect_rows,
    query_duckdb,
    write_text,
)

SORTED_LOG_SQL = """
SELECT line_no, user_id, item_id, rating, ts FROM rating_log
ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, line_no
"""


def read_tsv_rows(directory):
    """Read TSV rows as repr strings, so NaNs compare equal and 0.0 differs from -0.0."""
    field_types = (int, int, float, int)
    return [
        repr(
            tuple(
                field_type(field) if field else None
                for field_type, field in zip(field_types, line.split("\t"))
            )
        )
        for line in read_part_file_lines(directory)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_sorted_export_is_ordered_across_part_files(spark, odd_dir, tmp_path):
    preparation.sort_ratings_job(
        spark, Dataset(spark, odd_dir).path("rating_log"), str(tmp_path)
    )
    assert len(list((tmp_path / "ratings").glob("part-*"))) > 1
    expected = [repr(row[1:]) for row in query_duckdb(SORTED_LOG_SQL, odd_dir)]
    assert read_tsv_rows(tmp_path / "ratings") == expected


@pytest.mark.usefixtures("as_if_huge")
def test_all_fourteen_standard_splits_are_complete_and_sorted(spark, odd_dir, tmp_path):
    log_path = Dataset(spark, odd_dir).path("rating_log")
    assignments_df = splitting.make_standard_splits_job(spark, log_path, str(tmp_path))
    test_trials_by_line = {
        line_no: {str(fold), split_a == "test" and "a", split_b == "test" and "b"}
        for line_no, fold, split_a, split_b in collect_rows(assignments_df)
    }
    rows = query_duckdb(SORTED_LOG_SQL, odd_dir)
    for trial in "12345ab":
        for split, is_test in (("base", False), ("test", True)):
            expected = [
                repr(row[1:])
                for row in rows
                if (trial in test_trials_by_line[row[0]]) == is_test
            ]
            assert (
                read_tsv_rows(tmp_path / "sets" / f"trial={trial}" / f"split={split}")
                == expected
            )


def test_malformed_lines_are_kept_in_sorted_log_and_reported(spark, tmp_path):
    log_path = write_text(tmp_path / "log", ["PAR1\t5\tfour\t30", "1\t\tNaN\t", "2\t3"])
    preparation.sort_ratings_job(spark, log_path, str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out" / "ratings") == [
        "\t5\t\t30",
        "1\t\tNaN\t",
        "2\t3\t\t",
    ]
    malformed_df = spark.read.parquet(str(tmp_path / "out" / "garbled.parquet"))
    assert_same_rows(
        malformed_df["line_no", "fault"], [(1, "bad_user_id"), (3, "too_few_fields")]
    )


def test_empty_splits_are_still_written(spark, tmp_path):
    log_path = write_text(
        tmp_path / "log", [f"1\t{item_id}\t4\t30" for item_id in range(3)]
    )
    splitting.make_standard_splits_job(spark, log_path, str(tmp_path / "out"))
    split_dirs = sorted((tmp_path / "out" / "sets").glob("trial=*/split=*"))
    row_counts = [spark.read.text(str(split_dir)).count() for split_dir in split_dirs]
    assert row_counts == [2, 1, 2, 1, 3, 0, 2, 1, 3, 0, 0, 3, 3, 0]


@pytest.mark.usefixtures("as_if_huge")
def test_raw_split_preserves_lines_and_sorts_by_exact_numeric_prefix(spark, tmp_path):
    big_number = "9" * 60
    sorted_lines = [
        f"-{big_number}1",
        f"-{big_number}0",
        "-10",
        "-9.55",
        "-9.5x",
        "-.05",
        "x\t-1",
        "",
        "+5",
        "-0.0",
    ]
    sorted_lines += [
        "user\titem",
        "\t2",
        ".001",
        "0.01",
        "1e9",
        "07\t9",
        "7.0\t9",
        " 7\t10",
    ]
    sorted_lines += ["10", "100", f"{big_number}0", f"{big_number}1"]
    lines = random.Random(1).sample(sorted_lines, len(sorted_lines))
    input_paths = [
        write_text(tmp_path / "z", lines[:9]),
        write_text(tmp_path / "a", lines[9:]),
    ]
    splitting.split_raw_rating_files_job(spark, input_paths, str(tmp_path / "out"))
    splits_dir = tmp_path / "out" / "sets"
    assert len(list(splits_dir.glob("trial=*/split=*"))) == 14
    assert read_part_file_lines(
        splits_dir / "trial=a/split=test"
    ) == read_part_file_lines(splits_dir / "trial=b/split=base")
    assert read_part_file_lines(splits_dir / "trial=a/split=test") == sorted_lines
    assert read_part_file_lines(splits_dir / "trial=1/split=test") == sorted(
        lines[:5], key=sorted_lines.index
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("max_test", "tested"), [(0, [1, 3, 4, 7]), (3, [1, 3, 4]), (9, [1, 3, 4, 7])]
)
def test_capped_holdout_preserves_line_content_and_order(
    spark, tmp_path, max_test, tested
):
    lines = ["7\ta", " 7 b\r", "07\tc", "7\td", "07\te", "7\tf", "", " \t"]
    input_paths = [
        write_text(tmp_path / "z", lines[:3]),
        write_text(tmp_path / "a", lines[3:]),
    ]
    splitting.holdout_split_capped_job(
        spark, input_paths, str(tmp_path / "out"), 2, 3, max_test
    )
    splits_dir = tmp_path / "out" / "sets"
    assert read_part_file_lines(splits_dir / "split=test") == [lines[i] for i in tested]
    assert read_part_file_lines(splits_dir / "split=base") == [
        lines[i] for i in range(8) if i not in tested
    ]


def test_latest_ratings_are_written_to_test_split(spark, tmp_path):
    log_path = write_text(
        tmp_path / "log", ["1\t5\t4\t30", "1\t6\t2\t10", "1\t7\t3\t30", "2\t5\t1\t5"]
    )
    splitting.holdout_split_latest_job(spark, log_path, str(tmp_path / "out"), 1, 1)
    splits_dir = tmp_path / "out" / "sets"
    assert sorted(read_part_file_lines(splits_dir / "split=test")) == [
        "1\t7\t3.0\t30",
        "2\t5\t1.0\t5",
    ]
    assert sorted(read_part_file_lines(splits_dir / "split=base")) == [
        "1\t5\t4.0\t30",
        "1\t6\t2.0\t10",
    ]


def test_cleaned_dataset_maps_back_to_source_log(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    cleaned_df = preparation.clean_dataset_job(
        spark, dataset.path("rating_log"), dataset.path("raters"), str(tmp_path)
    )
    user_mapping_df, item_mapping_df, profiles_df = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("user_numbers", "item_numbers", "users")
    )
    log_df = dataset.table("rating_log")
    raters_df = dataset.table("raters")
    restored_df = (
        cleaned_df.join(user_mapping_df, "user_no")
        .join(item_mapping_df, "item_no")
        .select(*log_df.columns)
    )
    assert_same_rows(restored_df, log_df.join(cleaned_df, "line_no", "left_semi"))
    assert_same_rows(
        profiles_df.join(user_mapping_df, "user_no").select(*raters_df.columns),
        raters_df.join(user_mapping_df, "user_id", "left_semi"),
    )
    expected_rows = sorted(repr(row[1:]) for row in collect_rows(cleaned_df))
    assert sorted(read_tsv_rows(tmp_path / "ratings")) == expected_rows
    assert read_part_file_lines(tmp_path / "counts") == [
        f"{user_mapping_df.count()} users",
        f"{item_mapping_df.count()} items",
        f"{cleaned_df.count()} ratings",
    ]


def test_titled_export_quarantines_invalid_rows(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    exported_df = preparation.export_titled_ratings_job(
        spark, dataset.path("rating_log"), dataset.path("films"), str(tmp_path)
    )
    reject_reasons = collect_rows(
        spark.read.parquet(str(tmp_path / "rejected.parquet")).select("fault")
    )
    assert (
        exported_df.count() + len(reject_reasons) == dataset.table("rating_log").count()
    )
    assert set(reject_reasons) == {("unusable",), ("no_title",), ("title_breaks_line",)}


def test_exported_recommendations_round_trip_and_are_replaced_on_rerun(
    spark, odd_dir, tmp_path
):
    input_paths = [Dataset(spark, odd_dir).path("train_lines")]
    output_dir = str(tmp_path / "export")
    items_by_user = defaultdict(list)
    recommendations_df = recommending.user_based_recommend_job(
        spark, input_paths, str(tmp_path / "run")
    )
    for user, _, item, _ in sorted(collect_rows(recommendations_df)):
        items_by_user[user].append(item)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "run" / "lists.parquet")),
        items_by_user.items(),
    )

    recommending.export_recommendation_lists_job(spark, input_paths, output_dir)
    records = csv.reader(
        read_part_file_lines(recommending.get_current_export_path(spark, output_dir))
    )
    assert {user: items for user, *items in records} == items_by_user

    smaller_input_path = write_text(tmp_path / "fewer.txt", ["a|x|1", "b|x|2"])
    recommending.export_recommendation_lists_job(
        spark, [smaller_input_path], output_dir
    )
    assert sorted(
        read_part_file_lines(recommending.get_current_export_path(spark, output_dir))
    ) == ["a,x", "b,x"]


def test_job_does_not_overwrite_existing_output(spark, tmp_path):
    log_path = write_text(tmp_path / "log", ["1\t5\t4\t30"])
    write_text(tmp_path / "out" / "ratings" / "part-0", ["keep me"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        preparation.sort_ratings_job(spark, log_path, str(tmp_path / "out"))
    assert read_part_file_lines(tmp_path / "out" / "ratings") == ["keep me"]

"""Test parsing and loading of the text formats. All lines, valid or malformed, are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corater.plans import loading
from corater.sources import formats
from corater.sources.lines import read_lines, read_numbered_lines
from corater.sources.literals import create_literal_table
from corater.sources.readers import read_log
from corater.sources.sinks import BadInputError
from tests.support import assert_same_rows, collect_rows, session_settings, write_text


def parse_lines(spark, parser, lines, *columns):
    lines_df = create_literal_table(spark, enumerate(lines), "line_no int, line string")
    return collect_rows(parser(lines_df).orderBy("line_no").select(*columns))


def test_unquoted_lines_keep_ids_verbatim(spark):
    expected = {
        "a|b|4": ("a", "b", 4.0),
        ' 07|"x, y| +4.5 \r': (" 07", '"x, y', 4.5),
        "||.5e1|extra|": ("", "", 5.0),
        "a|b|-10.": ("a", "b", -10.0),
    }
    actual = parse_lines(
        spark, formats.parse_ratings, expected, "user_id", "item_id", "rating", "fault"
    )
    assert actual == [(*fields, None) for fields in expected.values()]


def test_unquoted_lines_report_first_parse_error(spark):
    expected = {
        " \t\r": "blank",
        "a\tb\t4": "too_few_fields",
        "a|nan": "too_few_fields",
        "a|b|-INFINITY": "not_finite",
        "a|b|1e309": "not_finite",
        "a|b|": "not_a_number",
        "a|b|4f": "not_a_number",
        "a|b|0x1p3": "not_a_number",
        "a|b|4\n": "not_a_number",
        "a|b|" + "1" * 50_000 + "x": "not_a_number",
    }
    assert parse_lines(spark, formats.parse_ratings, expected, "fault") == list(
        zip(expected.values())
    )


def test_quoted_lines_require_well_formed_quotes(spark):
    expected = {
        '"a|b"|"say ""hi"""|" 4 "\r': ("a|b", 'say "hi"', None),
        'a"b|c\\"|4': ('a"b', 'c\\"', None),
        '""||4' + '|"more"' * 20_000: ("", "", None),
    }
    actual = parse_lines(
        spark, formats.parse_quoted_ratings, expected, "user_id", "item_id", "fault"
    )
    assert actual == list(expected.values())
    malformed = [
        '"a|b|4',
        '"a"x|b|4',
        '"a" |b|4',
        'a|b|4|"open',
        '"a""|b|4',
        'a|b|"4"\r\r',
    ]
    assert set(
        parse_lines(spark, formats.parse_quoted_ratings, malformed, "fault")
    ) == {("bad_quoting",)}


_ID_STRATEGY = st.text(alphabet='a |",\\é😀\t', max_size=6)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    ratings=st.lists(
        st.tuples(_ID_STRATEGY, _ID_STRATEGY, st.floats(-1e300, 1e300)),
        min_size=20,
        max_size=60,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_quoted_lines_round_trip_through_csv_writer(spark, ratings, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", quoting=quoting).writerows(ratings)
    lines = buffer.getvalue().split("\n")[:-1]
    actual = parse_lines(
        spark, formats.parse_quoted_ratings, lines, "user_id", "item_id", "rating"
    )
    assert actual == ratings


def test_tsv_lines_require_bounded_unsigned_ids_and_timestamps(spark):
    expected = {
        "07\t 8 \t4\t5\r": None,
        "1\t2\t3\t4\tmore": None,
        "1 2 3 4": "too_few_fields",
        "-1\t2\t3\t4": "bad_id",
        f"1\t{'9' * 19}\t3\t4": "bad_id",
        "1\t2\tinf\t4": "not_finite",
        "1\t2\t3\t1700000000000": "bad_time",
    }
    actual = parse_lines(spark, formats.parse_tab_ratings, expected, "fault")
    assert actual == list(zip(expected.values()))


def test_points_are_not_padded_or_truncated(spark):
    expected = {
        "  1   2e0 -.5 ": None,
        "": "blank",
        "1 2": "wrong_length",
        "1 " * 20_000: "wrong_length",
        "1 2 NaN": "not_a_number",
        "1 2 -1e999": "not_finite",
    }
    actual = parse_lines(
        spark, lambda lines: formats.parse_points(lines, 3), expected, "fault"
    )
    assert actual == list(zip(expected.values()))


def test_lines_are_numbered_in_input_path_order(spark, tmp_path):
    long_file_lines = [f"line {i}\r" for i in range(3_000)]
    first_path = write_text(tmp_path / "z.txt", long_file_lines)
    write_text(tmp_path / "folder" / "b +%41.txt", ["", "last"])
    write_text(tmp_path / "folder" / "a.txt", ["middle"])
    paths = [first_path, str(tmp_path / "folder")]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        numbered = collect_rows(read_numbered_lines(spark, paths).orderBy("line_no"))
    expected = [("z.txt", line) for line in long_file_lines]
    expected += [("a.txt", "middle"), ("b +%41.txt", ""), ("b +%41.txt", "last")]
    assert numbered == [(line_no, *row) for line_no, row in enumerate(expected, 1)]
    assert_same_rows(read_lines(spark, paths), expected)


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path):
    write_text(tmp_path / "in" / "one.tsv", ["1\t2\t3\t4", "1\t2\t3\t4", "broken"])
    write_text(tmp_path / "in" / "two.tsv", ["", "5\t6\t2.5\t0"])
    output = tmp_path / "out"
    loaded = loading.load_timestamped_ratings_job(
        spark, [str(tmp_path / "in")], str(output)
    )
    assert_same_rows(
        loaded.drop("rated_at"), [("one.tsv", 1, 2, 3.0)] * 2 + [("two.tsv", 5, 6, 2.5)]
    )
    assert_same_rows(
        spark.read.parquet(str(output / "rejected.parquet")).select(
            "file_name", "line", "fault"
        ),
        [("one.tsv", "broken", "too_few_fields"), ("two.tsv", "", "blank")],
    )


def test_strict_mode_fails_on_malformed_line_and_writes_nothing(spark, tmp_path):
    valid_path = write_text(tmp_path / "good.txt", ["a|b|4"])
    malformed_path = write_text(tmp_path / "bad.txt", ["a|b|four"])
    with pytest.raises(BadInputError, match="not_a_number"):
        loading.load_ratings_job(
            spark, [valid_path, malformed_path], str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()
    loaded = loading.load_ratings_job(
        spark, [valid_path], str(tmp_path / "out"), strict=True
    )
    assert collect_rows(loaded) == [("a", "b", 4.0)]


def test_read_log_supports_tsv(spark, tmp_path):
    log_path = write_text(
        tmp_path / "log.tsv", ["9\t8\t4\t70", "header", "1\t2\t3.5\t60"]
    )
    assert_same_rows(
        read_log(spark, log_path), [(1, 9, 8, 4.0, 70), (3, 1, 2, 3.5, 60)]
    )

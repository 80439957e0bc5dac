"""Parsers for the supported line formats.

Each parser takes a DataFrame with a ``line`` column, keeps every row, and adds the typed fields
and a ``fault`` column: null for a valid line, otherwise the rejection reason. Streaming
DataFrames are also supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corater.functions import text
from corater.functions.numbers import is_finite

# A quoted field must have a closing quote; an unquoted field ends at the next pipe.
_CSV_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^|]*+'
_CSV_LINE = rf"(?:{_CSV_FIELD})(?:\|(?:{_CSV_FIELD}))*+"

ID_DIGITS = 18
SECONDS_DIGITS = 10


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse unquoted ``user|item|rating`` lines, keeping IDs verbatim and ignoring extra fields."""
    tokenized = _with_columns_evaluated_once(lines, fields=F.split("line", r"\|"))
    return _with_parsed_rating(tokenized, _get_field(2)).select(
        *lines.columns,
        _get_field(0).alias("user_id"),
        _get_field(1).alias("item_id"),
        "rating",
        F.size("fields").alias("n_fields"),
        F.coalesce(_structure_error(3), _rating_error()).alias("fault"),
    )


def parse_quoted_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``user|item|rating`` lines in which any field may be CSV-quoted.

    Spark's CSV reader is not used because it accepts malformed quoting and converts empty IDs to
    null. Here each line is parsed independently and malformed lines are flagged.
    """
    record = F.regexp_replace("line", r"\r\z", "")
    tokenized = _with_columns_evaluated_once(
        lines,
        well_quoted=text.matches(record, _CSV_LINE),
        fields=F.regexp_extract_all(
            F.concat(F.lit("|"), record), F.lit(rf"\|({_CSV_FIELD})")
        ),
    )
    quoting_error = F.when(~F.col("well_quoted"), "bad_quoting")
    return _with_parsed_rating(tokenized, text.unquote_csv_field(_get_field(2))).select(
        *lines.columns,
        text.unquote_csv_field(_get_field(0)).alias("user_id"),
        text.unquote_csv_field(_get_field(1)).alias("item_id"),
        "rating",
        F.coalesce(quoting_error, _structure_error(3), _rating_error()).alias("fault"),
    )


def parse_tab_ratings(lines: DataFrame) -> DataFrame:
    """Parse tab-separated numeric user ID, item ID, rating and epoch seconds (``ts``)."""
    tokenized = _with_columns_evaluated_once(lines, fields=F.split("line", "\t"))
    parsed = _with_columns_evaluated_once(
        _with_parsed_rating(tokenized, _get_field(2)),
        user_id=text.to_unsigned_int(text.strip_padding(_get_field(0)), ID_DIGITS),
        item_id=text.to_unsigned_int(text.strip_padding(_get_field(1)), ID_DIGITS),
        ts=text.to_unsigned_int(text.strip_padding(_get_field(3)), SECONDS_DIGITS),
    )
    error = F.coalesce(
        _structure_error(4),
        F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), "bad_id"),
        _rating_error(),
        F.when(F.col("ts").isNull(), "bad_time"),
    )
    return parsed.select(
        *lines.columns, "user_id", "item_id", "rating", "ts", error.alias("fault")
    )


def parse_log_rows(lines: DataFrame) -> DataFrame:
    """Parse tab-separated log lines, allowing signed, non-finite and empty (null) values.

    Missing or malformed fields also become null, and only those set ``fault``.
    """
    dtypes = {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "ts": "bigint",
    }
    patterns = {
        "bigint": "[+-]?[0-9]++",
        "double": f"{text.DECIMAL_PATTERN}|{text.NON_FINITE_PATTERN}",
    }
    raw_fields = {
        name: text.strip_padding(_get_field(index)) for index, name in enumerate(dtypes)
    }
    typed_fields = {
        name: F.when(
            text.matches(raw_fields[name], patterns[dtype]),
            raw_fields[name].try_cast(dtype),
        )
        for name, dtype in dtypes.items()
    }
    parsed = _with_columns_evaluated_once(
        _with_columns_evaluated_once(lines, fields=F.split("line", "\t")),
        **typed_fields,
    )
    field_errors = [
        F.when(F.isnull(name) & (raw_fields[name] != ""), f"bad_{name}")
        for name in dtypes
    ]
    error = F.coalesce(
        F.when(F.size("fields") < len(dtypes), "too_few_fields"), *field_errors
    )
    return parsed.select(*lines.columns, *dtypes, error.alias("fault"))


def parse_points(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse a ``vector`` of exactly ``dimension`` finite decimals separated by one or more spaces."""
    fields = F.split(F.btrim("line", F.lit(" ")), " +")
    all_decimals = text.matches(
        F.col("line"), f" *+{text.DECIMAL_PATTERN}(?: ++{text.DECIMAL_PATTERN})*+ *+"
    )
    parsed = _with_columns_evaluated_once(
        lines, vector=F.when(all_decimals, fields.try_cast("array<double>"))
    )
    error = (
        F.when(_is_blank(), "blank")
        .when(F.col("vector").isNull(), "not_a_number")
        .when(F.size("vector") != dimension, "wrong_length")
        .when(
            ~is_finite(F.array_min("vector")) | ~is_finite(F.array_max("vector")),
            "not_finite",
        )
    )
    return parsed.withColumn("fault", error)


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so downstream filters do not re-evaluate their expressions."""
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(record)))


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _with_parsed_rating(rows: DataFrame, field: Column) -> DataFrame:
    rating_text = text.strip_padding(field)
    return _with_columns_evaluated_once(
        rows, rating_text=rating_text, rating=text.to_double(rating_text)
    )


def _is_blank() -> Column:
    return F.col("line").isNull() | (text.strip_padding(F.col("line")) == "")


def _structure_error(min_fields: int) -> Column:
    return F.when(_is_blank(), "blank").when(
        F.size("fields") < min_fields, "too_few_fields"
    )


def _rating_error() -> Column:
    rating = F.col("rating")
    is_numeric = rating.isNotNull() | text.matches(
        F.col("rating_text"), text.NON_FINITE_PATTERN
    )
    return F.when(
        ~is_finite(rating), F.when(is_numeric, "not_finite").otherwise("not_a_number")
    )

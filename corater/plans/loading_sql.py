"""DuckDB reference queries for ``loading``."""

from corater.plans.common_sql import (
    HELD_OUT,
    POINTS,
    TAB_FIELDS,
    TRAINING,
    parse_decimal_sql,
    trim_sql,
)

LOAD_RATINGS = f"SELECT * FROM {TRAINING}"

VALIDATE_RATING_LINES = f"""
SELECT * FROM (
    SELECT line_no, CAST(len(fields) AS INTEGER) AS n_fields, CASE
        WHEN {trim_sql("line")} = '' THEN 'blank'
        WHEN len(fields) < 3 THEN 'too_few_fields'
        WHEN regexp_full_match(rating, '(?i)[+-]?(nan|inf|infinity)')
            OR NOT isfinite({parse_decimal_sql("rating")}) THEN 'not_finite'
        WHEN {parse_decimal_sql("rating")} IS NULL THEN 'not_a_number' END AS reason
    FROM (SELECT *, string_split(line, '|') AS fields, {trim_sql("fields[3]")} AS rating
          FROM train_lines))
WHERE reason IS NOT NULL
"""

LOAD_HELDOUT_RATINGS = f"SELECT user_id, item_id, rating FROM {HELD_OUT}"

LOAD_TIMESTAMPED_RATINGS = f"""
SELECT string_split(file_name, '/')[-1] AS file_name, user_id, item_id, rating,
       make_timestamp(ts * 1000000) AS rated_at
FROM {TAB_FIELDS} WHERE is_good
"""

LOAD_POINTS = f"""
SELECT line_no, CAST(generate_subscripts(vector, 1) AS INTEGER) AS dim, unnest(vector) AS value
FROM {POINTS}
"""

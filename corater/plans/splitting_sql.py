"""DuckDB SQL equivalents of the queries in ``splitting``."""

NUMBERED_LOG = """(
    SELECT *,
           CAST((row_number() OVER (ORDER BY line_no) - 1) * 5 // count(*) OVER () + 1 AS INTEGER)
               AS fold,
           row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_seq
    FROM rating_log)"""

MAKE_STANDARD_SPLITS = f"""
SELECT line_no, fold, if(user_seq BETWEEN 1 AND 10, 'test', 'base') AS split_a,
       if(user_seq BETWEEN 11 AND 20, 'test', 'base') AS split_b
FROM {NUMBERED_LOG}
"""

KFOLD_SPLIT = f"SELECT line_no, user_id, item_id, rating, ts, fold FROM {NUMBERED_LOG}"

HOLDOUT_SPLIT = f"""
SELECT line_no, user_id, item_id, rating, ts, user_seq, if(user_seq <= 10, 'test', 'base') AS split
FROM {NUMBERED_LOG}
"""

HOLDOUT_SPLIT_CAPPED = r"""
WITH numbered AS (
    SELECT line_no, regexp_extract(line, '[^ \t\n\v\f\r]+') AS user_token,
           row_number() OVER (PARTITION BY user_token ORDER BY line_no) AS user_seq,
           count(*) OVER () // 5 AS max_test
    FROM tab_lines)
SELECT line_no, user_token, user_seq, CASE
    WHEN user_seq <= 10 AND (
        max_test = 0 OR count(*) FILTER (user_seq <= 10) OVER (ORDER BY line_no) <= max_test)
    THEN 'test' ELSE 'base' END AS split
FROM numbered
"""


def _leading_number_sql(field_index: int) -> str:
    """Build SQL for a field's numeric prefix, exact up to 28 integer and 10 fractional digits."""
    prefix_sql = rf"regexp_extract(string_split(line, chr(9))[{field_index}], '^ *(-?[0-9]*\.?[0-9]*)', 1)"
    return f"coalesce(TRY_CAST({prefix_sql} AS DECIMAL(38, 10)), 0)"


SPLIT_RAW_RATING_FILES = rf"""
WITH numbered AS (
    SELECT line_no, line, regexp_extract(line, '[^ \t\n\v\f\r]+') AS user_token,
           (row_number() OVER (ORDER BY line_no) - 1) * 5 // count(*) OVER () AS fold,
           (row_number() OVER (PARTITION BY user_token ORDER BY line_no) - 1) // 10 AS ten
    FROM tab_lines)
SELECT trial, line_no,
       if(trial IN ((fold + 1)::VARCHAR, 'ab'[ten + 1]), 'test', 'base') AS split,
       row_number() OVER (PARTITION BY trial, split
           ORDER BY {_leading_number_sql(1)}, {_leading_number_sql(2)}, line, line_no) AS pos,
       line
FROM numbered, unnest(['1', '2', '3', '4', '5', 'a', 'b']) trials(trial)
"""

HOLDOUT_SPLIT_LATEST = """
SELECT line_no,
       row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, line_no DESC)
           AS recency,
       if(recency <= 10, 'test', 'base') AS split
FROM rating_log
"""

"""DuckDB reference queries for ``preparation``."""

from corater.plans.common_sql import VALID_LOG

CLEAN_DATASET = f"""
SELECT line_no, dense_rank() OVER (ORDER BY user_id) AS user_no,
       dense_rank() OVER (ORDER BY item_id) AS item_no, rating, ts
FROM (SELECT * FROM {VALID_LOG} WHERE rating BETWEEN 1 AND 5
      QUALIFY count(*) OVER (PARTITION BY user_id) >= 20) r
JOIN raters USING (user_id)
WHERE age IS NOT NULL AND trim(gender, ' ') <> '' AND trim(occupation, ' ') <> ''
  AND trim(zip, ' ') <> ''
"""

EXPORT_TITLED_RATINGS = rf"""
SELECT CAST(user_id AS VARCHAR) AS user_id, title, rating
FROM {VALID_LOG} r JOIN films USING (item_id) WHERE NOT regexp_matches(title, '[|\r\n]')
"""

SORT_RATINGS = """
SELECT line_no,
       row_number() OVER (ORDER BY user_id NULLS FIRST, item_id NULLS FIRST, line_no) AS pos,
       user_id, item_id
FROM rating_log
"""

FILTER_MIN_INTERACTIONS = f"""
SELECT line_no, user_id, item_id, rating, count(*) OVER (PARTITION BY user_id) AS n_ratings
FROM {VALID_LOG} QUALIFY n_ratings >= 2
"""


def _histories_sql(group_key: str, entry_key: str) -> str:
    return f"""
    SELECT {group_key}, CAST(sum(times) AS BIGINT) AS n_ratings,
           list(struct_pack({entry_key}, rating, times) ORDER BY {entry_key}, rating) AS history
    FROM (SELECT user_id, item_id, rating, count(*) AS times FROM {VALID_LOG} GROUP BY ALL)
    GROUP BY {group_key}
    """


def _history_chunks_sql(group_key: str, entry_key: str) -> str:
    return f"""
    SELECT {group_key}, chunk, count(*) OVER (PARTITION BY {group_key}) AS n_chunks,
           CAST(sum(times) AS BIGINT) AS n_ratings,
           list(struct_pack({entry_key}, rating, times) ORDER BY {entry_key}, rating) AS history
    FROM (SELECT *,
                 (row_number() OVER (PARTITION BY {group_key} ORDER BY {entry_key}, rating) - 1) // 256
                     AS chunk
          FROM (SELECT user_id, item_id, rating, count(*) AS times FROM {VALID_LOG} GROUP BY ALL))
    GROUP BY {group_key}, chunk
    """


USER_HISTORIES = _histories_sql("user_id", "item_id")
ITEM_HISTORIES = _histories_sql("item_id", "user_id")
USER_HISTORY_CHUNKS = _history_chunks_sql("user_id", "item_id")
ITEM_HISTORY_CHUNKS = _history_chunks_sql("item_id", "user_id")

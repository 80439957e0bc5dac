"""DuckDB reference queries for the exact results of ``profiling``."""

from corater.plans.common_sql import HELD_OUT, VALID_LOG, TRAINING, utc_date_sql

DATASET_SUMMARY = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(*) AS n_ratings, count(DISTINCT (user_id, item_id)) AS n_pairs,
       n_pairs / nullif(n_users * n_items, 0) AS density
FROM {VALID_LOG}
"""

INTERACTION_CAP_COST = f"""
WITH lengths AS (
    SELECT 'user' AS axis, count(*) AS n FROM {VALID_LOG} GROUP BY user_id
    UNION ALL SELECT 'item', count(*) FROM {VALID_LOG} GROUP BY item_id),
choices AS (
    SELECT axis, unnest([50, 100, 250, 500, 1000, 0]) AS cap
    FROM (VALUES ('user'), ('item')) t(axis))
SELECT axis, cap, count(*) FILTER (kept < n) AS n_capped,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS n_kept,
       CAST(coalesce(sum(kept * (kept - 1) // 2), 0) AS BIGINT) AS n_pairs
FROM (SELECT *, CASE WHEN cap > 0 AND n > cap THEN cap ELSE n END AS kept
      FROM choices LEFT JOIN lengths USING (axis))
GROUP BY axis, cap
"""

_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_item": "item_id IS NULL",
    "null_ts": "ts IS NULL",
    "unusable_rating": "NOT coalesce(isfinite(rating), false)",
    "off_scale": "isfinite(rating) AND rating NOT BETWEEN 1 AND 5",
    "unknown_user": "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM raters)",
    "unknown_item": "item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM films)",
    "repeated_pair": """line_no > (SELECT min(line_no) FROM rating_log earlier
        WHERE earlier.user_id = r.user_id AND earlier.item_id = r.item_id)""",
}

AUDIT_RATINGS = "\nUNION ALL\n".join(
    f"""SELECT '{check_name}' AS check_name, count(*) AS n_rows, min(line_no) AS first_line_no
    FROM rating_log r WHERE {failure_condition}"""
    for check_name, failure_condition in _CHECKS.items()
)

AUDIT_HELDOUT_OVERLAP = f"""
WITH training AS {TRAINING},
tested AS (
    SELECT *, user_id IN (SELECT user_id FROM training) AS has_user,
           item_id IN (SELECT item_id FROM training) AS has_item, CASE
        WHEN EXISTS (FROM training t WHERE t.user_id = h.user_id AND t.item_id = h.item_id)
            THEN 'leaked'
        END AS leak
    FROM {HELD_OUT} h),
classified AS (
    SELECT *, coalesce(leak, CASE WHEN has_user AND has_item THEN 'warm'
        WHEN has_item THEN 'new_user' WHEN has_user THEN 'new_item' ELSE 'new_both' END) AS category
    FROM tested)
SELECT category, count(line_no) AS n_ratings,
       count(DISTINCT (user_id, item_id)) FILTER (line_no IS NOT NULL) AS n_pairs,
       count(DISTINCT user_id) AS n_users
FROM (SELECT unnest(['leaked', 'warm', 'new_user', 'new_item', 'new_both']) AS category) c
LEFT JOIN classified USING (category)
GROUP BY category
"""

# Exact values of the counts that approx_dataset_summary estimates.
EXACT_COUNTS_BY_MONTH = f"""
SELECT coalesce(period, 'all'), count(*), count(DISTINCT user_id), count(DISTINCT item_id),
       count(DISTINCT (user_id, item_id))
FROM (SELECT *, CASE WHEN ts BETWEEN 0 AND 9999999999 THEN strftime({utc_date_sql("ts")}, '%Y-%m')
                     ELSE 'unknown' END AS period FROM {VALID_LOG})
GROUP BY ROLLUP (period)
"""

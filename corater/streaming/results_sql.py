"""DuckDB reference queries that compute the streaming jobs' final tables from the full feed."""

from corater.plans.common_sql import (
    COSINE,
    VALID_EVENTS,
    LOG_AND_EVENTS,
    LOG_ITEM_NEIGHBORS,
    LOG_ITEM_SCORES,
    pair_sums_sql,
    scores,
    top_items_sql,
    exclude_seen_sql,
    utc_date_sql,
)

STREAM_DEDUPLICATE_FEED = (
    f"SELECT event_id, user_id, item_id, rating, ts FROM {VALID_EVENTS}"
)

STREAM_POPULAR_ITEMS = f"""
SELECT rated_on, CAST(row_number() OVER (
           PARTITION BY rated_on ORDER BY n_users DESC, item_id) AS INTEGER) AS rank,
       item_id, n_users, n_ratings, mean_rating
FROM (SELECT {utc_date_sql("ts")} AS rated_on, item_id, count(DISTINCT user_id) AS n_users,
             count(*) AS n_ratings, avg(rating) AS mean_rating
      FROM {VALID_EVENTS} WHERE ts BETWEEN 0 AND 9999999999 GROUP BY 1, 2)
QUALIFY rank <= 10
"""

STREAM_ITEM_SIMILARITY = f"""
SELECT id_a AS item_a, id_b AS item_b, {COSINE} AS similarity, co_count
FROM {pair_sums_sql(VALID_EVENTS, "item")} WHERE id_a < id_b
"""

_LIVE_SCORES = scores(LOG_AND_EVENTS, LOG_ITEM_NEIGHBORS, "item")

STREAM_RECOMMENDATIONS = f"""
SELECT * FROM {top_items_sql(exclude_seen_sql(_LIVE_SCORES, LOG_AND_EVENTS), 10)} t
SEMI JOIN {VALID_EVENTS} e USING (user_id)
"""

STREAM_PREDICTION_ERROR = f"""
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS received_on, count(*) AS n_events,
       count(score) AS n_matched, avg(abs(score - rating)) AS mae
FROM {VALID_EVENTS} e LEFT JOIN {LOG_ITEM_SCORES} s USING (user_id, item_id)
GROUP BY 1
"""

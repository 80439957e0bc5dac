"""DuckDB SQL equivalents of the queries in ``recommending``."""

from corater.plans.common_sql import (
    VALID_EVENTS,
    FILM_GENRES,
    VALID_LOG,
    LOG_ITEM_NEIGHBORS,
    LOG_ITEM_SCORES,
    LOG_TOP_TEN,
    LOG_USER_SCORES,
    PEARSON,
    TRAINING,
    TRAINING_ITEM_BASED,
    TRAINING_USER_BASED,
    TRAINING_USER_NEIGHBORS,
    neighbors,
    round_half_up_sql,
    scores,
    top_items_sql,
    exclude_seen_sql,
)

ITEM_BASED_RECOMMEND = f"SELECT * FROM {TRAINING_ITEM_BASED}"

USER_BASED_RECOMMEND = f"SELECT * FROM {TRAINING_USER_BASED}"

EXPORT_RECOMMENDATION_LISTS = rf"""
SELECT user_id, CAST(count(*) AS INTEGER) AS n_items, string_agg(
    CASE WHEN item_id = '' OR regexp_matches(item_id, '[,"\r\n]')
         THEN '"' || replace(item_id, '"', '""') || '"' ELSE item_id END,
    ',' ORDER BY rank) AS item_list
FROM {TRAINING_USER_BASED} GROUP BY user_id
"""

NEIGHBOR_MEAN_RANKING = f"""
SELECT id AS user_id, CAST(row_number() OVER (
           PARTITION BY id ORDER BY mean_rating DESC, neighbor_id DESC) AS INTEGER) AS rank,
       neighbor_id, mean_rating
FROM {TRAINING_USER_NEIGHBORS} n
JOIN (SELECT user_id AS neighbor_id,
             floor(sum(rating) * 1e6 / count(*) + 0.5e0) / 1e6 AS mean_rating
      FROM {TRAINING} GROUP BY user_id) m USING (neighbor_id)
"""

ITEM_BASED_SCORES = f"SELECT * FROM {LOG_ITEM_SCORES}"

USER_BASED_SCORES = f"SELECT * FROM {LOG_USER_SCORES}"

_ALL_USER_NEIGHBORS = neighbors(VALID_LOG, "user", min_support=1)

TOP_N_LISTS = f"""
SELECT user_id, list(item_id ORDER BY rank) AS items
FROM {top_items_sql(scores(VALID_LOG, _ALL_USER_NEIGHBORS, "user"), 100)} GROUP BY user_id
"""

ITEM_BASED_RECOMMEND_UNSEEN = f"SELECT * FROM {LOG_TOP_TEN}"

USER_BASED_RECOMMEND_UNSEEN = (
    f"SELECT * FROM {top_items_sql(exclude_seen_sql(LOG_USER_SCORES, VALID_LOG), 10)}"
)


def _pearson_recommendations_sql(axis: str) -> str:
    scores_sql = scores(VALID_LOG, neighbors(VALID_LOG, axis, measure=PEARSON), axis)
    return f"SELECT * FROM {top_items_sql(exclude_seen_sql(scores_sql, VALID_LOG), 10)}"


ITEM_BASED_RECOMMEND_PEARSON = _pearson_recommendations_sql("item")

USER_BASED_RECOMMEND_PEARSON = _pearson_recommendations_sql("user")

_NEW_USERS_EVENTS = (
    f"(SELECT * FROM {VALID_EVENTS} e ANTI JOIN {VALID_LOG} r USING (user_id))"
)
_NEW_USERS_SCORES = scores(_NEW_USERS_EVENTS, LOG_ITEM_NEIGHBORS, "item")

RECOMMEND_FOR_NEW_USERS = f"""
SELECT * FROM {top_items_sql(exclude_seen_sql(_NEW_USERS_SCORES, _NEW_USERS_EVENTS), 10)}
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH sources AS (
    SELECT user_id, neighbor_id AS item_id, id AS source_id,
           {round_half_up_sql("similarity * sum(rating)", 10)} AS contribution
    FROM {VALID_LOG} r JOIN {LOG_ITEM_NEIGHBORS} n ON r.item_id = n.id
    GROUP BY user_id, neighbor_id, id, similarity)
SELECT user_id, rank, item_id, score, count(*) OVER (PARTITION BY user_id, item_id) AS n_sources,
       source_id, contribution
FROM {LOG_TOP_TEN} t JOIN sources USING (user_id, item_id)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY contribution DESC, source_id) = 1
"""

RECOMMEND_WITH_FALLBACK = f"""
WITH personal AS MATERIALIZED {LOG_TOP_TEN},
chart AS (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM {VALID_LOG} GROUP BY item_id),
offers AS (
    SELECT user_id, item_id, score, 'personal' AS source, rank AS place FROM personal
    UNION ALL
    SELECT user_id, item_id, NULL, 'popular', -n_raters FROM (SELECT * FROM raters, chart) o
    ANTI JOIN personal USING (user_id, item_id) ANTI JOIN {VALID_LOG} r USING (user_id, item_id))
SELECT user_id, CAST(row_number() OVER (
           PARTITION BY user_id ORDER BY source, place, item_id) AS INTEGER) AS rank,
       item_id, score, source
FROM offers SEMI JOIN raters USING (user_id) QUALIFY rank <= 10
"""

RECOMMEND_BY_GENRE = f"""
SELECT user_id, genre, CAST(row_number() OVER (
           PARTITION BY user_id, genre ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank,
       item_id, score
FROM {exclude_seen_sql(LOG_ITEM_SCORES, VALID_LOG)} s JOIN {FILM_GENRES} g USING (item_id) QUALIFY rank <= 3
"""

ITEM_AUDIENCES = f"""
SELECT item_id, CAST(row_number() OVER (
           PARTITION BY item_id ORDER BY score DESC, user_id DESC) AS INTEGER) AS rank,
       user_id, score
FROM {exclude_seen_sql(LOG_ITEM_SCORES, VALID_LOG)} QUALIFY rank <= 100
"""

_PURCHASES = """(
    SELECT o_custkey AS user_id, l_partkey AS item_id, max(ceil(l_quantity / 10)) AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity) GROUP BY 1, 2)"""

RECOMMEND_PARTS_TO_CUSTOMERS = f"""
SELECT * FROM {top_items_sql(scores(_PURCHASES, neighbors(_PURCHASES, "item"), "item"), 10)}
"""

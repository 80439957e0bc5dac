"""DuckDB reference queries for ``maintenance``, each using a full recomputation."""

from corater.plans.common_sql import (
    COSINE,
    VALID_EVENTS,
    VALID_LOG,
    LOG_AND_EVENTS,
    LOG_ITEM_NEIGHBORS,
    neighbors,
    pair_sums_sql,
)

UPDATE_ITEM_SIMILARITY = f"""
SELECT id_a AS item_a, id_b AS item_b, coalesce(earlier, 0) AS old_co_count, co_count,
       {COSINE} AS similarity
FROM {pair_sums_sql(LOG_AND_EVENTS, "item")} rebuilt
LEFT JOIN (SELECT id_a, id_b, co_count AS earlier FROM {pair_sums_sql(VALID_LOG, "item")}) logged
    USING (id_a, id_b)
WHERE id_a < id_b AND co_count > old_co_count
"""

REFRESH_ITEM_NEIGHBORS = f"""
WITH old_lists AS (SELECT id, neighbor_id, similarity AS old_similarity FROM {LOG_ITEM_NEIGHBORS}),
new_lists AS (
    SELECT id, neighbor_id, similarity AS new_similarity FROM {neighbors(LOG_AND_EVENTS, "item")})
SELECT id AS item_id, neighbor_id, CASE WHEN old_similarity IS NULL THEN 'insert'
           WHEN new_similarity IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_similarity, new_similarity
FROM old_lists FULL JOIN new_lists USING (id, neighbor_id)
WHERE old_similarity IS DISTINCT FROM new_similarity
"""

UPSERT_CURRENT_RATINGS = f"""
SELECT user_id, item_id, rating, ts, source
FROM (SELECT user_id, item_id, rating, ts, 'log' AS source, line_no AS number FROM {VALID_LOG}
      UNION ALL SELECT user_id, item_id, rating, ts, 'feed', event_id FROM {VALID_EVENTS})
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, source, number DESC) = 1
"""

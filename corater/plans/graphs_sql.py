"""DuckDB reference queries for ``graphs``."""

from corater.plans.common_sql import (
    COSINE,
    VALID_LOG,
    LOG_ITEM_NEIGHBORS,
    pair_sums_sql,
    round_half_up_sql,
)

DENSE_CORE_FILTER = f"""
WITH RECURSIVE pruned(user_id, item_id, is_settled) AS (
    SELECT DISTINCT user_id, item_id, false FROM {VALID_LOG}
    UNION ALL
    SELECT user_id, item_id, bool_and(stays) OVER () FROM (
        SELECT user_id, item_id, count(*) OVER (PARTITION BY user_id) >= 20
               AND count(*) OVER (PARTITION BY item_id) >= 5 AS stays
        FROM pruned WHERE NOT is_settled)
    QUALIFY stays)
SELECT line_no, user_id, item_id, rating
FROM {VALID_LOG} r JOIN pruned USING (user_id, item_id) WHERE is_settled
"""

ITEM_NEIGHBOR_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT id_a, id_b FROM {pair_sums_sql(VALID_LOG, "item")}
    WHERE n_common >= 10 AND {round_half_up_sql(COSINE)} >= 0.98e0),
reached(item_id, other_id) AS (
    SELECT item_id, item_id FROM {VALID_LOG}
    UNION SELECT id_b, other_id FROM reached JOIN links ON id_a = item_id)
SELECT item_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY item_id
"""

_WALK_STEPS = ",".join(
    f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT id, coalesce(received, 0) + (0.15 + 0.85 * (
                   SELECT coalesce(sum(weight), 0) FROM step_{step} ANTI JOIN links USING (id)))
               / count(*) OVER () AS weight
        FROM step_{step} LEFT JOIN (
            SELECT neighbor_id AS id, 0.85 * sum(weight * share) AS received
            FROM step_{step} JOIN links USING (id) GROUP BY 1) flows USING (id))"""
    for step in range(20)
)

ITEM_WALK_RANK = f"""
WITH links AS MATERIALIZED (
    SELECT id, neighbor_id, similarity / sum(similarity) OVER (PARTITION BY id) AS share
    FROM {LOG_ITEM_NEIGHBORS} WHERE similarity > 0),
step_0 AS MATERIALIZED (
    SELECT item_id AS id, 1 / count(*) OVER () AS weight FROM {VALID_LOG} GROUP BY item_id),
{_WALK_STEPS}
SELECT id AS item_id, weight FROM step_20
"""

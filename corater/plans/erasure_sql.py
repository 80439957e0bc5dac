"""DuckDB reference query for ``erasure``, using a full recomputation."""

from corater.plans.common_sql import COSINE, VALID_LOG, pair_sums_sql

_REMAINING = f"""(
    SELECT * FROM {VALID_LOG} l
    SEMI JOIN (SELECT * FROM raters WHERE age IS NULL OR age >= 18) r USING (user_id))"""

ERASE_USERS = f"""
SELECT id_a AS item_a, id_b AS item_b, old_co_count, coalesce(remaining, 0) AS co_count, similarity
FROM (SELECT id_a, id_b, co_count AS old_co_count FROM {pair_sums_sql(VALID_LOG, "item")}) logged
LEFT JOIN (
    SELECT id_a, id_b, co_count AS remaining, {COSINE} AS similarity
    FROM {pair_sums_sql(_REMAINING, "item")}) rebuilt USING (id_a, id_b)
WHERE id_a < id_b AND co_count < old_co_count
"""

"""DuckDB reference queries for the exact results of ``learning``."""

from corater.plans.common_sql import VALID_LOG


def _update_biases_sql(axis: str, other_axis: str, other_biases_cte: str) -> str:
    return f"""MATERIALIZED (
        SELECT {axis}_id, count(*) AS n_ratings,
               sum(rating - global_mean - bias) / (count(*) + 10) AS bias
        FROM ratings JOIN {other_biases_cte} USING ({other_axis}_id) GROUP BY {axis}_id)"""


_SWEEPS = ",".join(
    f"""
    items_{iteration} AS {_update_biases_sql("item", "user", f"users_{iteration - 1}")},
    users_{iteration} AS {_update_biases_sql("user", "item", f"items_{iteration}")}"""
    for iteration in range(1, 11)
)

RATING_BIASES = f"""
WITH ratings AS MATERIALIZED (SELECT *, avg(rating) OVER () AS global_mean FROM {VALID_LOG}),
users_0 AS (SELECT DISTINCT user_id, 0e0 AS bias FROM ratings),
{_SWEEPS}
SELECT axis, entity_id, n_ratings, round(bias, 6) AS bias,
       (SELECT avg(rating) FROM ratings) AS global_mean
FROM (SELECT 'user' AS axis, user_id AS entity_id, n_ratings, bias FROM users_10
      UNION ALL SELECT 'item', * FROM items_10)
"""

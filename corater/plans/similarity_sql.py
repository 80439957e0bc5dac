"""DuckDB SQL equivalents of the queries in ``similarity``."""

from corater.plans.common_sql import (
    COSINE,
    VALID_LOG,
    PEARSON,
    TRAINING,
    TRAINING_USER_NEIGHBORS,
    neighbors,
    pair_sums_sql,
    round_half_up_sql,
    sample_ratings_sql,
)

ITEM_SIMILARITY = f"""
SELECT id_a AS item_a, id_b AS item_b, {COSINE} AS similarity, co_count
FROM {pair_sums_sql(TRAINING, "item")} WHERE id_a < id_b
"""

USER_SIMILARITY = f"""
SELECT id_a AS user_a, id_b AS user_b, {COSINE} AS similarity, co_count
FROM {pair_sums_sql(TRAINING, "user")}
"""

ITEM_SIMILARITY_PEARSON = f"""
SELECT id_a AS item_a, id_b AS item_b, {round_half_up_sql(PEARSON)} AS similarity, co_count
FROM {pair_sums_sql(VALID_LOG, "item")} WHERE id_a < id_b
"""

USER_SIMILARITY_PEARSON = f"""
SELECT id_a AS user_a, id_b AS user_b, {round_half_up_sql(PEARSON)} AS similarity, co_count
FROM {pair_sums_sql(VALID_LOG, "user")} WHERE id_a < id_b
"""

ITEM_PAIR_STATISTICS = f"""
SELECT id_a AS item_a, id_b AS item_b, co_count, sum_x, sum_y, sum_xx, sum_yy, sum_xy
FROM {pair_sums_sql(VALID_LOG, "item")} WHERE id_a < id_b
"""

ITEM_NEIGHBORS = f"""
SELECT id AS item_id, rank, neighbor_id, similarity, co_count
FROM {neighbors(sample_ratings_sql(TRAINING, "user_id"), "item", min_support=1)}
"""

USER_NEIGHBORS = f"""
SELECT id AS user_id, rank, neighbor_id, similarity, co_count FROM {TRAINING_USER_NEIGHBORS}
"""

SIMILAR_FILMS = f"""
SELECT id_a AS item_id, CAST(row_number() OVER (
           PARTITION BY id_a ORDER BY similarity DESC, id_b) AS INTEGER) AS rank,
       id_b AS neighbor_id, a.title, b.title AS neighbor_title, similarity, n_common AS n_raters
FROM (SELECT *, {round_half_up_sql(COSINE)} AS similarity FROM {pair_sums_sql(VALID_LOG, "item")}) p
JOIN films a ON a.item_id = id_a JOIN films b ON b.item_id = id_b
WHERE n_common >= 5 QUALIFY rank <= 10
"""

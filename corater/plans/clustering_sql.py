"""Reference DuckDB SQL for the feature vectors that ``user_taste_segments`` clusters."""

from corater.plans.common_sql import FILM_GENRES, VALID_LOG

TASTE_PROFILES = f"""
SELECT user_id, n_ratings, list(coalesce(genre_mean - user_mean, 0) ORDER BY genre)
FROM (SELECT * FROM genres, (
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean FROM {VALID_LOG} GROUP BY 1) u) grid
LEFT JOIN (SELECT user_id, genre, avg(rating) AS genre_mean
           FROM {VALID_LOG} r JOIN {FILM_GENRES} g USING (item_id) GROUP BY 1, 2) m USING (user_id, genre)
GROUP BY 1, 2 ORDER BY 1
"""

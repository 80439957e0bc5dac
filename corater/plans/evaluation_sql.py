"""DuckDB reference queries for ``evaluation``."""

from corater.plans.common_sql import (
    COSINE,
    ERROR_METRICS,
    VALID_EVENTS,
    HELD_OUT,
    VALID_LOG,
    LOG_ITEM_SCORES,
    LOG_TOP_TEN,
    TRAINING_ITEM_BASED,
    TRAINING_USER_BASED,
    IS_VALID_RATING,
    error_metrics_sql,
    neighbors,
    round_half_up_sql,
    sampled_item_recommendations_sql,
    scores,
    utc_date_sql,
)
from corater.plans.splitting_sql import NUMBERED_LOG

TRAIN_AND_EVALUATE = f"SELECT * FROM {error_metrics_sql(HELD_OUT, TRAINING_ITEM_BASED)}"

EVALUATE_USER_BASED = (
    f"SELECT * FROM {error_metrics_sql(HELD_OUT, TRAINING_USER_BASED)}"
)

HELDOUT_PREDICTIONS = f"""
SELECT line_no, user_id, item_id, rating, rank, score
FROM {HELD_OUT} h JOIN {TRAINING_ITEM_BASED} r USING (user_id, item_id)
"""


def _evaluate_split_sql(test_condition: str) -> str:
    test_sql = (
        f"(SELECT * FROM {NUMBERED_LOG} WHERE {IS_VALID_RATING} AND {test_condition})"
    )
    train_sql = f"(SELECT * FROM {NUMBERED_LOG} WHERE {IS_VALID_RATING} AND NOT ({test_condition}))"
    return error_metrics_sql(test_sql, sampled_item_recommendations_sql(train_sql))


_FOLD_ERRORS = " UNION ALL ".join(
    f"SELECT {fold} AS fold, * FROM {_evaluate_split_sql(f'fold = {fold}')}"
    for fold in range(1, 6)
)

CROSS_VALIDATE = f"SELECT *, avg(mae) OVER () AS mean_mae FROM ({_FOLD_ERRORS})"

HOLDOUT_EVALUATE = f"""
SELECT 'a' AS holdout, * FROM {_evaluate_split_sql("user_seq BETWEEN 1 AND 10")}
UNION ALL SELECT 'b', * FROM {_evaluate_split_sql("user_seq BETWEEN 11 AND 20")}
"""

TUNE_NEIGHBORHOOD = "\nUNION ALL\n".join(
    f"""SELECT {k} AS k, {min_support} AS min_support, *
    FROM {error_metrics_sql(VALID_EVENTS, scores(VALID_LOG, neighbors(VALID_LOG, "item", min_support, k), "item"))}"""
    for k in (10, 50, 100)
    for min_support in (1, 2, 5)
)

EVENTS_WITH_PREDICTORS = f"""(
    SELECT e.*, score AS item_based, user_mean, item_mean,
           (SELECT avg(rating) FROM {VALID_LOG}) AS global_mean
    FROM {VALID_EVENTS} e JOIN {LOG_ITEM_SCORES} s USING (user_id, item_id)
    JOIN (SELECT user_id, avg(rating) AS user_mean FROM {VALID_LOG} GROUP BY 1) u USING (user_id)
    JOIN (SELECT item_id, avg(rating) AS item_mean FROM {VALID_LOG} GROUP BY 1) i USING (item_id))"""

COMPARE_WITH_BASELINES = f"WITH judged AS MATERIALIZED {EVENTS_WITH_PREDICTORS}" + "UNION ALL".join(
    f"""
    SELECT '{predictor}' AS predictor, avg(abs({predictor} - rating)) AS mae,
           sqrt(avg(({predictor} - rating) ^ 2)) AS rmse, count(*) AS n_matched
    FROM judged
    """ for predictor in ("item_based", "global_mean", "user_mean", "item_mean")
)

ERROR_BY_DEMOGRAPHICS = f"""
WITH profiles AS (
    SELECT user_id, listed.occupation,
           CASE WHEN regexp_full_match(gender, ' *[FMXfmx] *')
                THEN upper(trim(gender)) END AS gender
    FROM raters LEFT JOIN occupations listed ON listed.occupation = translate(
        trim(raters.occupation, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
SELECT coalesce(gender, 'unknown') AS gender, coalesce(occupation, 'unknown') AS occupation,
       count(DISTINCT user_id) AS n_users, count(*) AS n_test, count(score) AS n_matched,
       avg(abs(score - rating)) AS mae
FROM {VALID_EVENTS} e LEFT JOIN {LOG_ITEM_SCORES} s USING (user_id, item_id)
LEFT JOIN profiles USING (user_id)
GROUP BY 1, 2
"""

RANKING_QUALITY = f"""
SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits, n_hits / n_relevant AS recall,
       coalesce(sum(1 / log2(rank + 1)), 0)
           / list_sum([1 / log2(place + 2) FOR place IN range(least(10, count(*)))]) AS ndcg
FROM (SELECT user_id, item_id FROM {VALID_EVENTS} WHERE rating >= 4
      EXCEPT SELECT user_id, item_id FROM {VALID_LOG}) relevant
LEFT JOIN {LOG_TOP_TEN} t USING (user_id, item_id)
GROUP BY user_id
"""

RECOMMENDATION_COVERAGE = f"""
SELECT CAST(coalesce(2 ^ floor(log2(n_raters)), 0) AS BIGINT) AS band, count(*) AS n_films,
       count(slots) AS n_recommended, CAST(coalesce(sum(slots), 0) AS BIGINT) AS n_slots
FROM films
LEFT JOIN (SELECT item_id, count(DISTINCT user_id) AS n_raters FROM {VALID_LOG} GROUP BY 1) r
    USING (item_id)
LEFT JOIN (SELECT item_id, count(*) AS slots FROM {LOG_TOP_TEN} GROUP BY 1) t USING (item_id)
GROUP BY 1
"""

MONTHLY_BACKTEST = f"""
WITH dated AS (
    SELECT *, CAST(date_trunc('month', {utc_date_sql("ts")}) AS DATE) AS month_start
    FROM {VALID_LOG} WHERE ts BETWEEN 0 AND 9999999999),
past AS MATERIALIZED (
    SELECT months.month_start, user_id, item_id, rating
    FROM (SELECT DISTINCT month_start FROM dated) months
    JOIN dated ON dated.month_start < months.month_start),
sums AS (
    SELECT month_start, a.item_id, b.item_id AS neighbor_id, sum(a.rating * b.rating) AS sum_xy,
           sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy
    FROM past a JOIN past b USING (month_start, user_id) WHERE a.item_id <> b.item_id
    GROUP BY 1, 2, 3 HAVING count(*) >= 2),
lists AS (
    SELECT *, round(1e9 * {round_half_up_sql(COSINE)}) AS weight FROM sums
    QUALIFY row_number() OVER (
        PARTITION BY month_start, item_id ORDER BY weight DESC, neighbor_id) <= 50),
scored AS (
    SELECT month_start, user_id, neighbor_id AS item_id,
           floor(sum(weight * rating) * 1e6 / sum(abs(weight)) + 0.5e0) / 1e6 AS score
    FROM past JOIN lists USING (month_start, item_id)
    GROUP BY 1, 2, 3 HAVING sum(abs(weight)) > 0)
SELECT month_start, coalesce(n_train, 0) AS n_train, n_test, n_matched, mae
FROM (SELECT month_start, {ERROR_METRICS}
      FROM dated LEFT JOIN scored USING (month_start, user_id, item_id) GROUP BY 1) tested
LEFT JOIN (SELECT month_start, count(*) AS n_train FROM past GROUP BY 1) sizes USING (month_start)
"""

"""DuckDB subqueries shared by the other ``*_sql`` modules.

They implement the definitions directly on individual ratings, without the optimisations used by
the Spark operators. This makes them slow, but an independent reference for the tests.
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV_FIELD = r'"(?:[^"]|"")*"|[^"|][^|]*|'

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"
VALID_LOG = f"(SELECT * FROM rating_log WHERE {IS_VALID_RATING})"
VALID_EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
LOG_AND_EVENTS = f"""(
    SELECT user_id, item_id, rating FROM {VALID_LOG}
    UNION ALL SELECT user_id, item_id, rating FROM {VALID_EVENTS})"""


def trim_sql(text: str) -> str:
    """Return SQL that strips leading and trailing spaces, tabs and carriage returns."""
    return f"trim({text}, ' ' || chr(9) || chr(13))"


def parse_decimal_sql(text: str) -> str:
    """Return SQL that parses a plain decimal string as a double, or yields null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') THEN TRY_CAST({text} AS DOUBLE) END"


def utc_date_sql(epoch_seconds: str) -> str:
    """Return SQL that converts a non-negative Unix timestamp to a UTC date."""
    return f"(DATE '1970-01-01' + CAST({epoch_seconds} // 86400 AS INTEGER))"


def _unquote_sql(field: str) -> str:
    return f"""CASE WHEN starts_with({field}, '"') THEN replace({field}[2:-2], '""', '"')
        ELSE {field} END"""


def _parse_integer_sql(text: str, max_digits: int) -> str:
    return f"""CASE WHEN regexp_full_match({trim_sql(text)}, '[0-9]{{1,{max_digits}}}')
        THEN TRY_CAST({trim_sql(text)} AS BIGINT) END"""


TRAINING = f"""(
    SELECT * FROM (
        SELECT f[1] AS user_id, f[2] AS item_id, {parse_decimal_sql(trim_sql("f[3]"))} AS rating
        FROM (SELECT string_split(line, '|') AS f FROM train_lines))
    WHERE isfinite(rating))"""

HELD_OUT = rf"""(
    SELECT * FROM (
        SELECT line_no, {_unquote_sql("f.u")} AS user_id, {_unquote_sql("f.i")} AS item_id,
               {parse_decimal_sql(trim_sql(_unquote_sql("f.r")))} AS rating
        FROM (
            SELECT line_no, regexp_extract(
                regexp_replace(line, '\r$', ''),
                '^({_CSV_FIELD})\|({_CSV_FIELD})\|({_CSV_FIELD})(?:\|(?:{_CSV_FIELD}))*$',
                ['u', 'i', 'r']) AS f
            FROM test_lines))
    WHERE isfinite(rating))"""

TAB_FIELDS = f"""(
    SELECT *, coalesce({IS_VALID_RATING} AND ts IS NOT NULL, false) AS is_good FROM (
        SELECT file_name, {_parse_integer_sql("f[1]", 18)} AS user_id, {_parse_integer_sql("f[2]", 18)} AS item_id,
               {parse_decimal_sql(trim_sql("f[3]"))} AS rating, {_parse_integer_sql("f[4]", 10)} AS ts
        FROM (SELECT file_name, string_split(line, chr(9)) AS f FROM tab_lines)))"""

POINTS = f"""(
    SELECT * FROM (
        SELECT line_no, [{parse_decimal_sql("v")} FOR v IN string_split(line, ' ') IF v <> ''] AS vector
        FROM point_lines)
    WHERE len(vector) = 8 AND len([v FOR v IN vector IF isfinite(v)]) = 8)"""

FILM_GENRES = """(
    SELECT item_id, genre
    FROM films JOIN genres ON flag_no >= 0 AND genre_flags[flag_no + 1] = 1)"""

COSINE = "CASE WHEN sum_xx * sum_yy > 0 THEN sum_xy / sqrt(sum_xx * sum_yy) ELSE 0 END"
PEARSON = """CASE WHEN both_vary THEN (co_count * sum_xy - sum_x * sum_y)
    / sqrt((co_count * sum_xx - sum_x * sum_x) * (co_count * sum_yy - sum_y * sum_y)) ELSE 0 END"""

ERROR_METRICS = (
    "avg(abs(score - rating)) AS mae, count(score) AS n_matched, count(*) AS n_test"
)


def round_half_up_sql(value: str, decimals: int = 9) -> str:
    """Return SQL that rounds ``value`` half up to ``decimals`` places."""
    return f"floor(({value}) * 1e{decimals} + 0.5e0) / 1e{decimals}"


def pair_sums_sql(ratings: str, axis: str) -> str:
    """Return SQL that aggregates the co-ratings of each ordered pair ``id_a``, ``id_b``."""
    join_key = "user_id" if axis == "item" else "item_id"
    return f"""(
        WITH paired AS MATERIALIZED (SELECT * FROM {ratings})
        SELECT a.{axis}_id AS id_a, b.{axis}_id AS id_b, count(*) AS co_count,
               sum(a.rating) AS sum_x, sum(b.rating) AS sum_y,
               sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy,
               sum(a.rating * b.rating) AS sum_xy, count(DISTINCT a.{join_key}) AS n_common,
               min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating) AS both_vary
        FROM paired a JOIN paired b ON a.{join_key} = b.{join_key} AND a.{axis}_id <> b.{axis}_id
        GROUP BY 1, 2)"""


def sample_ratings_sql(ratings: str, group_key: str) -> str:
    """Return SQL that keeps the 500 ratings with the smallest sampling hash per ``group_key``."""
    return f"""(
        SELECT user_id, item_id, rating FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rating) AS n
            FROM {ratings})
        QUALIFY row_number() OVER (
            PARTITION BY {group_key} ORDER BY md5(concat_ws('|', 42, user_id, item_id, n))) <= 500)"""


def neighbors(
    ratings: str, axis: str, min_support: int = 2, k: int = 50, measure: str = COSINE
) -> str:
    """Return SQL for each ``id``'s nearest neighbours; ``weight`` is the similarity times 1e9."""
    return f"""(
        SELECT *, round(similarity * 1e9) AS weight, CAST(row_number() OVER (
                   PARTITION BY id ORDER BY similarity DESC, neighbor_id) AS INTEGER) AS rank
        FROM (SELECT id_a AS id, id_b AS neighbor_id, {round_half_up_sql(measure)} AS similarity, co_count
              FROM {pair_sums_sql(ratings, axis)} WHERE co_count >= {min_support})
        QUALIFY rank <= {k})"""


def scores(ratings: str, neighbor_lists: str, axis: str) -> str:
    """Return SQL for the weighted mean ``score`` of each user-item pair the neighbour lists cover.

    Rounding uses integer arithmetic, which is exact for ratings with up to four decimal places.
    """
    id_columns, join_condition = {
        "item": ("r.user_id, n.neighbor_id AS item_id", "r.item_id = n.id"),
        "user": ("n.id AS user_id, r.item_id", "r.user_id = n.neighbor_id"),
    }[axis]
    return f"""(
        SELECT user_id, item_id, (top // bottom - if(top % bottom < 0, 1, 0)) / 1e6 AS score
        FROM (
            SELECT {id_columns}, 2 * sum(abs(weight)::BIGINT) AS bottom,
                   200 * sum(weight::BIGINT * (rating * 1e4)::BIGINT) + bottom // 2 AS top
            FROM {ratings} r JOIN {neighbor_lists} n ON {join_condition}
            GROUP BY 1, 2 HAVING bottom > 0))"""


def exclude_seen_sql(predictions: str, ratings: str) -> str:
    """Return SQL that drops predictions for items the user has already rated."""
    return f"(SELECT * FROM {predictions} s ANTI JOIN {ratings} r USING (user_id, item_id))"


def top_items_sql(predictions: str, n: int) -> str:
    """Return SQL for each user's top ``n`` items by score."""
    return f"""(
        SELECT user_id, CAST(row_number() OVER (
                   PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank,
               item_id, score
        FROM {predictions} QUALIFY rank <= {n})"""


def error_metrics_sql(test_ratings: str, predictions: str) -> str:
    """Return SQL for a single row of ``ERROR_METRICS`` over the test ratings."""
    return f"(SELECT {ERROR_METRICS} FROM {test_ratings} t LEFT JOIN {predictions} s USING (user_id, item_id))"


def sampled_item_recommendations_sql(ratings: str) -> str:
    """Return SQL for classic item-based recommendations from ratings sampled per user."""
    sampled = sample_ratings_sql(ratings, "user_id")
    return top_items_sql(
        scores(sampled, neighbors(sampled, "item", min_support=1), "item"), 500
    )


TRAINING_USER_NEIGHBORS = neighbors(
    sample_ratings_sql(TRAINING, "item_id"), "user", min_support=1
)
TRAINING_ITEM_BASED = sampled_item_recommendations_sql(TRAINING)
TRAINING_USER_BASED = top_items_sql(
    scores(TRAINING, TRAINING_USER_NEIGHBORS, "user"), 100
)

LOG_ITEM_NEIGHBORS = neighbors(VALID_LOG, "item")
LOG_ITEM_SCORES = scores(VALID_LOG, LOG_ITEM_NEIGHBORS, "item")
LOG_USER_SCORES = scores(VALID_LOG, neighbors(VALID_LOG, "user"), "user")
LOG_TOP_TEN = top_items_sql(exclude_seen_sql(LOG_ITEM_SCORES, VALID_LOG), 10)

"""Compare reports with pure-Python reference implementations.

The dataset is full of ties, duplicates and boundary values. Each function in EXPECTATIONS computes
the expected rows of the report with the same name.
"""

import datetime
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from statistics import fmean

import pytest

from corater import cli
from corater.operators.matrix import Axis, count_by_rating_value
from corater.operators.sampling import cap_rating_counts
from corater.sources.dataset import Dataset
from corater.workspace import pin
from tests import by_hand, odd_tables
from tests.by_hand import (
    select_top_n,
    compute_error_metrics,
    group_by_key,
    is_valid_rating,
    build_neighbor_lists,
    compute_pair_sums,
    scores,
)
from tests.support import assert_same_rows, collect_rows, run_queries_concurrently

TABLES = odd_tables.build()
LOG_ROWS = sorted(TABLES["rating_log"])
VALID_LOG_ROWS = [row for row in LOG_ROWS if is_valid_rating(*row[1:4])]
RATINGS = [row[1:4] for row in VALID_LOG_ROWS]
EVENTS = [row[1:4] for row in set(TABLES["rating_feed"]) if is_valid_rating(*row[1:4])]
FILMS_BY_ID = {row[0]: row for row in TABLES["films"]}
RATERS_BY_ID = {row[0]: row for row in TABLES["raters"]}
BY_USER = group_by_key(RATINGS, lambda row: row[0])
BY_ITEM = group_by_key(RATINGS, lambda row: row[1])


@cache
def log_scores():
    return scores(RATINGS, build_neighbor_lists(compute_pair_sums(RATINGS)))


def compute_unrated_scores():
    return by_hand.exclude_rated(log_scores(), RATINGS)


def get_item_raters(item):
    return {row[0] for row in BY_ITEM.get(item, [])}


def compute_holdout_errors(test_line_nos):
    splits = [
        [row[1:4] for row in VALID_LOG_ROWS if (row[0] in test_line_nos) == is_test]
        for is_test in (False, True)
    ]
    return by_hand.compute_baseline_errors(*splits)


def filter_min_interactions():
    return [
        (*row[:4], len(BY_USER[row[1]]))
        for row in VALID_LOG_ROWS
        if len(BY_USER[row[1]]) >= 2
    ]


def item_histories():
    rating_counts = {
        item: sorted(Counter(row[::2] for row in BY_ITEM[item]).items())
        for item in BY_ITEM
    }
    return [
        (item, len(BY_ITEM[item]), [(*entry, count) for entry, count in entries])
        for item, entries in rating_counts.items()
    ]


def item_pair_statistics():
    return [
        (a, b, n, *sums)
        for (a, b), (n, *sums) in compute_pair_sums(RATINGS).items()
        if a < b
    ]


def dataset_summary():
    n_pairs = len({row[:2] for row in RATINGS})
    return [
        (
            len(BY_USER),
            len(BY_ITEM),
            len(RATINGS),
            n_pairs,
            n_pairs / len(BY_USER) / len(BY_ITEM),
        )
    ]


def interaction_cap_cost():
    histories_by_axis = {"user": BY_USER, "item": BY_ITEM}
    for axis, cap in product(histories_by_axis, [50, 100, 250, 500, 1_000, 0]):
        lengths = list(map(len, histories_by_axis[axis].values()))
        capped_lengths = [min(length, cap or length) for length in lengths]
        n_capped = sum(map(int.__lt__, capped_lengths, lengths))
        yield axis, cap, n_capped, sum(capped_lengths), sum(
            math.comb(length, 2) for length in capped_lengths
        )


def audit_ratings():
    failed_lines = defaultdict(list)
    seen_pairs = set()
    for line_no, user, item, rating, ts in LOG_ROWS:
        is_finite = is_valid_rating(0, 0, rating)
        checks = {
            "null_user": user is None,
            "null_item": item is None,
            "null_ts": ts is None,
            "unusable_rating": not is_finite,
            "off_scale": is_finite and not 1 <= rating <= 5,
            "unknown_user": user is not None and user not in RATERS_BY_ID,
            "unknown_item": item is not None and item not in FILMS_BY_ID,
            "repeated_pair": None not in (user, item) and (user, item) in seen_pairs,
        }
        seen_pairs.add((user, item))
        for name, failed in checks.items():
            failed_lines[name] += [line_no] * failed
    return [
        (name, len(lines), min(lines, default=None))
        for name, lines in failed_lines.items()
    ]


def similar_films():
    sums = compute_pair_sums([row for row in RATINGS if row[1] in FILMS_BY_ID])
    n_common = {(a, b): len(get_item_raters(a) & get_item_raters(b)) for a, b in sums}
    neighbor_lists = build_neighbor_lists(
        {pair: sums[pair] for pair in sums if n_common[pair] >= 5}, k=10
    )
    return [
        (
            a,
            rank,
            b,
            FILMS_BY_ID[a][1],
            FILMS_BY_ID[b][1],
            float(similarity),
            n_common[a, b],
        )
        for a, neighbors in neighbor_lists.items()
        for rank, (b, similarity) in enumerate(neighbors, 1)
    ]


def recommend_by_genre():
    genre_flags = {
        item: dict(enumerate(film[3] or [])) for item, film in FILMS_BY_ID.items()
    }
    genre_scores = {
        ((user, genre), item): score
        for (user, item), score in compute_unrated_scores().items()
        for genre, flag_index in TABLES["genres"]
        if genre_flags.get(item, {}).get(flag_index) == 1
    }
    return [
        (*user_genre, *entry) for user_genre, *entry in select_top_n(genre_scores, 3)
    ]


def item_audiences():
    return select_top_n(
        {pair[::-1]: score for pair, score in compute_unrated_scores().items()}, 100
    )


def recommend_parts_to_customers():
    customer_by_order = dict(TABLES["orders"])
    lines = [
        (customer_by_order.get(order), part, quantity)
        for order, part, quantity in TABLES["lineitem"]
    ]
    purchases = group_by_key(
        [line for line in lines if is_valid_rating(*line)], lambda line: line[:2]
    )
    ratings = [
        (*pair, math.ceil(max(pair_lines)[2] / 10))
        for pair, pair_lines in purchases.items()
    ]
    return select_top_n(
        scores(ratings, build_neighbor_lists(compute_pair_sums(ratings))), 10
    )


def rating_biases():
    global_mean = fmean(row[2] for row in RATINGS)
    biases = {"user": Counter(), "item": Counter()}
    steps = [("item", BY_ITEM, "user", 0), ("user", BY_USER, "item", 1)]
    for axis, histories, other_axis, other_index in steps * 10:
        for entity_id, rows in histories.items():
            residuals = [
                row[2] - global_mean - biases[other_axis][row[other_index]]
                for row in rows
            ]
            biases[axis][entity_id] = sum(residuals) / (len(rows) + 10)
    return [
        (axis, entity_id, len(rows), round(biases[axis][entity_id], 6), global_mean)
        for axis, histories, *_ in steps
        for entity_id, rows in histories.items()
    ]


def cross_validate():
    folds = group_by_key(
        enumerate(LOG_ROWS), lambda indexed_row: indexed_row[0] * 5 // len(LOG_ROWS) + 1
    )
    results = {
        fold: compute_holdout_errors({row[0] for _, row in rows})
        for fold, rows in folds.items()
    }
    mean_mae = fmean(mae for mae, *_ in results.values())
    return [(fold, *result, mean_mae) for fold, result in results.items()]


def holdout_evaluate():
    histories = group_by_key(LOG_ROWS, lambda row: row[1]).values()
    for name, start in (("a", 0), ("b", 10)):
        yield name, *compute_holdout_errors(
            {row[0] for rows in histories for row in rows[start : start + 10]}
        )


def tune_neighborhood():
    sums = compute_pair_sums(RATINGS)
    for k, min_support in product([10, 50, 100], [1, 2, 5]):
        yield k, min_support, *compute_error_metrics(
            EVENTS, scores(RATINGS, build_neighbor_lists(sums, k, min_support))
        )


def compare_with_baselines():
    predictors = {
        "item_based": lambda user, item: log_scores()[user, item],
        "global_mean": lambda user, item: fmean(row[2] for row in RATINGS),
        "user_mean": lambda user, item: fmean(row[2] for row in BY_USER[user]),
        "item_mean": lambda user, item: fmean(row[2] for row in BY_ITEM[item]),
    }
    for name, predict in predictors.items():
        errors = [
            predict(*row[:2]) - row[2] for row in EVENTS if row[:2] in log_scores()
        ]
        yield name, fmean(map(abs, errors)), math.sqrt(
            fmean(error**2 for error in errors)
        ), len(errors)


def error_by_demographics():
    def get_demographic_group(event):
        raw_values = RATERS_BY_ID.get(event[0], [None] * 5)[2:4]
        # Encode to bytes so that case conversion only affects ASCII characters.
        gender, occupation = ((value or "").strip(" ").encode() for value in raw_values)
        gender = gender.upper().decode()
        occupation = occupation.lower().decode()
        return (
            gender if gender in list("FMX") else "unknown",
            occupation if (occupation,) in TABLES["occupations"] else "unknown",
        )

    for group, events in group_by_key(EVENTS, get_demographic_group).items():
        yield *group, len({event[0] for event in events}), *compute_error_metrics(
            events, log_scores()
        )[::-1]


def ranking_quality():
    ranks = {
        (user, item): rank
        for user, rank, item, _ in select_top_n(compute_unrated_scores(), 10)
    }
    relevant = {row[:2] for row in EVENTS if row[2] >= 4} - {row[:2] for row in RATINGS}
    for user, pairs in group_by_key(relevant, lambda pair: pair[0]).items():
        gains = [1 / math.log2(ranks[pair] + 1) for pair in pairs if pair in ranks]
        ideal_dcg = sum(1 / math.log2(rank + 2) for rank in range(min(10, len(pairs))))
        yield user, len(pairs), len(gains), len(gains) / len(pairs), sum(
            gains
        ) / ideal_dcg


def recommendation_coverage():
    recommendation_counts = Counter(
        row[2] for row in select_top_n(compute_unrated_scores(), 10)
    )
    for bucket, films in group_by_key(
        FILMS_BY_ID, lambda item: 2 ** len(get_item_raters(item)).bit_length()
    ).items():
        counts = [recommendation_counts[item] for item in films]
        yield bucket // 2, len(films), sum(map(bool, counts)), sum(counts)


def monthly_backtest():
    def get_month(row):
        return (
            datetime.datetime.fromtimestamp(row[4], datetime.UTC).date().replace(day=1)
        )

    dated_rows = [
        row for row in VALID_LOG_ROWS if row[4] is not None and 0 <= row[4] < 10**10
    ]
    train_ratings = []
    for month, rows in sorted(group_by_key(dated_rows, get_month).items()):
        test_ratings = [row[1:4] for row in rows]
        predictions = scores(
            train_ratings, build_neighbor_lists(compute_pair_sums(train_ratings))
        )
        yield month, len(train_ratings), *compute_error_metrics(
            test_ratings, predictions
        )[::-1]
        train_ratings += test_ratings


EXPECTATIONS = [
    filter_min_interactions,
    item_histories,
    item_pair_statistics,
    dataset_summary,
    interaction_cap_cost,
    audit_ratings,
    similar_films,
    recommend_by_genre,
    item_audiences,
    recommend_parts_to_customers,
    rating_biases,
    cross_validate,
    holdout_evaluate,
    tune_neighborhood,
    compare_with_baselines,
    error_by_demographics,
    ranking_quality,
    recommendation_coverage,
    monthly_backtest,
]
REPORTS = {report.__name__: report for report in cli.discover_reports().values()}


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    return run_queries_concurrently(
        spark, [(REPORTS[reference.__name__], odd_dir) for reference in EXPECTATIONS]
    )


@pytest.mark.parametrize("expected", EXPECTATIONS)
def test_report_matches_reference_implementation(result_of, odd_dir, expected):
    assert_same_rows(result_of(REPORTS[expected.__name__], odd_dir), expected())


def test_cap_keeps_500_ratings_with_smallest_hashes(spark, odd_dir):
    rating_counts = pin(count_by_rating_value(Dataset(spark, odd_dir).ratings()))
    sampled_counts = Counter()
    for *row, count in collect_rows(cap_rating_counts(rating_counts, Axis.USER)):
        sampled_counts[tuple(row)] += count
    assert len(BY_USER[odd_tables.GUEST_USER_ID]) > 500 and sampled_counts == Counter(
        by_hand.sample_ratings(RATINGS)
    )

"""Pure-Python reference implementation of the item-based recommender, using exact fractions."""

import hashlib
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable
from fractions import Fraction
from itertools import permutations
from statistics import fmean


def group_by_key(
    rows: Iterable[tuple], key: Callable[[tuple], Hashable]
) -> dict[Hashable, list]:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_valid_rating(user: object, item: object, rating: float | None) -> bool:
    """Return whether both ids are non-null and the rating is finite."""
    return None not in (user, item, rating) and math.isfinite(rating)


def round_half_up(value: Fraction | float, decimals: int) -> Fraction:
    """Round to ``decimals`` places, with ties toward positive infinity."""
    return Fraction(
        math.floor(Fraction(value) * 10**decimals + Fraction(1, 2)), 10**decimals
    )


def sample_ratings(ratings: list[tuple]) -> list[tuple]:
    """Return each user's 500 ratings with the smallest MD5 of seed, user, item and row number."""
    hashed_rows = [
        (hashlib.md5(f"42|{user}|{item}|{row_number}".encode()).hexdigest(), row)
        for (user, item), rows in group_by_key(ratings, lambda row: row[:2]).items()
        for row_number, row in enumerate(sorted(rows), 1)
    ]
    histories = group_by_key(sorted(hashed_rows), lambda hashed_row: hashed_row[1][0])
    return [row for history in histories.values() for _, row in history[:500]]


def compute_pair_sums(ratings: list[tuple]) -> dict[tuple, list]:
    """Return the co-rating count and the sums of x, y, x^2, y^2 and xy per ordered item pair."""
    sums = defaultdict(lambda: [0] * 6)
    for history in group_by_key(ratings, lambda row: row[0]).values():
        for ((_, a, x), count_a), ((_, b, y), count_b) in permutations(
            Counter(history).items(), 2
        ):
            if a != b:
                terms = 1, x, y, x * x, y * y, x * y
                sums[a, b] = [
                    total + count_a * count_b * term
                    for total, term in zip(sums[a, b], terms)
                ]
    return dict(sums)


def build_neighbor_lists(
    pair_sums: dict[tuple, list], k: int = 50, min_support: int = 2
) -> dict:
    """Return each item's ``k`` nearest neighbors with their rounded cosine similarities."""
    edges = [
        (a, -round_half_up(xy / math.sqrt(xx * yy) if xx * yy else 0, 9), b)
        for (a, b), (count, _, _, xx, yy, xy) in pair_sums.items()
        if count >= min_support
    ]
    edges_by_item = group_by_key(sorted(edges), lambda edge: edge[0])
    return {
        a: [(b, -neg_similarity) for _, neg_similarity, b in ranked[:k]]
        for a, ranked in edges_by_item.items()
    }


def scores(ratings: list[tuple], neighbor_lists: dict) -> dict[tuple, float]:
    """Return the rounded predicted score for each (user, item) pair that can be scored."""
    numerators, denominators = Counter(), Counter()
    for (user, item, rating), count in Counter(ratings).items():
        for neighbor, similarity in neighbor_lists.get(item, []):
            weight = similarity.numerator * 10**9 // similarity.denominator
            numerators[user, neighbor] += weight * count * round(2 * rating)
            denominators[user, neighbor] += abs(weight) * count * 2
    return {
        pair: float(round_half_up(Fraction(numerators[pair], denominator), 6))
        for pair, denominator in denominators.items()
        if denominator
    }


def exclude_rated(
    predictions: dict[tuple, float], ratings: list[tuple]
) -> dict[tuple, float]:
    """Drop the predictions for (user, item) pairs that already have a rating."""
    rated_pairs = {row[:2] for row in ratings}
    return {
        pair: score for pair, score in predictions.items() if pair not in rated_pairs
    }


def select_top_n(predictions: dict[tuple, float], n: int) -> list[tuple]:
    """Return (key, rank, candidate, score) for each key's top ``n``; the larger id wins ties."""
    rows = sorted(
        ((score, candidate, key) for (key, candidate), score in predictions.items()),
        reverse=True,
    )
    return [
        (key, rank, candidate, score)
        for key, candidates in group_by_key(rows, lambda row: row[2]).items()
        for rank, (score, candidate, _) in enumerate(candidates[:n], 1)
    ]


def compute_error_metrics(
    test_ratings: list[tuple], predictions: dict[tuple, float]
) -> tuple:
    """Return the MAE, the number of test ratings with a prediction, and the test set size."""
    abs_errors = [
        abs(predictions[row[:2]] - row[2])
        for row in test_ratings
        if row[:2] in predictions
    ]
    return fmean(abs_errors) if abs_errors else None, len(abs_errors), len(test_ratings)


def compute_baseline_errors(
    train_ratings: list[tuple], test_ratings: list[tuple]
) -> tuple:
    """Return error metrics for each user's top 500, using sampled histories and no min support."""
    sampled = sample_ratings(train_ratings)
    top_items = select_top_n(
        scores(
            sampled, build_neighbor_lists(compute_pair_sums(sampled), min_support=1)
        ),
        500,
    )
    return compute_error_metrics(
        test_ratings, {(user, item): score for user, _, item, score in top_items}
    )

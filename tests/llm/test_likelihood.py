"""Test code lengths against the published sequential algorithm. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corater.llm import reports, text_keys
from corater.llm.context_tree import log_gamma
from corater.llm.likelihood import CorpusModel
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.llm.by_hand import ContextTreeWeighting, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    generate_text,
    run_concurrently,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import large_data_paths, collect_rows, query_duckdb

RNG = random.Random(4)
TRAINING_TEXTS = [
    *[generate_text(RNG, 30, lang) for lang in ["ka", "lo"] * 15],
    None,
    *["Same TEXT"] * 3,
]
TEXTS_TO_SCORE = [
    *TRAINING_TEXTS[:3],
    generate_text(RNG, 40),
    generate_text(RNG, 20, "zh"),
    *EDGE_CASE_TEXTS,
]


def expected_word_stats(counts, text):
    text_tokens = tokens(text)
    smoothed_total = counts.total() + len(counts) + 1
    base_score = sum(
        math.log10((counts[token] + 1) / smoothed_total) for token in text_tokens
    )
    return len(text_tokens), sum(token in counts for token in text_tokens), base_score


def assert_scores(actual, training_texts, depth):
    counts = Counter(token for text in training_texts for token in tokens(text))
    tree = ContextTreeWeighting(training_texts, depth)
    assert len(actual) == len(TEXTS_TO_SCORE)
    for doc_id, *metrics in actual:
        bits = tree.bits(TEXTS_TO_SCORE[doc_id])
        n_bytes = sum(len(token) + 1 for token in tokens(TEXTS_TO_SCORE[doc_id]))
        expected = (
            *expected_word_stats(counts, TEXTS_TO_SCORE[doc_id]),
            -bits * math.log10(2),
            n_bytes,
            bits / n_bytes,
        )
        assert metrics == pytest.approx(expected, rel=1e-7, abs=1e-9)


@pytest.fixture(scope="module")
def models(spark):
    def make_fit_job(texts, depth):
        return lambda: CorpusModel.fit(
            with_conflicting_columns(create_texts_df(spark, texts)), depth
        )

    return run_concurrently(
        deep=make_fit_job(TRAINING_TEXTS, 4),
        flat=make_fit_job(TRAINING_TEXTS, 0),
        untrained=make_fit_job([], 1),
    )


@pytest.fixture(scope="module")
def results(spark, models):
    texts_df = with_conflicting_columns(
        create_texts_df(spark, TEXTS_TO_SCORE), "block", "lookup", "value", "score"
    )
    long_text = generate_long_text()
    rows = [
        (None, "ka ki"),
        (1, "KA\t ki "),
        (1, "KA\t ki "),
        (2, long_text),
        (3, f"{long_text} щи"),
    ]
    duplicates_df = create_literal_table(spark, rows, "doc_id int, text string")
    return run_concurrently(
        **{
            name: lambda model=model: collect_rows(model.score(texts_df))
            for name, model in models.items()
        },
        repeats=lambda: collect_rows(
            models["deep"].score(duplicates_df).orderBy("doc_id")
        ),
        empty=lambda: collect_rows(models["flat"].score(create_texts_df(spark, []))),
    )


@pytest.mark.parametrize("name, depth", [("deep", 4), ("flat", 0)])
def test_scores_match_sequential_algorithm(results, name, depth):
    assert_scores(results[name], TRAINING_TEXTS, depth)


def test_untrained_model_scores_eight_bits_per_byte_and_empty_input_yields_no_rows(
    results,
):
    assert_scores(results["untrained"], [], 1)
    assert {row[-1] for row in results["untrained"]} == {8.0} and results["empty"] == []


def test_keeps_duplicate_and_null_ids_and_does_not_truncate_long_texts(results):
    null_id, first, second, long, longer = results["repeats"]
    assert null_id[0] is None and null_id[1:] == first[1:] and first == second
    assert (
        long[1] == 400_001
        and longer[1:3] == (400_002, long[2])
        and longer[4] < long[4] - 5
    )


def test_scores_are_unchanged_with_small_blocks_on_large_data_paths(spark, monkeypatch):
    for name, size in [
        ("BLOCK_BYTES", 600),
        ("SLICE_BYTES", 200),
        ("PENDING_COUNTS", 100),
    ]:
        monkeypatch.setattr(text_keys, name, size)
    with large_data_paths(spark):
        model = CorpusModel.fit(create_texts_df(spark, TRAINING_TEXTS), depth=2)
        assert_scores(
            collect_rows(model.score(create_texts_df(spark, TEXTS_TO_SCORE))),
            TRAINING_TEXTS,
            2,
        )


def test_next_byte_probabilities_sum_to_one_for_any_context(spark, models):
    contexts = [
        int.from_bytes(context) for context in (b" kak", b"ment", b"\0\1ka", b"????")
    ]
    keys = [context << 8 | byte for context in contexts for byte in range(256)]
    lengths_df = models["deep"].tree.code_lengths(
        pin(create_literal_table(spark, zip(keys), "key bigint"))
    )
    totals_df = lengths_df.groupBy(F.shiftright("key", 8)).agg(
        F.sum(F.pow(0.5, "bits"))
    )
    assert [total for _, total in collect_rows(totals_df)] == pytest.approx([1] * 4)


def test_log_gamma_is_accurate_for_small_and_large_values(spark):
    values = [0.5, 1.0, 1.5, 7.0, 1e3 + 0.5, 1e15]
    actual_df = create_literal_table(spark, zip(values), "x double").select(
        "x", log_gamma(F.col("x"))
    )
    for value, result in collect_rows(actual_df):
        assert result == pytest.approx(math.lgamma(value), rel=1e-12, abs=1e-9)


def test_value_table_returns_stored_values_and_zero_for_missing_keys():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 5_000)
    table = text_keys.ValueTable(keys[:3_000], np.arange(1.0, 3_001))
    assert table(keys).tolist() == [*range(1, 3_001), *[0] * 2_000]


def test_report_has_exact_counts_and_beats_byte_frequency_baseline_on_held_out_texts(
    spark, small_dir
):
    texts = dict(query_duckdb("SELECT doc_id, text FROM documents", small_dir))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    actual = collect_rows(reports.text_likelihoods(spark, small_dir))
    assert sorted(row[0] for row in actual) == sorted(texts)
    for doc_id, held_out, n_tokens, n_known, train_tokens, base_score, *_ in actual:
        assert (held_out, train_tokens) == (doc_id in held_out_ids, counts.total())
        assert (n_tokens, n_known, base_score) == pytest.approx(
            expected_word_stats(counts, texts[doc_id])
        )
    byte_counts = Counter(
        b"".join(b" ".join(tokens(texts[doc_id])) + b"\n" for doc_id in held_out_ids)
    )
    baseline_score = sum(
        count * math.log10(count / byte_counts.total())
        for count in byte_counts.values()
    )
    assert sum(row[6] for row in actual if row[1]) > 0.7 * baseline_score

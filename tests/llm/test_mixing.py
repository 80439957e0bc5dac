"""Test that mixing reaches target weights by Poisson sampling, in a reproducible random order."""

import math
from collections import Counter
from functools import reduce
from itertools import accumulate, count, product, takewhile
from struct import pack

import pytest
import xxhash
from pyspark.sql import functions as F

from corater.llm import mixing, reports
from corater.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from corater.sources.literals import create_literal_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_long_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, query_duckdb

SCHEMA = "doc_id bigint, source string, text string"


@pytest.fixture(scope="module")
def documents(spark):
    source_expr = (
        "CASE WHEN id < 8000 THEN 'web' WHEN id < 9000 THEN 'books' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "'nine char' AS text"
    )


def test_report_copies_and_order_match_python_reference(spark, small_dir):
    def chained_hash(*fields):
        return reduce(
            lambda seed, field: xxhash.xxh64_intdigest(field, seed), fields, 42
        )

    def hash_to_uniform(*fields):
        return ((chained_hash(*fields) >> 12) + 0.5) / 2**52

    rows = query_duckdb("SELECT doc_id, source, text FROM documents", small_dir)
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text or "") + 1
    expected = []
    for doc_id, source, text in rows:
        rate = (
            sizes.total()
            / math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
        )
        encoded_fields = [
            field.encode() for field in (source, text) if field is not None
        ]
        row_hash = pack(
            "<Q", chained_hash(pack("<i", 42), pack("<q", doc_id), *encoded_fields)
        )
        pmf = (math.exp(-rate) * rate**k / math.factorial(k) for k in count())
        n_copies = len(
            list(
                takewhile(lambda cdf: cdf < hash_to_uniform(row_hash), accumulate(pmf))
            )
        )
        expected += [
            (hash_to_uniform(row_hash, pack("<q", copy)), doc_id, copy)
            for copy in range(1, n_copies + 1)
        ]
    mixed_df = reports.source_mix(spark, small_dir).select(
        "shuffle_key", "doc_id", "copy"
    )
    assert collect_rows(mixed_df) == sorted(expected)


def test_poisson_quantile_matches_inverse_cdf(spark):
    def expected_quantile(mean, level):
        cdf = 0.0
        for k in count():
            cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            if cdf >= level:
                return k

    means = [1e-9, 0.3, 1.0, 7.5, 200.0, 201.0, 9e3]
    levels = [1e-9, 0.01, 0.5, 0.93, 0.99999]
    cases = list(product(means, levels))
    cases_df = create_literal_table(spark, cases, "mean double, level double")
    actual_df = cases_df.select("*", poisson_quantile(F.col("mean"), F.col("level")))
    assert_same_rows(actual_df, [(*case, expected_quantile(*case)) for case in cases])


def test_computes_repetition_rates_from_weights_and_sizes(documents):
    config = MixtureConfig({"web": 2, None: 6, "absent": 50}, epochs=2)
    assert_same_rows(
        compute_repetition_rates(documents, config),
        [
            ("web", 80_000, 0.25, 0.625),
            (None, 10_000, 0.75, 15.0),
            ("books", 10_000, 0.0, 0.0),
        ],
    )
    shares = dict(
        collect_rows(
            compute_repetition_rates(documents, MixtureConfig(temperature=3))[
                "source", "share"
            ]
        )
    )
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, None: 0.25})


@pytest.mark.usefixtures("as_if_huge")
def test_sources_match_target_weights_with_poisson_copy_counts(documents):
    mixed = collect_rows(
        mix_sources(documents, MixtureConfig({"web": 4, "books": 3, None: 3}))
    )
    source_counts = Counter(row[1] for row in mixed)
    assert source_counts == pytest.approx(
        {"web": 4_000, "books": 3_000, None: 3_000}, rel=0.06
    )
    copy_counts = Counter(row[0] for row in mixed)
    assert {row[::3] for row in mixed} == {
        (doc_id, n + 1) for doc_id in copy_counts for n in range(copy_counts[doc_id])
    }
    histogram = Counter(copy_counts[doc_id] for doc_id in range(8_000))
    for k in range(4):
        probability = math.exp(-0.5) * 0.5**k / math.factorial(k)
        assert histogram[k] / 8_000 == pytest.approx(probability, abs=0.02)


def test_order_is_random_across_partitions_and_depends_only_on_seed(documents):
    mixed = collect_rows(mix_sources(documents))
    shuffle_keys = [row[-1] for row in mixed]
    assert shuffle_keys == sorted(shuffle_keys) and len(set(shuffle_keys)) == len(
        shuffle_keys
    )
    n_ascending = sum(first[0] < second[0] for first, second in zip(mixed, mixed[1:]))
    assert n_ascending / len(mixed) == pytest.approx(0.5, abs=0.02)
    assert collect_rows(mix_sources(documents.repartition(7))) == mixed
    assert collect_rows(mix_sources(documents, MixtureConfig(seed=1))) != mixed


def test_output_is_unchanged_when_copies_are_split_across_tasks(spark, monkeypatch):
    documents_df = create_literal_table(spark, [(1, "a", "x"), (2, "b", "y")], SCHEMA)
    expected = collect_rows(mix_sources(documents_df, MixtureConfig(epochs=1_000)))
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 10)
    assert (
        collect_rows(mix_sources(documents_df, MixtureConfig(epochs=1_000))) == expected
    )
    assert len(expected) == pytest.approx(2_000, rel=0.1)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        *[(2, "a", "twin")] * 2,
        (3, "long", generate_long_text()),
    ]
    documents_df = with_conflicting_columns(
        create_literal_table(spark, rows, SCHEMA), "copy", "shuffle_key"
    )
    mixed_df = mix_sources(documents_df, MixtureConfig(temperature=1, epochs=6))
    assert_conflicting_columns_preserved(mixed_df)
    row_counts = Counter(
        collect_rows(mixed_df.select("doc_id", "source", "text", "copy"))
    )
    assert {row[:3] for row in row_counts} == set(rows)
    assert {n for row, n in row_counts.items() if row[0] == 2} == {2}


def test_empty_input_or_unmatched_weights_yield_no_rows(spark, documents):
    assert mix_sources(create_literal_table(spark, [], SCHEMA)).isEmpty()
    assert mix_sources(documents, MixtureConfig({"absent": 1})).isEmpty()


@pytest.mark.parametrize(
    "bad", [{"weights": {"a": -1}}, {"temperature": 0}, {"epochs": math.inf}]
)
def test_rejects_invalid_mixture_config(bad):
    with pytest.raises(ValueError):
        MixtureConfig(**bad)

"""Test that Merkle proofs match a reference tree and detect changes. All documents are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from corater.llm import manifest
from corater.llm.manifest import Manifest, proof_digest
from corater.sources.literals import create_literal_table
from tests.llm.by_hand import (
    compute_root_from_proof,
    leaf_of,
    build_merkle_proofs,
    sha256,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    run_concurrently,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, large_data_paths, collect_rows

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"

# The last two sources would sort in the opposite order if compared by UTF-16 code units.
SOURCE_SIZES = {None: 2, "": 1, "B": 3, "a": 4, "web": 82, "é": 9, "￮": 10, "😀": 1}


def generate_edge_case_rows():
    rng = random.Random(3)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    ids = rng.sample(range(-50, 1_000), len(sources))
    rows = [
        (
            doc_id,
            source,
            rng.choice(["en", "-", None]),
            rng.choice([None, -1, 12]),
            text,
        )
        for doc_id, source, text in zip(
            ids, sources, rng.choices(EDGE_CASE_TEXTS, k=len(ids))
        )
    ]
    duplicate_id_rows = [(2_000, "web", "en", 1, text) for text in ("x", "x", "y")]
    return [
        *rows,
        *duplicate_id_rows,
        (None,) * 5,
        (2**62, "a", "en", 0, generate_long_text()),
    ]


def assert_proofs(actual_manifest, rows, arity=3):
    expected = [
        (row[0], *digests, [tuple(map(bytes.fromhex, step)) for step in proof])
        + (sha256(*map("".join, proof)),)
        for row, *digests, proof in build_merkle_proofs(rows, arity)
    ]
    assert_same_rows(
        actual_manifest.proofs().select("*", proof_digest(F.col("proof"))), expected
    )
    assert actual_manifest.root == expected[0][3]


@pytest.fixture(scope="module")
def built(spark):
    def make_build_job(rows, **options):
        documents_df = with_conflicting_columns(
            create_literal_table(spark, rows, SCHEMA), "digest", "tree", "leaf"
        )
        return lambda: (Manifest.build(documents_df.repartition(3), **options), rows)

    single_source_rows = [(doc_id, "web", "en", 1, "x") for doc_id in range(5)]
    return run_concurrently(
        odd=make_build_job(generate_edge_case_rows()),
        lone=make_build_job(single_source_rows[:1]),
        binary=make_build_job(single_source_rows, arity=2),
        empty=make_build_job([]),
    )


@pytest.mark.parametrize("name, arity", [("odd", 3), ("lone", 3), ("binary", 2)])
def test_proofs_match_reference_tree(built, name, arity):
    assert_proofs(*built[name], arity)


def test_empty_manifest_has_no_root_or_proofs(spark, built):
    empty_manifest, _ = built["empty"]
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(create_literal_table(spark, [], SCHEMA)).isEmpty()
    )


def test_uses_pointer_doubling_and_salts_hot_ancestor_keys(spark, monkeypatch):
    plans, original_join = [], manifest.salted_join

    def spy_join(rows, table, key, **options):
        joined_df = original_join(rows, table, key, **options)
        if key == ["ancestor"]:
            plans.append(joined_df._jdf.queryExecution().optimizedPlan().toString())
        return joined_df

    monkeypatch.setattr(manifest, "salted_join", spy_join)
    monkeypatch.setattr(manifest, "ASKERS_PER_STRIPE", 16)
    rows = [
        (doc_id, "web" if doc_id else "books", "en", 1, "x") for doc_id in range(250)
    ]
    with large_data_paths(spark):
        assert_proofs(Manifest.build(create_literal_table(spark, rows, SCHEMA)), rows)
    # The deepest internal nodes need eight hops to get past the root, which takes three doublings.
    assert len(plans) == 3 and "_salt" in plans[-1]


def test_saved_manifest_detects_modified_missing_and_added_rows(spark, built, tmp_path):
    original, rows = built["odd"]
    original.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    altered = (*rows[0][:4], "altered")
    added = (3_000, "web", "en", 1, "added")
    tampered_df = create_literal_table(spark, [altered, added, *rows[2:]], SCHEMA)
    expected = []
    for row, _, _, root, proof in build_merkle_proofs(rows):
        computed_root = {
            rows[0]: compute_root_from_proof(leaf_of(altered), proof),
            rows[1]: None,
        }.get(row, root)
        expected.append((row[0], computed_root, computed_root == root))
    assert_same_rows(
        loaded.verify(tampered_df).select("doc_id", "folded_root", "verified"), expected
    )
    expected_unlisted = {(row[0], leaf_of(row)) for row in (altered, added)}
    assert set(collect_rows(loaded.unlisted(tampered_df))) == expected_unlisted


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        Manifest.build(create_literal_table(spark, [], SCHEMA), arity=1)

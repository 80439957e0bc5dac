"""Test the conversation trie against a pure-Python reference. All conversations are synthetic."""

import random

import pytest

from corater.llm import centroids, conversation_trie, prefixes, tables
from corater.llm.conversation_trie import ConversationTrie
from corater.sources.literals import create_literal_table
from corater.workspace import pin
from tests.by_hand import group_by_key
from tests.llm.by_hand import sha256, trie_nodes
from tests.llm.corpus import (
    generate_long_text,
    run_concurrently,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, large_data_paths, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

EDGE_CASE_TURNS = [
    (1, 0, None, None),
    (2, None, "", ""),
    (2, -5, "user", "é😀"),
    (3, 7, "user", "é😀"),
    (3, None, None, ""),
    *[(4, 1, "user", "again")] * 2,
    *[
        (5, 1, role, text)
        for role, text in [("user", "b"), ("user", "a"), ("system", "z")]
    ],
    (6, 0, "us", "er"),
    (7, 0, "use", "r"),
    *[
        (conv_id, 0, "user", generate_long_text() + suffix)
        for conv_id, suffix in [(8, ""), (9, ""), (10, ".")]
    ],
    (None, 0, "user", "of no conversation"),
]


def generate_branching_conversations():
    """Generate a long chain with one-turn branches, random forks and many copies of one prefix."""
    rng = random.Random(8)
    chain = [("user", f"step {i}") for i in range(40)]
    conversations = [
        chain,
        *[[*chain[:depth], ("user", "twig")] for depth in range(3, 40, 6)],
    ]
    for _ in range(60):
        prefix = rng.choice(conversations)[: rng.randrange(6)]
        conversations.append(
            prefix + [("user", "ab"[: rng.randrange(3)]) for _ in range(3)]
        )
    conversations += [chain[:2]] * 70
    return dict(zip(rng.sample(range(-100, 400), len(conversations)), conversations))


def collect_trie_rows(trie):
    return collect_rows(trie.with_ending_digests(trie.nodes()))


@pytest.fixture(scope="module")
def results(spark):
    def make_job(rows, conv_ids=()):
        turns_df = with_conflicting_columns(
            create_literal_table(spark, rows, SCHEMA), "path", "depth", "content"
        )
        ids_df = create_literal_table(spark, zip(conv_ids), "conv_id int")
        return lambda: collect_trie_rows(ConversationTrie.build(turns_df, ids_df))

    return run_concurrently(
        odd=make_job(EDGE_CASE_TURNS, [0, 1, None]),
        turnless=make_job([], [4, 2]),
        empty=make_job([]),
    )


def test_handles_nulls_ties_duplicates_and_long_texts(results):
    def sort_key(row):
        return row[1] is not None, row[1], row[2] or "", sha256(row[3] or "")

    rows_by_id = group_by_key(
        sorted(EDGE_CASE_TURNS[:-1], key=sort_key), lambda row: row[0]
    )
    conversations = {
        conv_id: [(role or "", text or "") for *_, role, text in rows]
        for conv_id, rows in rows_by_id.items()
    }
    assert_same_rows(results["odd"], trie_nodes({0: [], **conversations}))


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_nodes(results):
    assert results["turnless"] == [(2, 0, None, 2, 0, 1, 0, sha256("2,4"))]
    assert results["empty"] == []


def test_deep_and_skewed_branches_match_reference_on_large_data_paths(
    spark, monkeypatch
):
    monkeypatch.setattr(prefixes, "TURNS_PER_PART", 4)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(conversation_trie, "IDS_PER_PIECE", 32)
    for module in (centroids, conversation_trie):
        monkeypatch.setattr(module, "NODES_PER_STRIPE", 20)
    conversations = generate_branching_conversations()
    rows = [
        (conv_id, pos, *turn)
        for conv_id, turns in conversations.items()
        for pos, turn in enumerate(turns)
    ]
    with large_data_paths(spark):
        actual = collect_trie_rows(
            ConversationTrie.build(create_literal_table(spark, rows, SCHEMA))
        )
    assert_same_rows(actual, trie_nodes(conversations))


def test_centroid_decomposition_halves_component_size_each_round(spark, monkeypatch):
    monkeypatch.setattr(centroids, "NODES_PER_STRIPE", 3)
    lengths = {1: 31, 2: 6}
    rows = [
        (path, depth, path, path if depth else None, length - depth)
        for path, length in lengths.items()
        for depth in range(length)
    ]
    edges_df = pin(
        create_literal_table(
            spark, rows, "path int, depth int, node int, parent int, mass int"
        )
    )
    rounds, remaining_df = centroids.decompose_by_centroid(
        edges_df.select("path", "depth", "mass"), edges_df
    )
    assert [df.groupBy().max("mass").first()[0] for df in (*rounds, remaining_df)] == [
        31,
        15,
        7,
        3,
    ]
    assert remaining_df.count() == 31 + 6 - (2 + 2 + 4)
    assert_same_rows(
        rounds[0].filter("is_centroid").select("path", "depth"), [(1, 15), (2, 2)]
    )

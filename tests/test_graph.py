"""Test the iterative graph operators on graphs that need many iterations to converge."""

import random

import pytest

from corater.operators import graph
from corater.sources.literals import create_literal_table
from tests.support import assert_same_rows, collect_rows


@pytest.mark.usefixtures("as_if_huge")
def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(spoke, 350) for spoke in range(300, 350)],
        (400, 401),
    ]
    components = [range(200), range(300, 351), [400, 401], [500]]
    actual = graph.find_connected_components(
        create_literal_table(
            spark,
            [(node,) for component in components for node in component],
            "id bigint",
        ),
        create_literal_table(spark, map(sorted, edges), "id_a bigint, id_b bigint"),
    )
    assert_same_rows(
        actual,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_k_core_prunes_chain_and_keeps_core(spark):
    core = [(user, item) for user in (100, 101) for item in (100, 101)]
    chain = [(user, item) for user in range(94, 100) for item in (user, user + 1)]
    ratings = create_literal_table(
        spark, core * 2 + chain * 3, "user_id bigint, item_id bigint"
    )
    assert_same_rows(graph.compute_k_core(ratings, 2, 2), core * 2)


def test_pagerank_redistributes_rank_of_nodes_without_positive_edges(spark):
    edges = [(1, 2, 0.75), (1, 3, 0.25), (2, 1, 1.0), (3, 1, -0.5), (3, 2, 0.0)]
    ranks = graph.compute_pagerank(
        create_literal_table(spark, zip([1, 2, 3, 4]), "id bigint"),
        create_literal_table(
            spark, edges, "id bigint, neighbor_id bigint, similarity double"
        ),
        steps=1,
        damping=0.8,
    )
    assert dict(collect_rows(ranks)) == pytest.approx(
        {1: 0.35, 2: 0.3, 3: 0.2, 4: 0.15}
    )

"""Test connected components against a reference implementation that merges sets edge by edge."""

import random
from collections import defaultdict
from itertools import pairwise

from martsmith.operators.graph import connected_components
from tests.rows import create_df, values


def test_finds_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = list(pairwise(rng.sample(range(1000, 1200), 200)))
    star = [(2000, leaf) for leaf in range(2001, 2200)]
    random_edges = [
        (rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(110)
    ]
    edges = [*chain, *star, *star, *random_edges]

    expected_by_node = {}
    for src, dst in edges:
        merged = expected_by_node.get(src, frozenset({src})) | expected_by_node.get(
            dst, {dst}
        )
        expected_by_node |= dict.fromkeys(merged, merged)
    actual = defaultdict(set)
    edges_with_self_loop_and_null = create_df(
        spark, "a bigint, b bigint", [*edges, (5000, 5000), (5001, None)]
    )
    for node, component in values(connected_components(edges_with_self_loop_and_null)):
        actual[component].add(node)

    assert set(map(frozenset, actual.values())) == {
        members for members in expected_by_node.values() if len(members) > 1
    }
    assert all(component in members for component, members in actual.items())

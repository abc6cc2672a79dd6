"""Test connected components against known results and chain resolution against a sequential traversal."""

import random

import pytest

from tests.comparison import to_row_counter
from tillroll.operators.graphs import connected_components, resolve_chains
from tillroll.workspace import create_small_table


@pytest.mark.parametrize("task_bytes", [2_000, 1_000_000])
def test_connected_components_handles_long_chains_and_hubs(shuffling_spark, task_bytes):
    chain = random.Random(6).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, spoke) for spoke in range(300, 399)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    roots_df = connected_components(
        create_small_table(shuffling_spark, edges, "one int, other int"), task_bytes
    )
    expected = [
        (2, 1),
        *((node, 100) for node in range(101, 200)),
        *((node, 300) for node in range(301, 400)),
    ]
    assert sorted(roots_df.collect()) == expected


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_resolve_chains_matches_sequential_traversal(request, session):
    rng = random.Random(7)
    nodes = rng.sample(range(1_000), 160)
    chain = nodes[:30]
    cycle = nodes[30:49]
    tail = nodes[49:60]
    random_graph_nodes = nodes[60:]
    successors = (
        dict(zip(chain, chain[1:]))
        | dict(zip(cycle, cycle[1:] + cycle))
        | dict(zip(tail, tail[1:] + cycle))
    )
    successors |= {
        node: rng.choice(random_graph_nodes) for node in random_graph_nodes
    } | {-1: -2, -2: -2, -3: tail[0], -4: -5, -5: -4}

    def traverse(node):
        path = [node]
        while (next_node := successors.get(path[-1], path[-1])) != path[-1]:
            if next_node in path:
                return node, min(path[path.index(next_node) :]), True
            path.append(next_node)
        return node, path[-1], False

    resolved_df = resolve_chains(
        create_small_table(
            request.getfixturevalue(session), successors.items(), "old int, new int"
        )
    )
    assert to_row_counter(resolved_df) == {
        traverse(node): 1 for node in successors if successors[node] != node
    }

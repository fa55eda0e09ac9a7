import random
from collections import defaultdict

import pytest

from marketlens.operators.components import connected_components
from marketlens.operators.hierarchy import roll_up
from tests.support import create_df, collect_rows


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    components = set()
    for start in neighbours:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        components.add(frozenset(visited))
    return components


@pytest.mark.parametrize("edges_per_block", [25, 10_000])
def test_connected_components_match_breadth_first_search(spark, edges_per_block):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(150)]
    edges += [(1000, 1000 + i) for i in range(100)]
    edges += [(rng.randint(2000, 2150), rng.randint(2000, 2150)) for _ in range(80)]
    edges += [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (5000, 5000)]

    members = defaultdict(list)
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), edges_per_block
    )
    for node, component in components_df.collect():
        members[component].append(node)

    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("with_loops", [False, True])
def test_roll_up_matches_naive_ancestor_traversal(spark, with_loops):
    parents = {i: i - 1 or None for i in range(1, 10)} | {300: 999, 301: 300}
    if with_loops:
        # Add a 5-node cycle with a tail deeper than any tree, a 2-node cycle and a self-loop.
        parents |= {100: 104} | {i: i - 1 for i in range(101, 125)}
        parents |= {150: 102, 200: 201, 201: 200, 250: 250, 251: 250}
    paths = {}
    for node in parents:
        path = paths[node] = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
    expected = [
        (
            node,
            len(path),
            None if parents[path[-1]] in path else path[-1],
            sum(descendant**2 for descendant in parents if node in paths[descendant]),
        )
        for node, path in paths.items()
    ]
    nodes_df = create_df(spark, "id long, parent long", parents.items()).selectExpr(
        "*", "id * id AS mass"
    )
    assert collect_rows(roll_up(nodes_df, "id", "parent", ["mass"])) == sorted(expected)

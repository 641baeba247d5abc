"""Tests comparing graph algorithms and the point-in-polygon lookup with reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from meterlake.analytics.expected_sql import TRAVEL_LINKS_SQL
from meterlake.analytics.routes import zone_travel_times
from meterlake.operators.frames import create_arrow_dataframe
from meterlake.operators.graph import (
    connected_components,
    compute_pagerank,
    shortest_paths,
)
from meterlake.operators.spatial import BoundingBox, PolygonIndex
from meterlake.sources import schemas
from tests.brute_force import all_shortest_paths, contains
from tests.builders import NAN, make_df, make_zone
from tests.comparison import run_sql, values


@pytest.mark.parametrize("dead_ends", [0, 3])
def test_pagerank_matches_power_iteration(spark, dead_ends):
    num_nodes = 12
    weights = np.random.default_rng(6).integers(0, 3, (num_nodes, num_nodes))
    weights[:, 0] += 40
    weights[:dead_ends] = 0
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in weights
        ]
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    ranks_df = compute_pagerank(
        create_arrow_dataframe(
            spark, edges, "source bigint, target bigint, weight bigint"
        ),
        7,
        0.85,
    )
    expected = np.column_stack(
        [range(num_nodes), weights.sum(axis=1), weights.sum(axis=0), scores]
    )
    np.testing.assert_allclose(
        values(ranks_df, "node", "weight_out", "weight_in", "score"),
        expected,
        rtol=1e-12,
    )


def test_shortest_paths_handle_long_chains_and_zero_weight_cycles(spark):
    rng = random.Random(7)
    chain = [(a, b, rng.randrange(3)) for a, b in pairwise(range(40))]
    detours = [(a, a + 5, 50) for a in range(30)] + [(39, 20, 1)]
    edges = [*chain, *detours, (100, 101, 0), (101, 100, 0)]
    paths_df = shortest_paths(
        create_arrow_dataframe(
            spark, edges, "source bigint, target bigint, length bigint"
        )
    )
    assert values(paths_df, "source", "target", "length") == all_shortest_paths(edges)


def test_travel_times_are_shortest_paths_over_median_route_durations(spark, odd_input):
    edges = [
        tuple(edge.values())
        for edge in run_sql(TRAVEL_LINKS_SQL, odd_input).to_pylist()
    ]
    direct_seconds = {(source, target): seconds for source, target, seconds in edges}
    expected = [
        (a, b, seconds, direct_seconds.get((a, b)))
        for a, b, seconds in all_shortest_paths(edges)
    ]
    travel_times_df = zone_travel_times(spark, odd_input)
    assert (
        values(
            travel_times_df, "from_zone", "to_zone", "best_seconds", "direct_seconds"
        )
        == expected
    )


def test_connected_components_are_labeled_by_minimum_node_id(spark):
    nodes = random.Random(8).sample(range(1000), 160)
    chain = nodes[:120]
    star = nodes[120:159]
    isolated = nodes[159:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        (*isolated, *isolated),
    ]
    edges_df = create_arrow_dataframe(
        spark, edges + [edge[::-1] for edge in edges], "source int, target int"
    )
    expected = sorted(
        (node, min(component))
        for component in (chain, star, isolated)
        for node in component
    )
    assert values(connected_components(edges_df), "node", "component") == expected


@pytest.mark.parametrize("cells_per_side", [1, 16])
def test_polygon_index_returns_the_lowest_containing_polygon_id(spark, cells_per_side):
    rng = random.Random(9)

    def jitter_point(x, y, max_offset):
        return x + rng.uniform(-max_offset, max_offset), y + rng.uniform(
            -max_offset, max_offset
        )

    # Random vertices produce polygons that overlap, self-intersect and extend beyond the index's bounding box.
    centres = [jitter_point(0.5, 0.5, 0.6) for _ in range(12)]
    polygons = {
        n: [jitter_point(*centre, 0.4) for _ in range(rng.randint(3, 9))]
        for n, centre in enumerate(centres)
    }
    polygons[12] = [(0.25, 0.25), (0.75, 0.25), (0.75, 0.75), (0.25, 0.75)]
    invalid_zones = [
        make_zone(-1, None),
        make_zone(-2, [(0, 0), (1, 1)]),
        make_zone(-3, [(0, 0), (1, 0), (NAN, 1), (0, 1)]),
    ]
    zones_df = make_df(
        spark,
        [*(make_zone(n, vertices) for n, vertices in polygons.items()), *invalid_zones],
        schemas.ZONES,
    )
    points = sorted(jitter_point(0.5, 0.5, 0.9) for _ in range(3000))

    index = PolygonIndex(
        zones_df, "locationid", "boundary", BoundingBox(0, 1, 0, 1), cells_per_side
    )
    located_df = index.locate(
        create_arrow_dataframe(spark, [*points, (None, None)], "x double, y double"),
        "x",
        "y",
        "zone",
    )
    expected = [
        (x, y, next((n for n in polygons if contains(polygons[n], x, y)), None))
        for x, y in points
    ]
    assert values(located_df) == [*expected, (None, None, None)]

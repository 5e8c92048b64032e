"""Compare graph algorithms and network reports with single-machine reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from punctual.operators import graphs, joins
from punctual.reports import queries
from punctual.schemas import DOUBLE, STRING, schema_of
from punctual.session import create_local_df
from tests.compare import assert_rows


def compute_reference_page_rank(weights):
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((a, b), 0) for b in nodes] for a in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport_probs = np.full(len(nodes), 0.15 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport_probs)
    return dict(zip(nodes, ranks.tolist(), strict=True))


def compute_reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def floyd_warshall(edge_probs):
    nodes = {node for edge in edge_probs for node in edge}
    min_hops = defaultdict(lambda: math.inf, dict.fromkeys(edge_probs, 1))
    max_probs = Counter(edge_probs)
    for via in nodes:
        for a, b in ((a, b) for a in nodes for b in nodes if a != b):
            min_hops[a, b] = min(min_hops[a, b], min_hops[a, via] + min_hops[via, b])
            max_probs[a, b] = max(
                max_probs[a, b], max_probs[a, via] * max_probs[via, b]
            )
    return [
        (*pair, hops, max_probs[pair])
        for pair, hops in min_hops.items()
        if hops < math.inf
    ]


def create_edges_df(spark, edges, value_col):
    schema = schema_of(source=STRING, target=STRING, **{value_col: DOUBLE})
    return create_local_df(
        spark, [(*edge, value) for edge, value in edges.items()], schema
    )


@pytest.fixture
def awkward_links():
    """Build a graph with a hub, a long directed chain to a sink, and two disconnected cycles."""
    rng = Random(3)
    spokes = [f"s{i}" for i in range(12)]
    edges = [("hub", spoke) for spoke in spokes] + [
        (spoke, "hub") for spoke in spokes[:8]
    ]
    edges += pairwise([*spokes, *(f"c{i}" for i in range(7))])
    edges += [*pairwise("xyx"), *pairwise("uvwu")]
    return {edge: rng.uniform(0.05, 0.99) for edge in edges}


@pytest.fixture(params=["small", "large"])
def any_size(request, monkeypatch):
    """Run the test for both graph sizes, disabling broadcasts in the "large" case."""
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_page_rank_matches_linear_system_solution(spark, awkward_links, any_size):
    ranks = dict(
        graphs.page_rank(create_edges_df(spark, awkward_links, "weight")).collect()
    )
    assert ranks == pytest.approx(compute_reference_page_rank(awkward_links), rel=1e-7)


def test_best_paths_match_floyd_warshall(spark, awkward_links, any_size):
    paths_df = graphs.find_best_paths(create_edges_df(spark, awkward_links, "chance"))
    assert_rows(paths_df, floyd_warshall(awkward_links))


def test_connected_components_handles_long_randomly_ordered_chain(spark, awkward_links):
    chain = Random(5).sample([f"n{i:03}" for i in range(300)], 300)
    edges = awkward_links | dict.fromkeys(pairwise(chain), 1.0)
    components_df = graphs.connected_components(create_edges_df(spark, edges, "weight"))
    assert_rows(
        components_df,
        [
            (node, min(component))
            for node, component in compute_reference_components(edges).items()
        ],
    )


def iter_valid_route_flights(flights):
    for row in flights:
        if None not in (row["origin"], row["dest"]) and row["origin"] != row["dest"]:
            yield (row["origin"], row["dest"]), row


def test_airport_importance(spark, history):
    flight_counts = Counter(
        route
        for route, row in iter_valid_route_flights(history.rows)
        if row["cancelled"] != 1
    )
    departures, arrivals = (
        Counter(route[i] for route in flight_counts.elements()) for i in (0, 1)
    )
    ranks = compute_reference_page_rank(flight_counts)
    expected = [
        (airport, departures[airport], arrivals[airport], rank)
        for airport, rank in ranks.items()
    ]
    assert_rows(queries.airport_importance(spark, history.folder), expected)


def test_route_network_components(spark, history):
    routes_by_month = defaultdict(set)
    for route, row in iter_valid_route_flights(history.rows):
        if row["fl_date"] and row["cancelled"] != 1:
            routes_by_month[row["fl_date"].year, row["fl_date"].month].add(route)
    expected = [
        (*month, airport, min(component), len(component))
        for month, routes in routes_by_month.items()
        for airport, component in compute_reference_components(routes).items()
    ]
    assert_rows(queries.route_network_components(spark, history.folder), expected)


def test_most_reliable_itineraries(spark, history):
    outcomes_by_route = defaultdict(list)
    for route, row in iter_valid_route_flights(history.rows):
        on_time = row["arr_delay"] is not None and -math.inf < row["arr_delay"] < 15
        outcomes_by_route[route].append(
            on_time and 1 not in (row["cancelled"], row["diverted"])
        )
    on_time_probs = {
        route: (sum(outcomes) + 1) / (len(outcomes) + 2)
        for route, outcomes in outcomes_by_route.items()
    }
    expected = [
        (*path, on_time_probs.get(path[:2])) for path in floyd_warshall(on_time_probs)
    ]
    assert_rows(queries.most_reliable_itineraries(spark, history.folder), expected)

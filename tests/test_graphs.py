"""Tests that compare the graph algorithms with reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path

import pytest

from ridemill.networks import queries
from ridemill.networks.sql import INTERZONE_TRIPS_SQL
from ridemill.operators import graphs
from ridemill.operators.communities import refine_communities
from ridemill.storage import new_scratch_path
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.tables import create_df


def reference_pagerank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    outflow = {
        node: sum(w for (src, _), w in weights.items() if src == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(scores[node] for node in nodes if not outflow[node]) / len(
            nodes
        )
        inflow = dict.fromkeys(nodes, dangling_share)
        for (src, dst), weight in weights.items():
            inflow[dst] += scores[src] * weight / outflow[src]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return scores


def modularity(weights, community):
    total_degree = 2 * sum(weights.values())
    internal_weight, degrees = 0, Counter()
    for (src, dst), weight in weights.items():
        internal_weight += 2 * weight * (community[src] == community[dst])
        degrees[community[src]] += weight
        degrees[community[dst]] += weight
    return internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    )


def assert_no_move_improves_modularity(weights, community):
    total_degree = 2 * sum(weights.values())
    link_weights = defaultdict(Counter)
    community_degrees = Counter()
    for (src, dst), weight in weights.items():
        for node, neighbour in ((src, dst), (dst, src)):
            link_weights[node][community[neighbour]] += weight
            community_degrees[community[node]] += weight
    for node, target in product(community, community_degrees):
        current = community[node]
        degree = link_weights[node].total()
        penalty = (
            degree
            * (community_degrees[target] - community_degrees[current] + degree)
            / total_degree
        )
        gain = (
            2
            * (link_weights[node][target] - link_weights[node][current] - penalty)
            / total_degree
        )
        assert target == current or gain <= 1e-4


@pytest.mark.parametrize("iterations", [3, 20])
def test_pagerank_matches_reference_and_keeps_only_last_checkpoint(spark, iterations):
    networks = {
        "with a sink": {(1, 2): 3, (1, 3): 1, (2, 3): 2, (3, 4): 5, (2, 1): 1},
        "without a sink": {(1, 2): 1, (2, 3): 4, (3, 2): 1},
        "with a huge id": {(2**62 + 1, 1): 1},
    }
    rows = [
        (name, *edge, w)
        for name, weights in networks.items()
        for edge, w in weights.items()
    ]
    edges = create_df(
        spark, "graph string, src bigint, dst bigint, weight bigint", rows
    )
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("*"))
    scores = graphs.pagerank(edges, ["graph"], iterations)
    assert len(set(scratch_dir.glob("*")) - paths_before) == 1
    expected = [
        (name, *score)
        for name, weights in networks.items()
        for score in reference_pagerank(weights, iterations).items()
    ]
    assert_same_rows(scores.collect(), expected)


def test_shortest_paths_match_floyd_warshall(spark):
    rng = random.Random(4)
    lengths = dict.fromkeys(pairwise(range(12)), 1) | {(20, 21): 0}
    lengths |= {tuple(rng.sample(range(8), 2)): rng.randrange(1, 6) for _ in range(10)}
    min_costs = {edge: (length, 1) for edge, length in lengths.items()}
    for via, src, dst in product(range(22), repeat=3):
        if src != dst and (src, via) in min_costs and (via, dst) in min_costs:
            cost = tuple(map(sum, zip(min_costs[src, via], min_costs[via, dst])))
            min_costs[src, dst] = min(cost, min_costs.get((src, dst), cost))
    rows = [(*edge, length) for edge, length in lengths.items()]
    paths = graphs.shortest_paths(
        create_df(spark, "src bigint, dst bigint, length bigint", rows)
    )
    assert_same_rows(
        paths.collect(), [(*edge, *cost) for edge, cost in min_costs.items()]
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    rows = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(500, 560)),
        (7, 7),
        (8, None),
    ]
    components = graphs.connected_components(
        create_df(spark, "src bigint, dst bigint", rows)
    )
    expected = [(node, 100) for node in range(101, 160)]
    expected += [(node, 500) for node in [*range(501, 560), 900]]
    assert_same_rows(components.collect(), expected)


def test_refine_communities_recovers_planted_partition_from_poor_seeds(spark):
    weights = {
        (a, b): 10 if a // 5 == b // 5 else 1 for a, b in combinations(range(15), 2)
    }
    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges = graphs.add_reverse_edges(
        create_df(spark, "src bigint, dst bigint, weight bigint", rows)
    )
    seeds = create_df(
        spark, "node bigint, community int", [(n, (n + 2) // 5 % 3) for n in range(15)]
    )
    community = {
        row.node: row.community for row in refine_communities(edges, seeds).collect()
    }
    assert (
        len(set(community.values()))
        == len({(n // 5, c) for n, c in community.items()})
        == 3
    )


def test_zone_communities_are_locally_optimal_with_at_least_borough_modularity(
    spark, data_dir
):
    endpoints_sql = "least(src, dst), greatest(src, dst)"
    edges_sql = (
        f"SELECT {endpoints_sql}, count(*) FROM ({INTERZONE_TRIPS_SQL}) GROUP BY ALL"
    )
    weights = {
        (src, dst): trips for src, dst, trips in fetch_sql_rows(data_dir, edges_sql)
    }
    boroughs = dict(
        fetch_sql_rows(data_dir, "SELECT locationid, borough FROM zone_lookup")
    )

    rows = queries.zone_communities(spark, data_dir).collect()
    community = {row.locationid: row.community for row in rows}

    assert set(community) == {zone for pair in weights for zone in pair}
    assert sum(row.trips for row in rows) == 2 * sum(weights.values())
    assert all(community[label] == label <= zone for zone, label in community.items())
    assert modularity(weights, community) >= modularity(weights, boroughs)
    assert_no_move_improves_modularity(weights, community)

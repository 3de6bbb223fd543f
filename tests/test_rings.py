"""Tests for wallet rings against plain Python, using a chain, a star and a high-degree wallet."""

import random
from collections import defaultdict
from statistics import fmean

import pytest

from podium.operators import graph, joins
from podium.plans import rings
from tests.support import MID_CONTEST, make_df, rows

DENIED_USER_IDS = {"chain0", "chain10", "crowd7", "alone"}


@pytest.fixture
def links():
    rng = random.Random(7)
    chain_edges = [
        (f"chain{n + offset}", f"c{n}") for n in range(14) for offset in (0, 1)
    ]
    shared_wallet_edges = [(f"crowd{n}", "custody") for n in range(60)]
    star_edges = [(user, f"s{n}") for n in range(12) for user in ("centre", f"leaf{n}")]
    random_edges = [
        (f"crowd{rng.randrange(90)}", f"w{rng.randrange(40)}") for _ in range(50)
    ]
    return [
        *chain_edges,
        *shared_wallet_edges,
        *star_edges,
        *random_edges,
        ("alone", "own"),
        ("alone", "own"),
    ]


@pytest.fixture(params=["as if small", "as if large"])
def folder(request, write_tables, links, monkeypatch):
    if request.param == "as if large":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    removed_links = [("chain0", ""), ("centre", ""), ("nobody", None)]
    link_rows = [
        (n, user, wallet, MID_CONTEST)
        for n, (user, wallet) in enumerate(links + removed_links)
    ]
    return write_tables(
        wallet_links=link_rows,
        deny_list=[(user,) for user in [*DENIED_USER_IDS, "nobody"]],
    )


def get_shortest_distances(source, links):
    distances, hops = {source: 0}, 0
    while hops in distances.values():
        hops += 1
        wallets = {wallet for user, wallet in links if user in distances}
        distances = {
            user: hops for user, wallet in links if wallet in wallets
        } | distances
    return distances


def test_wallet_rings_match_python_reference(spark, folder, links):
    expected = []
    for user in sorted(dict(links)):
        ring = get_shortest_distances(user, links).keys()
        wallets = {wallet for member, wallet in links if member in ring}
        expected.append(
            (user, min(ring), len(ring), len(wallets), len(ring & DENIED_USER_IDS))
        )
    assert rows(rings.wallet_rings(spark, folder)) == expected


def test_deny_link_distance_breaks_ties_by_smallest_source_id(spark, folder, links):
    candidates_by_user = defaultdict(list)
    for source in DENIED_USER_IDS:
        for user, hops in get_shortest_distances(source, links).items():
            candidates_by_user[user].append((hops, source))
    expected = sorted(
        (user, *min(candidates)) for user, candidates in candidates_by_user.items()
    )
    assert ("chain5", 5, "chain0") in expected
    assert rows(rings.deny_link_distance(spark, folder)) == expected


def test_risk_propagation_matches_python_reference(spark, folder, links):
    edges = set(links)
    user_risk = {user: float(user in DENIED_USER_IDS) for user, _ in edges}
    for _ in range(10):
        wallet_risk = {
            wallet: fmean(user_risk[u] for u, w in edges if w == wallet)
            for _, wallet in edges
        }
        for user in user_risk.keys() - DENIED_USER_IDS:
            user_risk[user] = 0.85 * fmean(
                wallet_risk[w] for u, w in edges if u == user
            )
    actual = dict(rows(rings.deny_risk_spread(spark, folder).drop("denied")))
    assert actual == pytest.approx(user_risk, rel=1e-12, abs=0)


def test_long_chain_of_sequential_ids_is_one_component(spark):
    edges_df = make_df(spark, "a int, b int", [(n, n + 1) for n in range(500)])
    component_sizes_df = (
        graph.connected_components(edges_df).groupBy("component").count()
    )
    assert rows(component_sizes_df.select("count")) == [(501,)]


def test_deny_link_distance_has_no_hop_limit(spark, write_tables, monkeypatch):
    calls, original_doubled = [], graph._doubled
    monkeypatch.setattr(
        graph, "_doubled", lambda edges: calls.append(edges) or original_doubled(edges)
    )
    link_rows = [
        (2 * n + offset, str(n + offset), f"w{n}", MID_CONTEST)
        for n in range(300)
        for offset in (0, 1)
    ]
    folder = write_tables(wallet_links=link_rows, deny_list=[("0",), ("300",)])
    expected = [
        (str(n), min(n, 300 - n), "0" if n <= 150 else "300") for n in range(301)
    ]
    assert rows(rings.deny_link_distance(spark, folder)) == sorted(expected)
    assert len(calls) < 10

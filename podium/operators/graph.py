"""Graph operations on players who share payout addresses.

The graph is bipartite (player to wallet), so a wallet with n players needs n rows rather than
n squared. Aggregations over a wallet are minimums or sums, which are partially aggregated before
the shuffle, and joins on a player or a wallet are salted where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.eligibility import flag_members
from podium.operators.joins import SaltedRows
from podium.sources.scratch import pin, stage

# How often the iterative algorithms truncate lineage and reset Spark's size estimates.
_JOINS_PER_PLAN = 10
_PASSES_PER_STAGE = 4
_STEPS_PER_PASS = 6


def build_wallet_edges(wallet_links: DataFrame) -> DataFrame:
    """Return one edge per distinct player-wallet pair that was ever linked.

    Each edge includes the wallet's player count (``wallet_players``) and smallest id (``hub``).
    """
    return _with_hubs(
        wallet_links.filter("wallet != ''").select("user_id", "wallet").distinct()
    )


def find_player_rings(edges: DataFrame) -> DataFrame:
    """Label every player who shares a wallet with their connected component, as ``ring``.

    The label is the id of one of the ring's players.
    """
    hub_edges = edges.filter("user_id != hub").select("user_id", "hub")
    return connected_components(hub_edges).toDF("user_id", "ring")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for an undirected two-column edge list without self-loops.

    Each pass contracts every node into the minimum of itself and its neighbours, ordered by id in
    the first pass and by a reseeded hash afterwards. This shrinks both chains and stars by a
    constant factor, so the number of passes is logarithmic and each one processes fewer rows.
    """
    edges = pin(pairs.toDF("a", "b"))
    contractions = []
    while num_edges := edges.count():
        parents = pin(_select_parents(edges, seed=len(contractions)))
        contractions.append((parents, 2 * num_edges))
        for endpoint in ("a", "b"):
            salted = SaltedRows(edges, endpoint, most_rows=num_edges)
            edges = salted.join(
                parents.toDF(endpoint, f"new_{endpoint}"), most_rows=2 * num_edges
            )
        edges = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        truncate_lineage = pin if len(contractions) % _PASSES_PER_STAGE else stage
        edges = truncate_lineage(edges.filter("a != b").distinct())

    labels = edges.toDF("node", "component")
    max_labels = 0
    for iteration, (parents, max_nodes) in enumerate(reversed(contractions), 1):
        by_parent = SaltedRows(parents, "parent", most_rows=max_nodes)
        joined = by_parent.join(
            labels.toDF("parent", "root"), "left", most_rows=max_labels
        )
        labels = joined.selectExpr("node", "coalesce(root, parent) AS component")
        max_labels = max_nodes
        if iteration % _JOINS_PER_PLAN == 0:
            labels = stage(labels)
    return labels


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for every reachable player.

    This is a multi-source shortest-path search, with ties broken by the smallest source id. Each
    pass runs several relaxation steps from the nodes whose distance just improved, then prunes the
    arcs of settled nodes. It also adds shortcuts along chains, doubling their length each time, so
    a chain needs only a logarithmic number of passes.
    """
    edges = pin(edges)
    shared = edges.filter("wallet_players > 1")
    arcs = stage(
        _build_directed_edges(
            shared.selectExpr("'p' || user_id AS a", "'w' || wallet AS b")
        )
    )
    linked_sources = sources.join(edges, "user_id", "left_semi")
    initial_best = "named_struct('distance', 0L, 'source', user_id) AS best"
    state = stage(
        linked_sources.selectExpr(
            "'p' || user_id AS node", initial_best, "true AS changed"
        )
    )

    max_arc_length = 1
    while (
        min_dist := state.filter("changed").agg(F.min("best.distance")).first()[0]
    ) is not None:
        if min_dist:
            settled = state.filter(F.col("best.distance") < min_dist)
            shortcuts = _doubled(arcs.filter(F.col("length") == max_arc_length))
            arcs = stage(
                SaltedRows(arcs, "node").join(settled, "left_anti").union(shortcuts)
            )
            max_arc_length = min(2 * max_arc_length, 2**62)
        by_node = SaltedRows(arcs, "node")
        frontier = state.filter("changed").select("node", "best")
        reached = frontier.limit(0)
        for _ in range(_STEPS_PER_PASS):
            candidate = F.col("best").withField(
                "distance", F.expr("best.distance + length")
            )
            by_head = by_node.join(frontier.hint("shuffle_hash")).groupBy(
                F.col("head").alias("node")
            )
            frontier = by_head.agg(F.min(candidate).alias("best"))
            reached = reached.union(frontier)
        grouped = reached.unionByName(
            state.withColumn("was", F.col("best")), True
        ).groupBy("node")
        changed = F.expr("min(best) IS DISTINCT FROM min(was) AS changed")
        state = stage(grouped.agg(F.min("best").alias("best"), changed))
    players = state.filter(F.col("node").startswith("p"))
    hops = "int(best.distance div 2) AS hops"
    return players.selectExpr("substring(node, 2) AS user_id", hops, "best.source")


def propagate_risk(
    edges: DataFrame, denied: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return every player's ``risk`` after ``steps`` iterations of propagation.

    The ``denied`` ids are fixed at 1 and all others start at 0. In each iteration, a wallet's risk
    is the mean risk of its players, and a player's risk is ``damping`` times the mean risk of their
    wallets. Only non-zero risks are carried between iterations.
    """
    edges = pin(edges)
    wallet_counts = edges.groupBy("user_id").agg(F.count("*").alias("wallets"))
    players = pin(flag_members(wallet_counts, denied, "denied"))
    weighted_edges = stage(SaltedRows(edges.drop("hub"), "user_id").join(players))
    denied_shares = weighted_edges.filter("denied").selectExpr(
        "wallet", "1 / wallet_players AS share"
    )
    allowed_edges = weighted_edges.filter("NOT denied")
    by_player = SaltedRows(allowed_edges, "user_id")
    by_wallet = SaltedRows(allowed_edges, "wallet")

    wallet_mean = F.sum("share").alias("value")
    player_mean = (damping * F.expr("sum(value / wallets)")).alias("risk")
    shares = denied_shares
    risks = players.selectExpr("user_id", "0D AS risk")
    for step in range(1, steps + 1):
        wallet_risks = shares.groupBy("wallet").agg(wallet_mean)
        risks = by_wallet.join(wallet_risks).groupBy("user_id").agg(player_mean)
        if 2 * step % _JOINS_PER_PLAN == 0:
            risks = pin(risks)
        propagated = by_player.join(risks).selectExpr(
            "wallet", "risk / wallet_players AS share"
        )
        shares = denied_shares.unionByName(propagated)
    final_risk = "if(denied, 1, coalesce(risk, 0)) AS risk"
    return players.join(risks, "user_id", "left").selectExpr(
        "user_id", "denied", final_risk
    )


def _with_hubs(pairs: DataFrame) -> DataFrame:
    pairs = pin(pairs)
    wallet_stats = pairs.groupBy("wallet").agg(
        F.count("*").alias("wallet_players"), F.min("user_id").alias("hub")
    )
    return SaltedRows(pairs, "wallet").join(wallet_stats)


def _build_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two arcs from ``node`` to ``head``, with ``first`` as the first hop.

    If the head has exactly one other neighbour, ``onward`` holds it as the chain's next node.
    """
    arcs = pairs.selectExpr("stack(2, a, b, b, a) AS (node, head)")
    aggs = (
        F.expr("min(node) AS a"),
        F.expr("max(node) AS b"),
        F.expr("count(*) AS neighbours"),
    )
    chain_nodes = arcs.groupBy("head").agg(*aggs).filter("neighbours = 2")
    next_hops = chain_nodes.selectExpr("head", "stack(2, a, b, b, a) AS (node, onward)")
    joined = arcs.join(next_hops, ["node", "head"], "left")
    return joined.selectExpr("node", "head AS first", "head", "onward", "1L AS length")


def _doubled(arcs: DataFrame) -> DataFrame:
    """Build shortcuts by joining each arc to the next arc of the same length in its chain."""
    prefixes = arcs.selectExpr(
        "node AS start", "first AS via", "head AS node", "onward AS first"
    )
    joined = prefixes.join(arcs, ["node", "first"]).filter("start != head")
    return joined.selectExpr(
        "start node", "via first", "head", "onward", "2 * length AS length"
    )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    priority = f"xxhash64({seed}, {{}})".format if seed else str
    parent_expr = f"if({priority('a')} < {priority('b')}, a, b) AS parent"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", parent_expr)
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(parent, {priority('parent')}) AS parent")
    )

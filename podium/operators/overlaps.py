"""Exact set-similarity join for players who share at least half of their active minutes.

The first common minute of such a pair must fall in the first half of both players' sorted minutes
(prefix filtering). Time is split into blocks, and each player is replicated to every block that
their prefix touches, with their minutes from that block onward. A task then compares the players
in a block who share several of their rarest minutes. It returns one row per player, so pairs are
never materialized outside the task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.joins import get_shuffle_partitions

# Each task processes two tiles. Larger blocks are split into tiles that are compared pairwise.
MINUTES_PER_TILE = 2_000_000

_CO_OCCURRENCES_PER_STEP = 2**16


def find_overlapping_players(
    activity: DataFrame, min_overlap: int, tile_minutes: int = MINUTES_PER_TILE
) -> DataFrame:
    """Find players who share at least ``min_overlap`` minutes and at least half of their minutes.

    ``activity`` has one row per ``user_id`` with their sorted distinct ``minutes``, and is read
    twice. The output rows (``user_id``, ``partner``, ``n``) have the same connected components as
    the overlap graph, but a ``partner`` may be the same player or only transitively connected. A
    player's maximum ``n`` is the size of their largest qualifying overlap.
    """
    blocked = _assign_blocks(activity, min_overlap)
    num_tiles = F.ceil(F.sum(F.size("minutes")) / tile_minutes).alias("tiles")
    large_blocks = blocked.groupBy("level", "block").agg(num_tiles).filter("tiles > 2")
    tiled = blocked.join(F.broadcast(large_blocks), ["level", "block"], "left").fillna(
        {"tiles": 2}
    )
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("user_id"), "tiles"))
    group_keys = ("level", "block", "low", "high")
    return (
        tiled.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
        .filter("other != tile")
        .selectExpr(
            *blocked.columns,
            "least(tile, other) AS low",
            "greatest(tile, other) AS high",
        )
        .repartition(get_shuffle_partitions(activity), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(_make_compare_fn(), "user_id string, partner string, n int")
    )


def _assign_blocks(activity: DataFrame, min_overlap: int) -> DataFrame:
    """Return one row per ``block`` that could contain a player's first minute with a partner.

    Players with more minutes use a higher ``level`` with wider blocks, which keeps replication low.
    A pair is compared at the level of the player with fewer minutes, flagged as ``host``.
    """

    def level_sql(size_col: str) -> str:
        return f"greatest((length(bin({size_col})) - 1) div 2, 2)"

    required_overlap = f"greatest({min_overlap}, int(ceil(size(minutes) / 2))) AS need"
    levels = f"explode(sequence({level_sql('need')}, {level_sql('total')})) AS level"
    prefix = "slice(minutes, 1, total - need + 1)"
    blocks = f"transform({prefix}, m -> shiftright(m, int(4 * level - 2))) AS blocks"
    suffix = "slice(minutes, int(array_position(blocks, block)), total) AS minutes"
    is_host = f"level = {level_sql('total')} AS host"
    return (
        activity.selectExpr(
            "user_id", "minutes", "size(minutes) AS total", required_overlap
        )
        .filter("total >= need")
        .selectExpr("*", levels)
        .selectExpr("*", blocks)
        .selectExpr("*", "explode(array_distinct(blocks)) AS block")
        .selectExpr("level", "block", "user_id", "total", "need", is_host, suffix)
    )


def _make_compare_fn() -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function as a closure, so executors do not need this package."""

    def concat_ranges(starts, lengths):
        return np.repeat(starts - lengths.cumsum() + lengths, lengths) + np.arange(
            lengths.sum()
        )

    def iter_candidates(row_ids, codes, totals, min_matches):
        """Yield batches of pairs with ``min_matches`` shared codes and totals within a factor of 2."""
        num_rows = len(totals)
        order = np.argsort(codes * num_rows + row_ids)
        postings = row_ids[order]
        keys = codes[order] * num_rows
        upper_bounds = np.searchsorted(totals, 2 * totals, "right")
        starts = np.empty_like(order)
        ends = np.empty_like(order)
        starts[order] = np.arange(1, len(order) + 1)
        ends[order] = np.searchsorted(keys + postings, keys + upper_bounds[postings])
        lengths = ends - starts
        offsets = np.searchsorted(row_ids, np.arange(num_rows))
        batch_ids = (lengths.cumsum() - lengths)[offsets] // _CO_OCCURRENCES_PER_STEP
        for start, end in pairwise(
            [*offsets[np.diff(batch_ids, prepend=-1) > 0], len(row_ids)]
        ):
            batch = slice(start, end)
            pair_keys = (row_ids[batch] << 32).repeat(lengths[batch])
            pair_keys |= postings[concat_ranges(starts[batch], lengths[batch])]
            pair_keys.sort()
            # In sorted order, a key repeats `lag` positions later only if it occurs over `lag` times.
            lag = min_matches[row_ids[start]] - 1
            shifted = pair_keys[lag:]
            pairs, counts = np.unique(
                shifted[shifted == pair_keys[: len(shifted)]], return_counts=True
            )
            a, b = np.divmod(pairs, 2**32)
            if (is_candidate := counts + lag >= min_matches[b]).any():
                yield a[is_candidate], b[is_candidate]

    def union_components(labels, a, b):
        while (is_disjoint := labels[a] != labels[b]).any():
            a = labels[a[is_disjoint]]
            b = labels[b[is_disjoint]]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while ((parent_labels := labels[labels]) != labels).any():
                labels = parent_labels
        return labels

    def compare_players(table):
        table = table.sort_by("total")
        totals, required, is_host = (
            table[name].to_numpy() for name in ("total", "need", "host")
        )
        minutes = table["minutes"].combine_chunks()
        row_ids = minutes.value_parent_indices().to_numpy()
        lengths = minutes.value_lengths().to_numpy()
        codes = minutes.flatten().dictionary_encode().indices.to_numpy()
        keys = np.sort(row_ids << 32 | np.bincount(codes).argsort().argsort()[codes])
        codes = keys % 2**32
        offsets = lengths.cumsum() - lengths

        # Prefix filter: after dropping each player's `required // 2` most frequent minutes, a
        # matching pair must still share the rest of the required overlap.
        prefix = concat_ranges(offsets, lengths - required // 2)
        labels = np.arange(len(table))
        max_overlap = np.zeros(len(table), np.int32)
        for a, b in iter_candidates(
            row_ids[prefix], codes[prefix], totals, required - required // 2
        ):
            a, b = a[is_host[a]], b[is_host[a]]
            probes = (b << 32).repeat(lengths[a]) | codes[
                concat_ranges(offsets[a], lengths[a])
            ]
            is_shared = keys.take(np.searchsorted(keys, probes), mode="clip") == probes
            overlap = np.add.reduceat(
                is_shared, lengths[a].cumsum() - lengths[a], dtype=np.int32
            )
            is_match = overlap >= required[b]
            for side in (a, b):
                np.maximum.at(max_overlap, side[is_match], overlap[is_match])
            labels = union_components(labels, a[is_match], b[is_match])

        matched = np.flatnonzero(max_overlap)
        labels = np.unique(labels[matched], return_inverse=True)[1]
        user_ids = table["user_id"].take(matched)
        result = pa.table(
            {"user_id": user_ids, "group": labels, "n": max_overlap[matched]}
        )
        min_ids = result.group_by("group", use_threads=False).aggregate(
            [("user_id", "min")]
        )
        return result.set_column(
            1, "partner", min_ids.sort_by("group")["user_id_min"].take(labels)
        )

    return compare_players

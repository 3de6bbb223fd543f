"""Discovery detects each injected anomaly pattern without flagging similar legitimate activity."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest

from podium.operators.overlaps import MINUTES_PER_TILE, find_overlapping_players
from podium.plans.discovery import (
    Thresholds,
    build_action_chunks,
    detect_lockstep_players,
    unusual_play_discovery,
)
from podium.plans.leaderboard_sql import DENIED_CTE
from tests.support import (
    CLAIM,
    DRAW,
    MID_CONTEST,
    UNLOCK,
    after_mid_contest,
    data_dir,
    event,
    make_df,
    rows,
    run_duckdb_sql,
)


def test_detects_injected_patterns_without_false_positives(
    spark, write_tables, many_tasks
):
    rng = random.Random(10)
    events = [event(None, CLAIM, None), event("x", None, None, at=None)]

    def random_event_names(size):
        return rng.choices([CLAIM, DRAW, UNLOCK, "Open", "Close"], k=size)

    def random_event_times(size):
        intervals = (rng.expovariate(1 / 90) for _ in range(size - 1))
        return list(accumulate(intervals, initial=rng.randrange(10**8)))

    def add_events(user, offsets, names=None):
        for offset, name in zip(offsets, names or random_event_names(len(offsets))):
            copies = rng.choice([1, 2])
            events.extend(
                [event(user, name, None, at=after_mid_contest(seconds=offset))] * copies
            )

    for i in range(30):
        add_events(f"person{i}", random_event_times(30))
    for user, gap_count in {"timer": 10, "known timer": 10, "too brief": 9}.items():
        add_events(user, [-500, *accumulate(([5, 6] * 5)[:gap_count], initial=0), 900])
    add_events("owl", [3600 * hour + hour % 2 * 2000 for hour in range(23)])

    # The script starts at a different offset for each bot, and for one it crosses a chunk boundary.
    script = random_event_names(30)
    for prefix_length in (0, 3, 490):
        names = (
            random_event_names(prefix_length)
            + script
            + random_event_names(prefix_length % 7)
        )
        add_events(f"bot{prefix_length}", random_event_times(len(names)), names)
    for suffix in ("1", "2"):
        add_events(
            f"claimer{suffix}", random_event_times(40), [CLAIM, CLAIM, CLAIM, DRAW] * 10
        )

    lockstep_minutes = rng.sample(range(10**5), 20)
    announcement_minutes = rng.sample(range(10**5), 13)
    for suffix in range(3):
        active_minutes = rng.sample(lockstep_minutes, 17) + rng.sample(range(10**5), 4)
        add_events(
            f"step{suffix}",
            [60 * minute + rng.randrange(60) for minute in active_minutes],
        )
    for i in range(15):
        add_events(
            f"fan{i}",
            [60 * minute for minute in announcement_minutes + random_event_times(17)],
        )

    signups = {
        "farm1": after_mid_contest(),
        "farm2": after_mid_contest(hours=9),
        "farm3": after_mid_contest(hours=168),
        "anon": None,
    }
    signups |= {
        "kin1": after_mid_contest(),
        "kin2": after_mid_contest(),
        "kin3": after_mid_contest(hours=168, seconds=1),
    }
    links = [(user, "kin" if "kin" in user else "farm") for user in signups]
    folder = write_tables(
        game_events=[row for row in events if row[0] % 3],
        practice_events=[row for row in events if not row[0] % 3],
        player_accounts=[
            (user, None, signup_time) for user, signup_time in signups.items()
        ],
        wallet_links=[
            (link_id, *link, MID_CONTEST) for link_id, link in enumerate(links)
        ],
        deny_list=[("known timer",), ("farm3",)],
    )
    groups = defaultdict(list)
    for pattern, user, group, evidence in rows(unusual_play_discovery(spark, folder)):
        groups[pattern, group].append(user)
        assert group and evidence
    assert [(pattern, users) for (pattern, _), users in groups.items()] == [
        ("lockstep", ["step0", "step1", "step2"]),
        ("shared_script", ["bot0", "bot3", "bot490"]),
        ("signup_batch", ["farm1", "farm2"]),
        ("sleepless", ["owl"]),
        ("timer", ["timer"]),
    ]


def test_detects_lockstep_players_in_skewed_buckets(spark, many_tasks):
    rng = random.Random(3)
    unused_minutes = iter(rng.sample(range(10**6), 10**5))

    def take_unused_minutes(size):
        return [next(unused_minutes) for _ in range(size)]

    # Announcements alone fall one short of half of a fan's active minutes. Each leader shares one
    # more minute with eight fans, so most of their overlap is in the hot buckets all players share.
    announcement_minutes = take_unused_minutes(13)
    minutes_by_user = {
        f"fan{i}": announcement_minutes + take_unused_minutes(15) for i in range(2_000)
    }
    expected = set()
    for i in range(10):
        followers = [f"fan{8 * i + j}" for j in range(8)]
        minutes_by_user[f"leader{i}"] = announcement_minutes + [
            minutes_by_user[fan][-1] for fan in followers
        ]
        expected |= {f"leader{i}", *followers}
    activity_rows = [
        (user, minute)
        for user, minutes in minutes_by_user.items()
        for minute in minutes
    ]
    actions_df = make_df(spark, "user_id string, minute bigint", activity_rows)
    actions_df = actions_df.selectExpr(
        "user_id", "timestamp_seconds(60 * minute) AS created_at"
    )

    users, groups, _ = zip(*rows(detect_lockstep_players(actions_df, Thresholds())))
    assert len(users) == len(expected) and set(users) == expected
    assert len(set(groups)) == 1


def find_connected_groups(pairs):
    groups = {}
    for a, b in pairs:
        merged = frozenset({a, b, *groups.get(a, ()), *groups.get(b, ())})
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


@pytest.mark.parametrize("tile_minutes", [MINUTES_PER_TILE, 1_500])
def test_overlaps_match_pairwise_comparison(spark, tile_minutes):
    rng, minutes_by_user = random.Random(4), {}
    for i in range(150):
        size = rng.choice([12, 13, 24, 25, 40, 63, 64, 100, 127, 255, 256, 400])
        start = rng.randrange(-3_000, 3_000)
        pool = rng.sample(range(start, start + rng.choice([2, 20]) * size), 2 * size)
        overlap_size = max(12, -(-size // 2)) - rng.randrange(2)
        minutes_by_user[f"a{i}"] = set(pool[:size])
        minutes_by_user[f"b{i}"] = set(
            pool[size - overlap_size :][: rng.randint(overlap_size, size)]
        )
    pairs, max_overlaps = [], Counter()
    for (a, minutes_a), (b, minutes_b) in combinations(minutes_by_user.items(), 2):
        if 2 * len(minutes_a & minutes_b) >= max(24, len(minutes_a), len(minutes_b)):
            pairs.append((a, b))
            max_overlaps |= Counter(dict.fromkeys((a, b), len(minutes_a & minutes_b)))

    activity_rows = [
        (user, sorted(minutes)) for user, minutes in minutes_by_user.items()
    ]
    activity_df = make_df(spark, "user_id string, minutes array<bigint>", activity_rows)
    actual = rows(
        find_overlapping_players(activity_df, 12, tile_minutes).select(
            "user_id", "n", "partner"
        )
    )
    assert {user: n for user, n, _ in actual} == max_overlaps and 100 < len(
        max_overlaps
    ) < 250
    assert find_connected_groups(
        (user, partner) for user, _, partner in actual
    ) == find_connected_groups(pairs)


def test_action_chunks_do_not_depend_on_long_history_threshold(spark, many_tasks):
    events = [
        event("busy", f"Name{n % 7}", None, at=after_mid_contest(seconds=n // 2))
        for n in range(1_010)
    ]
    events_df = make_df(
        spark, "game_events", [*events, *events[:30], event("busy", None, None)]
    )
    long_history_chunks, regular_chunks = (
        rows(build_action_chunks(events_df, 19, 11, threshold))
        for threshold in (1, 10**6)
    )
    assert long_history_chunks == regular_chunks and [
        len(times) for _, times, _ in regular_chunks
    ] == [519, 510, 10]


def brute_force_findings(folder):
    """Return the active player count and non-denied players' timer, script and lockstep findings."""
    events_sql = "FROM game_events UNION FROM practice_events"
    columns = "user_id, epoch_us(created_at), event_id, event_name"
    histories, users_by_sequence, minutes_by_user, findings = (
        defaultdict(list),
        defaultdict(set),
        {},
        set(),
    )
    for user, *action in rows(
        run_duckdb_sql(f"SELECT {columns} FROM ({events_sql})", folder).drop_null()
    ):
        histories[user].append(action)
    for user, history in histories.items():
        times, _, names = zip(*history)
        gaps = [later - earlier for earlier, later in pairwise(times)]
        gap_windows = (gaps[start : start + 10] for start in range(len(gaps) - 9))
        if any(0 < 5 * max(window) <= 6 * min(window) for window in gap_windows):
            findings.add(("timer", user))
        for sequence in (names[start : start + 20] for start in range(len(names) - 19)):
            if max(Counter(sequence).values()) <= 10:
                users_by_sequence[sequence].add(user)
        if len(active_minutes := {time // 60_000_000 for time in times}) >= 12:
            minutes_by_user[user] = active_minutes
    findings |= {
        ("shared_script", user)
        for ids in users_by_sequence.values()
        if len(ids) > 1
        for user in ids
    }
    for (a, minutes_a), (b, minutes_b) in combinations(minutes_by_user.items(), 2):
        if 2 * len(minutes_a & minutes_b) >= max(24, len(minutes_a), len(minutes_b)):
            findings |= {("lockstep", a), ("lockstep", b)}
    denied_users = {
        user
        for (user,) in rows(run_duckdb_sql(f"WITH {DENIED_CTE} FROM denied", folder))
    }
    return len(histories), {
        finding for finding in findings if finding[1] not in denied_users
    }


def test_sample_data_findings_match_brute_force_search(spark):
    player_count, expected = brute_force_findings(data_dir("sf0.01"))
    actual = {
        row[:2] for row in rows(unusual_play_discovery(spark, data_dir("sf0.01")))
    }
    for pattern in ("timer", "shared_script", "lockstep"):
        actual_matches, expected_matches = (
            {row for row in findings if row[0] == pattern}
            for findings in (actual, expected)
        )
        assert (
            actual_matches <= expected_matches
            and len(actual_matches) >= 0.98 * len(expected_matches) > 0
        )
    assert sum(pattern == "sleepless" for pattern, _ in actual) < 0.01 * player_count

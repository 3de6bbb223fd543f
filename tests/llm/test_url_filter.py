"""Test point-in-time URL filtering against a per-capture replay of the list changelog."""

from random import Random

import pytest

from podium.llm.url_filter import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from podium.llm.urls import url_key
from tests.llm.support import with_clashing_columns
from tests.support import after_mid_contest, evaluate, make_df, rows


def day(offset):
    return None if offset is None else after_mid_contest(days=offset)


def make_entries_df(spark, values):
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    return with_clashing_columns(
        make_df(spark, schema, [(*v[:3], day(v[3])) for v in values])
    )


def captures(spark, values):
    schema = "page_id bigint, url string, fetched_at timestamp"
    return with_clashing_columns(
        make_df(spark, schema, [(*v[:2], day(v[2])) for v in values])
    )


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("remove", 4),
    ]
    changelog += [("add", 5), ("remove", 6), ("add", 6), ("rename", 7), (None, 8)]
    invalid = [
        (None, "a.test", "add", 1),
        ("spam", None, "add", 1),
        ("spam", "/path", "add", 1),
    ]
    entries_df = make_entries_df(
        spark, [("spam", "HTTP://A.Test./", *entry) for entry in changelog] + invalid
    )
    assert rows(build_validity_intervals(entries_df)) == [
        ("spam", "a.test", day(1), day(3)),
        ("spam", "a.test", day(5), None),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("spam", "bad.test", "add", 1),
        ("spam", "bad.test", "remove", 5),
        ("fine", "bad.test/docs", "add", None),
        ("spam", "bad.test/docs/ads", "add", 2),
        ("fine", "bad.test/docs/ads", "add", 2),
    ]
    blocked = [
        (1, "http://user@WWW.Bad.test:8080/x?y#z", 1),
        (2, "bad.test/docsy", 4),
        (3, "https://bad.test//docs/ads/" + "deep/" * 20_000, None),
        (None, "http://bad.test", 2),
    ]
    allowed = [
        (4, "http://bad.test", 5),
        (5, "http://bad.test", 0),
        (6, "http://notbad.test", 2),
    ]
    allowed += [
        (7, "http://bad.test/docs/a", 2),
        (8, "http://bad.test@ok.test/bad.test", 2),
    ]
    allowed += [
        (9, None, 2),
        (9, None, 2),
        (None, "", None),
        (10, "http://bad.test", None),
    ]
    filter_args = (
        captures(spark, blocked + allowed),
        make_entries_df(spark, entries),
        ["fine"],
    )
    assert rows(drop_blocked(*filter_args)) == rows(captures(spark, allowed))

    results = {row[0]: row[3:] for row in rows(classify_captures(*filter_args))}
    assert results[1] == (True, "spam", "bad.test", day(1), day(5), ["spam"])
    assert results[3] == (
        True,
        "spam",
        "bad.test/docs/ads",
        day(2),
        None,
        ["fine", "spam"],
    )
    assert results[9] == (False, None, None, None, None, [])


def test_skewed_host_with_long_history_matches_changelog_replay(spark, many_tasks):
    rng = Random(1)
    hosts = ["busy.test"] * 6 + ["a.test", "b.test", "x.busy.test"]
    changelog = [
        (rng.choice("pq"), rng.choice(hosts), action, rng.randrange(200))
        for action in ["add", "remove"] * 200
    ]
    capture_rows = [(n, rng.choice(hosts), rng.randrange(200)) for n in range(1_500)]

    def get_active_lists(host, as_of):
        state = {}
        for name, pattern, action, effective_at in sorted(
            changelog, key=lambda e: (e[3], e[2] == "add")
        ):
            if effective_at <= as_of and f".{host}".endswith(f".{pattern}"):
                state[name, pattern] = action
        return sorted({name for (name, _), action in state.items() if action == "add"})

    classified_df = classify_captures(
        captures(spark, capture_rows), make_entries_df(spark, changelog)
    )
    expected = [
        (n, get_active_lists(host, as_of), bool(get_active_lists(host, as_of)))
        for n, host, as_of in capture_rows
    ]
    assert rows(classified_df.select("page_id", "active_lists", "blocked")) == expected


def test_handles_empty_inputs(spark):
    captures_df = captures(spark, [(1, "http://a.test", 1)])
    assert rows(drop_blocked(captures_df, make_entries_df(spark, []))) == rows(
        captures_df
    )
    entries_df = make_entries_df(spark, [("spam", "a.test", "add", 1)])
    assert classify_captures(captures(spark, []), entries_df).count() == 0


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://www.Example.org:443/A/b/?y=2&x=1#top", "org,example)/a/b?x=1&y=2"),
        ("blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[::1]/?", "[::1])/"),
        (None, ""),
    ],
)
def test_url_key_canonicalizes_urls(spark, url, key):
    assert evaluate(spark, url_key, "string", [url]) == [key]

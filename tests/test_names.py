"""Tests for name search and fuzzy matching, checked against brute-force results."""

import random

from podium.operators.names import match_searches, fuzzy_join_names
from podium.plans.abuse import winner_name_lookalikes
from tests.support import EARLY_SIGNUP, claim_event, make_df, rows

LETTERS = "ab🦕"


def neighbours(name):
    splits = [(name[:i], name[j:]) for i in range(len(name) + 1) for j in (i, i + 1)]
    return {
        prefix + char + suffix for prefix, suffix in splits for char in ["", *LETTERS]
    } - {""}


def test_fuzzy_join_matches_exactly_the_names_within_one_edit(spark):
    rng = random.Random(8)
    probes = {
        "".join(rng.choices(LETTERS, k=length))
        for length in (1, 2, 3, 15, 16, 17, 33, 50)
    }
    names = set().union(*map(neighbours, probes))
    names |= {rng.choice(sorted(neighbours(name))) for name in sorted(names)}
    matches_df = fuzzy_join_names(
        make_df(spark, "probe string", [(probe,) for probe in probes]),
        make_df(spark, "name string", [(name,) for name in names]),
    )
    expected = [
        (probe, name, int(name != probe))
        for probe in probes
        for name in neighbours(probe)
    ]
    assert rows(matches_df.select("probe", "name", "edits")) == sorted(expected)


def test_search_matches_literal_substrings_anywhere_in_name(spark):
    long_name = "x" * 3000 + "the end of a long name"
    names = ["Straße", "a%b_c", " pad ", "two\nlines", "🦕🦖", "aaaa", long_name]
    search_terms = [
        "",
        "SS",
        "%",
        ".",
        " ",
        "O\nL",
        "🦖",
        "?",
        "AA",
        "X" * 17,
        "X" * 16 + "Y",
    ]
    search_terms += [
        long_name[-25:].upper(),
        long_name.upper(),
        long_name.upper() + "!",
    ]
    matches_df = match_searches(
        make_df(spark, "needle string", [(term,) for term in search_terms]),
        make_df(spark, "rank int, username string", list(enumerate(names))),
    )
    expected = [
        (term, rank)
        for term in search_terms
        for rank, name in enumerate(names)
        if term in name.upper()
    ]
    assert rows(matches_df.select("needle", "rank")) == sorted(expected)


def test_winner_lookalikes_exclude_self_matches(spark, write_tables):
    names = {
        "1": "Émile",
        "2": "éMILE",
        "3": "emile",
        "4": "Solo",
        "5": "Secret Dino",
        "6": "6",
    }
    names |= {"7": "Secret Din"}
    folder = write_tables(
        game_events=[claim_event(user, 9 - int(user)) for user in "1457"],
        player_accounts=[(user, name, EARLY_SIGNUP) for user, name in names.items()],
    )
    assert rows(winner_name_lookalikes(spark, folder)) == [
        (1, "1", 1, 1, "2"),
        (2, "4", 0, 0, None),
        (4, "7", 0, 0, None),
    ]

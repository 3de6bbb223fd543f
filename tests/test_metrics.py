"""Tests for event payload parsing. The malformed JSON in this file is synthetic."""

import hashlib
import json
import re
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from podium.contest import MAIN_CONTEST, EventFormat
from podium.operators.metrics import with_metrics
from podium.plans.events import draw_items
from podium.plans.quality import payload_shape_profile
from tests.support import (
    CLAIM,
    DRAW,
    UNLOCK,
    claim_event,
    direct,
    drawn,
    event,
    make_df,
    nested,
    rows,
)


def evaluate_payloads(spark, event_name, payloads, *columns, contest=MAIN_CONTEST):
    """Map each payload to its fault code, or to the given columns' values if it is valid."""
    events_df = make_df(
        spark, "game_events", [event("a", event_name, payload) for payload in payloads]
    )
    result_rows = rows(
        with_metrics(events_df, contest).select("event_id", "fault", *columns)
    )
    return {payload: row[1] or row[2:] for payload, row in zip(payloads, result_rows)}


def test_parses_reward_amounts(spark):
    max_reward = {"amount": 2**63 - 1}
    both_rewards = {
        "output": {"purpleStones": max_reward, "rewards": {"purpleStones": max_reward}}
    }
    amounts = {
        direct(5): 5,
        nested("-7"): -7,
        direct(" +08 "): 8,
        json.dumps(both_rewards): 2**64 - 2,
        '{"output":{"purpleStones":{"amount":1,"amount":2}}}': 2,
        '{"output":{"purpleStones":{"amount":"x"}},"output":{}}': 0,
        '{"Output":{"purpleStones":{"amount":3}}}': 0,
    }
    amounts |= dict.fromkeys(
        [None, "null", "7", "[]", direct(None), direct(""), drawn("x")], 0
    )
    expected = {payload: (amount,) for payload, amount in amounts.items()}
    invalid_amounts = [1.5, True, "abc", " ", "1,000", "1.0", {"value": 1}, [1], 2**63]
    expected |= dict.fromkeys(
        [*map(direct, invalid_amounts), nested("x")], "bad_amount"
    )
    assert evaluate_payloads(spark, UNLOCK, list(expected), "purple") == expected


def test_payload_must_be_single_json_value(spark):
    valid = direct(5)
    malformed = [
        "",
        " ",
        "{bad",
        valid[:-1],
        valid + "}",
        valid + "]",
        valid + " x",
        f"{valid},1",
    ]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":01}', "[1,]", "1 2"]
    for event_name in (CLAIM, DRAW):
        assert evaluate_payloads(
            spark, event_name, malformed, "purple"
        ) == dict.fromkeys(malformed, "bad_json")


def test_parses_drawn_items(spark):
    expected = {
        drawn(2, "2", " 2", 3, None): (5, 3, True),
        '{"output":[7,null,{},[{"rarity":2}],{"rarity":1,"rarity":2}]}': (5, 1, True),
        drawn(1): (1, 0, True),
    }
    no_items = [
        None,
        drawn(),
        '{"output":{"rarity":2}}',
        '{"output":"[{}]"}',
        direct("x"),
    ]
    expected |= dict.fromkeys(no_items, (0, 0, False))
    expected |= {
        drawn(2, None, rarity): "bad_rarity"
        for rarity in ("", 1.5, False, "high", 2**31, {})
    }
    assert (
        evaluate_payloads(
            spark, DRAW, list(expected), "items", "legendaries", "counted"
        )
        == expected
    )


def test_counted_events_require_scored_name_user_id_and_timestamp(spark):
    events = [
        claim_event(None, 5),
        claim_event("a", 5, at=None),
        event("a", None, direct(5)),
    ]
    events += [
        event("a", name, "{bad") for name in (CLAIM.lower(), f"{DRAW} ", "Other")
    ]
    metrics_df = with_metrics(make_df(spark, "game_events", events))
    assert rows(metrics_df.select("fault", "counted")) == [(None, False)] * 6


def test_supports_custom_event_names_and_json_paths(spark):
    event_format = EventFormat(
        ("Win",), "Roll", "coins", "bonus.coins", "cards.all", "tier"
    )
    contest = replace(MAIN_CONTEST, events=event_format, bonus_rarity=5)
    win = '{"coins":2,"bonus":{"coins":3}}'
    roll = '{"cards":{"all":[{"tier":5},{"tier":2}]}}'
    assert evaluate_payloads(spark, "Win", [win], "purple", contest=contest) == {
        win: (5,)
    }
    assert evaluate_payloads(spark, "Roll", [roll], "legendaries", contest=contest) == {
        roll: (1,)
    }


def test_draw_items_preserves_positions_and_ignores_non_string_banners(
    spark, write_tables
):
    def make_banner_draw(user, banner):
        payload = {"input": {"banner": banner}, "output": [4, {"rarity": "1"}]}
        return event(user, DRAW, json.dumps(payload))

    folder = write_tables(
        game_events=[make_banner_draw("a", "7"), make_banner_draw(None, 7)]
    )
    assert rows(draw_items(spark, folder).drop("event_id")) == [
        (None, None, 1, None),
        (None, None, 2, 1),
        ("a", "7", 1, None),
        ("a", "7", 2, 1),
    ]


def test_shape_profile_decodes_keys_without_parsing_string_values(spark, write_tables):
    payloads = [
        '{"a\\":12":[[1,1e400]],"b":1,"b":"[1]"}',
        None,
        "",
        '{"b":007}',
        "{} x",
    ]
    folder = write_tables(
        game_events=[event("a", None, payload) for payload in payloads]
    )
    assert rows(payload_shape_profile(spark, folder).drop("event_name")) == [
        ("$", "invalid", 3, 3),
        ("$", "missing", 1, 1),
        ("$", "object", 1, 1),
        ('$.a":12', "array", 1, 1),
        ('$.a":12[]', "array", 1, 1),
        ('$.a":12[][]', "number", 2, 1),
        ("$.b", "string", 1, 1),
    ]


def test_shape_profile_handles_deeply_nested_json(spark, write_tables):
    deep_payload = "[" * 900 + '{"\\ud800":null}' + "]" * 900
    profile_df = payload_shape_profile(
        spark, write_tables(game_events=[event("a", "x", deep_payload)])
    )
    assert rows(profile_df.filter("json_type = 'null'").select("path")) == [
        ("$" + "[]" * 900 + ".?",)
    ]


def test_rejects_payloads_that_escape_parser_wrapper(spark, write_tables):
    sentinels = ["~eof~", "", hashlib.sha256(direct(7).encode()).hexdigest()]
    injections = [f'{direct(7)},"{sentinel}"] junk' for sentinel in sentinels] + [
        f"{direct(7)},{direct(7)}"
    ]
    assert set(evaluate_payloads(spark, CLAIM, injections, "purple").values()) == {
        "bad_json"
    }
    folder = write_tables(
        game_events=[event("a", CLAIM, payload) for payload in injections]
    )
    assert rows(payload_shape_profile(spark, folder)) == [(CLAIM, "$", "invalid", 4, 4)]


def test_extracts_reward_from_valid_json_exceeding_parser_limits(spark):
    def make_payload_with_extra(value):
        return f'{{"other": {value}, {direct(7)[1:]}'

    def make_deep_payload(value, closing="]}"):
        return make_payload_with_extra(
            '{"a":[' * 600 + value + "]}" * 300 + closing + "]}" * 299
        )

    valid = [
        make_deep_payload('"]\\"["'),
        make_payload_with_extra("9" * 1200),
        make_payload_with_extra(f'{{"{"k" * 60_000}": 0.{"1" * 1200}}}'),
    ]
    malformed = [
        make_deep_payload("1,"),
        make_deep_payload("1", "}]"),
        make_deep_payload('"\x01"'),
        make_deep_payload("1")[:-1],
        make_payload_with_extra("0" + "9" * 1200),
    ]
    overflow = direct(10**1200)
    assert evaluate_payloads(
        spark, CLAIM, [*valid, *malformed, overflow], "purple"
    ) == {
        **dict.fromkeys(valid, (7,)),
        **dict.fromkeys(malformed, "bad_json"),
        overflow: "bad_amount",
    }


def test_shape_profile_is_unaffected_by_whitespace_and_parser_limits(
    spark, write_tables
):
    shallow_payloads = [
        '{"k1" : [ -1.5e3, "a: 1", null ] }',
        f'{{"k1":[{"9" * 1200},"",null]}}',
    ]
    deep_payload = "[" * 1100 + '{"k":[1],"k":true}' + "]" * 1100
    folder = write_tables(
        game_events=[
            event("a", "x", payload) for payload in (*shallow_payloads, deep_payload)
        ]
    )
    leaves_df = payload_shape_profile(spark, folder).filter(
        "json_type NOT IN ('array', 'object')"
    )
    assert rows(leaves_df.drop("event_name")) == [
        *(("$.k1[]", json_type, 2, 2) for json_type in ("null", "number", "string")),
        ("$" + "[]" * 1100 + ".k", "boolean", 1, 1),
    ]


JSON_LEAVES = st.sampled_from(
    [None, True, 0, 2, -3, 2**40, 2**70, 1.5, "", "2", " 7 ", "x", [], {}]
)


def json_objects_with(**fields):
    return st.fixed_dictionaries({}, optional={"input": JSON_LEAVES, **fields})


PURPLE_STONE_VALUES = json_objects_with(amount=JSON_LEAVES) | JSON_LEAVES
OUTPUT_OBJECTS = json_objects_with(
    purpleStones=PURPLE_STONE_VALUES,
    rewards=json_objects_with(purpleStones=PURPLE_STONE_VALUES),
)
PAYLOAD_DOCUMENTS = json_objects_with(
    output=OUTPUT_OBJECTS
    | st.lists(json_objects_with(rarity=JSON_LEAVES) | JSON_LEAVES, max_size=4)
)


def get_at_path(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def is_integer(value, bits):
    return bool(re.fullmatch(r" *-?\d+ *", str(value))) and abs(int(value)) < 2 ** (
        bits - 1
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(documents=st.lists(PAYLOAD_DOCUMENTS, min_size=80, max_size=80))
def test_generated_payloads_match_python_reference(spark, documents):
    expected_rewards, expected_draws = {}, {}
    for document in documents:
        payload = json.dumps(document, separators=(",", ":"))
        output = document.get("output")
        parents = output, get_at_path(output, "rewards")
        amounts = [get_at_path(parent, "purpleStones", "amount") for parent in parents]
        amounts = [amount for amount in amounts if amount not in (None, "")]
        is_valid = all(is_integer(amount, 64) for amount in amounts)
        expected_rewards[payload] = (
            (sum(map(int, amounts)),) if is_valid else "bad_amount"
        )

        items = output if isinstance(output, list) else []
        rarities = [
            r for item in items if (r := get_at_path(item, "rarity")) is not None
        ]
        is_valid = all(is_integer(rarity, 32) for rarity in rarities)
        expected_draws[payload] = (
            (len(items), [*map(int, rarities)].count(2)) if is_valid else "bad_rarity"
        )
    assert (
        evaluate_payloads(spark, CLAIM, list(expected_rewards), "purple")
        == expected_rewards
    )
    assert (
        evaluate_payloads(spark, DRAW, list(expected_draws), "items", "legendaries")
        == expected_draws
    )


def test_payloads_are_parsed_without_regex_extraction(spark):
    events_df = make_df(spark, "game_events", [event("a", CLAIM, direct(5))])
    plan = with_metrics(events_df)._jdf.queryExecution().analyzed().toString()
    assert "try_parse_json(" in plan and "regexp_extract(" not in plan


def test_leading_space_does_not_affect_parsing(spark):
    base_payloads = [
        '{"input":{"id":7,"cost":{"purpleStones":{"amount":5}}},'
        '"output":{"purpleStones":{"amount":-10}}}',
        '{"a":"b c","output":{"rewards":{"purpleStones":{"amount":"30"}}}}',
        '{"input":{"rarity":2},"output":[{"heroId":2,"rarity":0},{"rarity":"2"}]}',
    ]
    mutated_payloads = {
        text[:offset] + inserted + text[offset + num_deleted :]
        for text in base_payloads
        for offset in range(len(text) + 1)
        for num_deleted in (0, 1)
        for inserted in [
            "",
            *'02-.e",:{}[]\\ \n',
            "9" * 12,
            '"output":1,',
            '"rarity":2,',
        ]
    }
    payloads = sorted(mutated_payloads)
    columns = ("direct", "nested", "rarities")
    for event_name in (CLAIM, DRAW):
        unpadded, padded = (
            evaluate_payloads(
                spark, event_name, [prefix + text for text in payloads], *columns
            )
            for prefix in ("", " ")
        )
        assert list(unpadded.values()) == list(padded.values())

"""Tests for the text, number and time column functions."""

from datetime import date, timedelta
from decimal import Decimal

from podium.contest import utc_datetime
from podium.functions import numbers, text, times
from tests.support import evaluate


def assert_cases(spark, function, data_type, cases):
    assert dict(zip(cases, evaluate(spark, function, data_type, cases))) == cases


def test_trim_removes_only_unicode_white_space(spark):
    padding = "\t\xa0\N{IDEOGRAPHIC SPACE}\r\n"
    cases = {f"{padding}a b{padding}": "a b", "\x1fa": "\x1fa", " ": "", None: None}
    assert_cases(spark, text.trim_white_space, "string", cases)


def test_prefix_match_is_case_insensitive_and_anchored(spark):
    cases = {"line1": True, "Linear": True, "LINE": True, "lin": False, "online": False}
    cases |= {"x\nline": False, " line": False, "LİNE": False, "lıne": False}
    assert_cases(spark, lambda c: text.has_prefix(c, "line"), "string", cases)
    assert_cases(
        spark, lambda c: text.has_prefix(c, "é."), "string", {"É.1": True, "éx": False}
    )
    assert_cases(spark, lambda c: text.has_prefix(c, ""), "string", {"a": False})


def test_case_conversion_uses_full_unicode_mapping(spark):
    assert_cases(spark, text.upper_case, "string", {"straße": "STRASSE", "iñ": "IÑ"})
    assert_cases(
        spark, text.lower_case, "string", {"ΟΔΟΣ": "οδος", "IÑ": "iñ", "İ": "İ".lower()}
    )


def test_escape_html_escapes_ampersands_first(spark):
    cases = {"&lt;'": "&amp;lt;&#39;", '<a href="x">': "&lt;a href=&quot;x&quot;&gt;"}
    assert_cases(spark, text.escape_html, "string", cases)


def test_clean_numbers(spark):
    cases = {
        "1,000": 1000,
        "1\xa0000": 1000,
        "1,5": 15,
        "+1.2e3": 1200,
        "-.5": Decimal("-0.5"),
        "7.": 7,
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.0000004" + "9" * 50: 0,
        "0" * 60 + "3": 3,
        "9" * 32: Decimal("9" * 32),
    }
    unparseable = [
        None,
        "",
        "abc",
        "$4",
        "0x10",
        "Infinity",
        "NaN",
        "١٢",
        "1d",
        "1e",
        ".",
        "1_0",
    ]
    out_of_range = ["1" + "0" * 32, "1e40", "1e999999999", "1e-999999999"]
    assert_cases(
        spark,
        numbers.clean_number,
        "string",
        cases | dict.fromkeys(unparseable + out_of_range, 0),
    )


def test_decimal_or_zero_allows_padding_but_not_separators(spark):
    cases = {" 1.50\n": Decimal("1.5"), "1,000": 0, "1 000": 0, None: 0}
    assert_cases(spark, numbers.decimal_or_zero, "string", cases)


def test_display_numbers(spark):
    number_cases = {
        "1234.50": "1,234.5",
        "0.50": "0.5",
        "0": "0",
        "-1000": "-1,000",
        "0.0025": "0.003",
    }
    number_cases["123456789012345678901.25"] = "123,456,789,012,345,678,901.25"
    assert_cases(
        spark,
        numbers.display_number,
        "decimal(38,6)",
        {Decimal(k): v for k, v in number_cases.items()},
    )
    usd_cases = {
        Decimal(1860): "$1,860",
        Decimal("201.5"): "$201.5",
        Decimal("0.125"): "$0.13",
    }
    assert_cases(spark, numbers.display_usd, "decimal(38,6)", usd_cases)


def test_floor_division_is_exact(spark):
    values = [-7, -6, 0, 5, 2**62 + 1]
    assert_cases(
        spark, lambda c: numbers.floor_div(c, 3), "bigint", {v: v // 3 for v in values}
    )


def test_log_buckets_preserve_order(spark):
    values = [-(2**62), -1000, -1, 0, 1, 2, 1000, 1001, 2**62]
    buckets = evaluate(spark, lambda c: numbers.log_bucket(c, 16), "bigint", values)
    assert buckets == sorted(buckets)


def test_age_labels(spark):
    now = utc_datetime(2025, 10, 6)
    ages = {
        timedelta(seconds=-5): "0 sec ago",
        timedelta(seconds=59.999): "59 sec ago",
        timedelta(seconds=60): "1 min ago",
        timedelta(hours=23.99): "23 h ago",
        timedelta(hours=24): "1 d ago",
        timedelta(days=30): "1 mo ago",
        timedelta(days=359): "11 mo ago",
        timedelta(days=360): "1 y ago",
    }
    cases = {now - age: label for age, label in ages.items()} | {None: None}
    assert_cases(spark, lambda c: times.format_age(c, now), "timestamp", cases)


def test_dates_are_in_utc_even_before_1970(spark):
    cases = {
        utc_datetime(2025, 9, 1, 23): date(2025, 9, 1),
        utc_datetime(1969, 12, 31, 23): date(1969, 12, 31),
    }
    assert_cases(spark, times.utc_date, "timestamp", cases)

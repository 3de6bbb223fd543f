"""Parse JSON payloads whose schema varies between events.

The same key can hold an object in one event and an array in another, so no struct schema fits.
Payloads are parsed once into Spark's variant type and then queried by dotted path.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Spark's parser rejects 1,000 nesting levels, 1,000-digit numbers, and far longer keys and strings.
_MAX_PARSER_DEPTH = 990
_TRUNCATION_DEPTH = 100

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?+'
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_TOKEN_PATTERN = (
    rf'("{_JSON_CHAR_PATTERN}{{0,8000}}+){_JSON_CHAR_PATTERN}*+(")|([0-9]{{40}})[0-9]++'
)
_SENTINEL_CHAR = "\x01"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(payload: Column) -> Column:
    """Parse JSON text into a variant document for this module's accessors. Never raises.

    Spark ignores trailing content after the first JSON value. To detect it, the text is wrapped in
    an array between two sentinels that `is_valid_json` compares. The sentinel is a hash of the
    text, so a payload cannot forge it. Valid JSON that exceeds the parser's limits is reparsed with
    its oversized parts truncated; a valid amount or rarity is never large enough to be affected.
    """
    truncated = F.when(
        F.octet_length(payload) > _MAX_PARSER_DEPTH, _truncate_to_parser_limits(payload)
    )
    sentinel = F.sha2(payload, 256)
    return F.coalesce(
        *(_parse_with_sentinel(sentinel, text) for text in (payload, truncated))
    )


def is_valid_json(document: Column) -> Column:
    """Return whether the payload was exactly one valid JSON value."""
    leading, trailing = (
        F.try_variant_get(document, f"$[{index}]", "string") for index in (0, 2)
    )
    return F.coalesce(leading == trailing, F.lit(False))


def json_path_text(document: Column, path: str) -> Column:
    """Return the value at ``path`` cast to a string, or null if it is missing or JSON null."""
    return F.try_variant_get(document, f"$[1].{path}", "string")


def json_path_string(document: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    value = F.try_variant_get(document, f"$[1].{path}", "variant")
    return F.when(
        F.schema_of_variant(value) == "STRING", json_path_text(document, path)
    )


def json_array_field(document: Column, path: str, field: str) -> Column:
    """Extract ``field`` as a string from each element of the array at ``path``.

    Elements that lack the field or are not objects yield null. Any non-array value, such as an
    object or a string-encoded array, yields an empty array.
    """
    elements = F.try_variant_get(
        document, f"$[1].{path}", f"array<struct<`{field}`:string>>"
    )
    return F.coalesce(elements[field], F.array())


def amount_or_zero(text: Column) -> Column:
    """Parse a bigint amount, returning 0 for null or empty text and null for non-integer text.

    The input must be text: casting the JSON value directly would coerce 1.5 and true to 1.
    """
    return F.when(text != "", text.try_cast("bigint")).otherwise(0)


def has_cast_failures(strings: Column, integers: Column) -> Column:
    """Return whether casting a string array to integers turned any non-null value into null."""

    # Count nulls by comparing array_join lengths with and without a null replacement. A
    # higher-order function would disable codegen.
    def count_nulls(array: Column) -> Column:
        return F.length(F.array_join(array, "", "_")) - F.length(
            F.array_join(array, "")
        )

    has_null = F.get(F.sort_array(integers), 0).isNull()
    return has_null & (
        count_nulls(integers.cast("array<string>")) > count_nulls(strings)
    )


def _parse_with_sentinel(sentinel: Column, text: Column) -> Column:
    body = F.concat(F.lit('",'), text, F.lit(',"'))
    return F.try_parse_json(
        F.call_function("concat_ws", sentinel, F.lit('["'), body, F.lit('"]'))
    )


def _truncate_to_parser_limits(text: Column) -> Column:
    """Truncate oversized tokens and empty deeply nested containers, preserving JSON validity.

    Invalid input remains invalid.
    """

    def append_chunk(acc: Column, chunk: Column) -> Column:
        is_open = chunk.isin("[", "{")
        is_close = chunk.isin("]", "}")
        depth = acc["depth"] + is_open.cast("int") - is_close.cast("int")
        # Mark the start of a deeply nested container, then validate it by parsing when it closes.
        container = F.concat(F.substring_index(acc["text"], _SENTINEL_CHAR, -1), chunk)
        prefix = F.left(acc["text"], F.length(acc["text"]) - F.length(container))
        collapsed = F.concat(
            prefix, F.when(F.try_parse_json(container).isNull(), "!").otherwise("[]")
        )
        marker = F.when(
            is_open & (depth > _TRUNCATION_DEPTH), _SENTINEL_CHAR
        ).otherwise("")
        next_text = F.when(is_close & (depth >= _TRUNCATION_DEPTH), collapsed)
        next_text = next_text.otherwise(F.concat(acc["text"], marker, chunk))
        return F.struct(depth.alias("depth"), next_text.alias("text"))

    truncated = F.regexp_replace(text, _LONG_TOKEN_PATTERN, "$1$2$3")
    non_bracket_pattern = rf'(?s)(?:{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++)++'
    nested_brackets = F.regexp_replace(
        F.regexp_replace(text, non_bracket_pattern, ""), r"\[\]|\{\}", ""
    )
    may_exceed_depth = (
        F.regexp_count(nested_brackets, F.lit(r"[\]}]")) > _MAX_PARSER_DEPTH
    )
    chunks = F.regexp_extract_all(truncated, F.lit(f"{non_bracket_pattern}|."), 0)
    depth_limited = F.aggregate(
        chunks, F.expr("struct(0 AS depth, '' AS text)"), append_chunk
    )["text"]
    return F.when(
        may_exceed_depth & ~text.contains(_SENTINEL_CHAR), depth_limited
    ).otherwise(truncated)

"""Schema profiling for JSON payloads: which paths occur, and with which types."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions import payload
from podium.sources.scratch import pin

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Maps the first character of a value in a JSON skeleton to its type.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# A query plan needs a fixed number of steps, and payloads are rarely even half this deep.
_MAX_UNROLLED_DEPTH = 10


def profile_shapes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``occurrences`` and containing ``event_rows`` per group, ``path`` and ``json_type``.

    Stripping values and whitespace reduces many payloads to a few distinct skeletons. These are
    counted before the shuffle, and each is then flattened once, level by level. A Python UDF
    handles only values nested more than ten levels deep or beyond the JSON parser's limits.
    """
    payload.allow_duplicate_json_keys(events.sparkSession)
    text = F.col("payload")
    skeleton = F.when(
        payload.is_valid_json(payload.parse_payload(text)), _json_skeleton(text)
    )
    counts = events.groupBy(
        *keys, skeleton.alias("text"), text.isNull().alias("missing")
    ).count()
    owner = F.struct(*keys, "count", F.monotonically_increasing_id()).alias("owner")
    root_exprs = "'$' AS path", "if(missing, 'missing', 'invalid') AS json_type", "text"
    nodes = counts.select(owner, *map(F.expr, root_exprs))
    for _ in range(_MAX_UNROLLED_DEPTH):
        nodes = nodes.select("owner", F.inline(_opened()))
    nodes = pin(nodes)

    resolved = nodes.filter("text IS NULL").drop("text")
    pending = nodes.filter("text IS NOT NULL")
    if not pending.isEmpty():
        resolved = resolved.unionByName(
            pending.select("owner", F.inline(_flatten_skeleton()))
        )
    per_skeleton = resolved.groupBy("owner", "path", "json_type").agg(
        F.count("*").alias("per_row")
    )
    return per_skeleton.groupBy(
        *(f"owner.{key}" for key in keys), "path", "json_type"
    ).agg(
        F.expr("sum(owner.count * per_row) AS occurrences"),
        F.expr("sum(owner.count) AS event_rows"),
    )


def _json_skeleton(valid_json: Column) -> Column:
    compact_pattern = rf'("{_STRING_CONTENT}")\s*+(:)|("){_STRING_CONTENT}(")|\s++'
    compacted = F.regexp_replace(valid_json, compact_pattern, "$1$2$3$4")
    next_number_pattern = rf'\G((?:"{_STRING_CONTENT}"|[^"0-9-]++)*+)[0-9-][0-9.eE+-]*+'
    return F.regexp_replace(compacted, next_number_pattern, r"$1\0")


def _opened() -> Column:
    """Expand a node into itself and its direct children. Nodes with null ``text`` pass through."""
    type_cases = " ".join(
        f"WHEN '{char}' THEN '{name}'"
        for char, name in _JSON_TYPE_BY_FIRST_CHAR.items()
    )

    def node_sql(path: str, json_type: str, text: str) -> str:
        return f"named_struct('path', {path}, 'json_type', string({json_type}), 'text', string({text}))"

    members = "map_entries(try_variant_get(try_parse_json(text), '$', 'map<string, variant>'))"
    elements = "try_variant_get(try_parse_json(text), '$', 'array<variant>')"
    member = node_sql(
        "path || '.' || entry.key", "NULL", "coalesce(to_json(entry.value), 'null')"
    )
    element = node_sql("path || '[]'", "NULL", "coalesce(to_json(item), 'null')")
    children = f"""CASE left(text, 1) WHEN '{{' THEN transform({members}, entry -> {member})
        WHEN '[' THEN transform({elements}, item -> {element}) ELSE array() END"""
    resolved = node_sql("path", f"CASE left(text, 1) {type_cases} END", "NULL")
    unchanged = node_sql("path", "json_type", "text")
    expanded = f"if(text IS NULL, NULL, concat(array({resolved}), {children}))"
    return F.expr(f"coalesce({expanded}, array({unchanged}))")


def _flatten_skeleton() -> Column:
    """List the path and type of every value in a skeleton, without recursion.

    The UDF is self-contained, so executors do not need this package installed.
    """
    json_types = _JSON_TYPE_BY_FIRST_CHAR
    token_re = re.compile(rf'"{_STRING_CONTENT}":?|[a-z]+|[^,]')

    @F.udf("array<struct<path:string, json_type:string>>", useArrow=True)
    def walk(root_path, skeleton):
        # One (path, members by key) entry per open container. Duplicate keys keep the last value.
        stack, key = [(None, {})], None
        for token in token_re.findall(skeleton):
            parent_path, members = stack[-1]
            if token.endswith(":"):
                # A key may decode to a lone surrogate, which cannot be encoded as UTF-8.
                key = json.loads(token[:-1]).encode(errors="replace").decode()
            elif token in "]}":
                stack.pop()
            else:
                segment = "[]" if key is None else f".{key}"
                path = root_path if parent_path is None else parent_path + segment
                children = {}
                members[len(members) if key is None else key] = (
                    path,
                    json_types[token[0]],
                    children,
                )
                key = None
                if token in "[{":
                    stack.append((path, children))
        nodes = list(stack[0][1].values())
        for _, _, children in nodes:
            nodes.extend(children.values())
        return [node[:2] for node in nodes]

    return walk("path", "text")

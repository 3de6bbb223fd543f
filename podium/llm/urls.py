"""Column expressions that parse URLs without raising on malformed input. The scheme is optional."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures the host, port, path and query, after an optional scheme and user info.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)(:[^/?#\s]*)?([^?#]*)(\?[^#]*)?"
)


def host_labels(url: Column) -> Column:
    """Return the lowercased host labels in reverse order, starting with the top-level domain."""
    return F.reverse(
        F.array_remove(
            F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        )
    )


def path_segments(url: Column) -> Column:
    """Return the non-empty segments of the path."""
    return F.array_remove(
        F.split(F.trim(F.regexp_extract(url, _URL_PATTERN, 3)), "/"), ""
    )


def url_key(url: Column) -> Column:
    """Return the SURT-style sort key used by web archives, such as ``org,example)/a?x=1&y=2``.

    The key ignores case, the scheme, a leading ``www``, default ports, a trailing slash, query
    parameter order and the fragment. A null URL produces the same key as an empty one.
    """
    host = F.regexp_replace(F.array_join(host_labels(url), ","), r",www\d*$", "")
    port = F.regexp_replace(F.regexp_extract(url, _URL_PATTERN, 2), r"^:(80|443)?$", "")
    path = F.array_join(path_segments(url), "/")
    query_params = F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 4)), r"^\?|&"), ""
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, port, F.lit(")/"), F.lower(path)), query)

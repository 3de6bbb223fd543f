"""Helpers for validating DataFrame columns and conforming them to an expected schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def require_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise an error listing any missing columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    _raise_if_missing(
        [name for name in required if name.lower() not in present], df, table_name
    )


def find_column(df: DataFrame, *candidates: str) -> str | None:
    """Return the column name for the first matching candidate, ignoring case and padding."""
    present = {name.strip().lower(): name for name in df.columns}
    return next((present[c.lower()] for c in candidates if c.lower() in present), None)


def conform_columns(
    df: DataFrame,
    required: Sequence[str],
    table_name: str,
    aliases: Mapping[str, Sequence[str]] | None = None,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select the ``required`` columns and the optional ones in ``defaults`` under canonical names.

    Source columns are matched by name or ``aliases``, ignoring case and surrounding whitespace.
    """
    aliases, defaults = aliases or {}, defaults or {}
    columns = dict(defaults)
    for name in (*required, *defaults):
        source_name = find_column(df, name, *aliases.get(name, ()))
        if source_name is not None:
            columns[name] = F.col(f"`{source_name}`")
    _raise_if_missing(
        [name for name in required if name not in columns], df, table_name
    )
    return df.select(*(columns[name].alias(name) for name in (*required, *defaults)))


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicate rows."""
    if len(batches) == 1:
        return batches[0]
    # A balanced union tree keeps query planning fast when there are hundreds of batches.
    middle = len(batches) // 2
    return union_batches(batches[:middle]).unionByName(union_batches(batches[middle:]))


def _raise_if_missing(missing: Sequence[str], df: DataFrame, table_name: str) -> None:
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks {', '.join(missing)}; it has {df.columns}"
        )

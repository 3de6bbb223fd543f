"""Player eligibility: account rules, display names and deny list filtering.

Scores, accounts and the deny list all grow with the player base, so none of them gets a broadcast
hint. Each has one row per id, which avoids join skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.text import has_prefix, trim_white_space


def normalize_ids(df: DataFrame, column: str) -> DataFrame:
    """Normalize manually entered ids to a trimmed string ``user_id``, dropping nulls and blanks."""
    renamed = df.withColumnRenamed(column, "user_id")
    cleaned = renamed.withColumn(
        "user_id", trim_white_space(F.col("user_id").cast("string"))
    )
    return cleaned.filter(F.col("user_id") != "")


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return df.select("user_id").distinct()


def denied_ids(deny_list: DataFrame) -> DataFrame:
    """Return the distinct normalized ids from a deny list, whose only column is ``userid``."""
    return distinct_ids(normalize_ids(deny_list, "userid"))


def drop_denied(players: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Drop players whose id exactly matches a deny list entry."""
    return players.join(denied_ids(deny_list), "user_id", "left_anti")


def flag_denied(players: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Add a boolean ``denied`` column that is true if the id exactly matches a deny list entry."""
    return flag_members(players, denied_ids(deny_list), "denied")


def flag_members(players: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking ids found in ``members``, which must be unique on ``user_id``."""
    member_flags = members.select("user_id", F.lit(True).alias(flag_col))
    return players.join(member_flags, "user_id", "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def lookup_by_ids(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return the rows for a short list of ids in request order, with the 1-based position as ``ord``.

    The id filter is pushed down to the scan. For a DataFrame of ids, use a join instead.
    """
    position = F.array_position(
        F.lit(list(ids)).cast("array<string>"), F.col("user_id")
    ).cast("int")
    return (
        df.filter(F.col("user_id").isin(list(ids)))
        .withColumn("ord", position)
        .orderBy("ord")
    )


def is_name_missing(placeholders: Sequence[str]) -> Column:
    """Return whether ``username`` is null, empty or an exact match for a placeholder."""
    return F.coalesce("username", F.lit("")).isin("", *placeholders)


def resolve_display_name(
    accounts: DataFrame, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Replace a missing ``username`` with the user id, leaving other names unchanged."""
    display_name = F.when(is_name_missing(placeholders), F.col("user_id")).otherwise(
        F.col("username")
    )
    return accounts.withColumn("username", display_name)


def filter_signup_before(accounts: DataFrame, cutoff: Column | datetime) -> DataFrame:
    """Keep accounts created strictly before the cutoff. Null sign-up times are excluded."""
    return accounts.filter(F.col("created_at") < cutoff)


def exclude_id_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop rows whose id starts with the prefix, ignoring case."""
    return df.filter(~has_prefix(F.col("user_id"), prefix))


def filter_accounts_ignoring_cutoff(
    accounts: DataFrame, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Apply every account rule except the sign-up cutoff, and resolve display names."""
    allowed = exclude_id_prefix(accounts, contest.excluded_id_prefix)
    with_display_names = resolve_display_name(allowed, contest.placeholder_names)
    return with_display_names.select("user_id", "username", "created_at")


def filter_eligible_accounts(
    accounts: DataFrame, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Return the ``user_id`` and display name of every eligible account."""
    before_cutoff = filter_signup_before(accounts, contest.signup_before)
    return filter_accounts_ignoring_cutoff(before_cutoff, contest).drop("created_at")


def filter_eligible_players(
    players: DataFrame, accounts: DataFrame, contest: Contest = MAIN_CONTEST
) -> DataFrame:
    """Keep players with an eligible account, adding their display name in the same join."""
    return players.join(filter_eligible_accounts(accounts, contest), "user_id")


def filter_allowed_players(
    players: DataFrame,
    accounts: DataFrame,
    deny_list: DataFrame,
    contest: Contest = MAIN_CONTEST,
) -> DataFrame:
    """Keep players who are eligible and not denied, adding their display name."""
    return drop_denied(filter_eligible_players(players, accounts, contest), deny_list)


def with_verdict(
    players: DataFrame, eligible_accounts: DataFrame, deny_list: DataFrame
) -> DataFrame:
    """Add ``username`` and ``verdict``: ``ineligible``, ``denied`` or ``kept``, in that precedence.

    ``eligible_accounts`` must have one row per eligible id, with a non-null ``username``.
    """
    flagged = flag_denied(players.join(eligible_accounts, "user_id", "left"), deny_list)
    verdict = (
        F.when(F.col("username").isNull(), "ineligible")
        .when(F.col("denied"), "denied")
        .otherwise("kept")
    )
    return flagged.withColumn("verdict", verdict).drop("denied")


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count ``scored`` players and players per verdict."""
    verdict = F.col("verdict")
    return [
        F.count(verdict).alias("scored"),
        *(
            F.count_if(verdict == name).alias(name)
            for name in ("ineligible", "denied", "kept")
        ),
    ]

"""Top-N selection and ranking of players for the leaderboard.

There are two tie-breakers. Among players with equal metrics, the user id determines who makes the
leaderboard, and the username then determines the rank and therefore the prize.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from podium.functions.numbers import decimal_or_zero, coalesce_zero
from podium.functions.reuse import reusable
from podium.operators.ordered import SortOrder, with_row_number, with_running_totals

METRICS = ("score", "purple", "legendaries")
BOARD_COLUMNS = ("username", *METRICS, "user_id")

# Largest top-N computed in a single task. Larger limits use distributed row numbering.
ONE_TASK_ROWS = 100_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


@reusable
def board_order() -> SortOrder:
    """Order by metrics descending, then by user id in code-point order ("10" before "9")."""
    return (*map(F.desc, METRICS), F.asc("user_id"))


def score_order(scores: DataFrame) -> SortOrder:
    """Return the board order for any metric types, sorting null or unparseable values as 0."""
    numeric_cols = {
        f.name.lower() for f in scores.schema if isinstance(f.dataType, NumericType)
    }
    sort_keys = (
        (
            coalesce_zero(name)
            if name in numeric_cols
            else decimal_or_zero(F.col(name).cast("string"))
        )
        for name in METRICS
    )
    return [*(sort_key.desc() for sort_key in sort_keys), F.asc("user_id")]


@reusable
def rank_order(last_resort: str) -> SortOrder:
    """Order by metrics descending, then by username in Unicode root collation (a, A, b, B)."""
    return (
        *map(F.desc, METRICS),
        F.collate("username", "UNICODE").asc(),
        F.asc(last_resort),
    )


def top_n(
    df: DataFrame, order: SortOrder, n: int, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``keys``, with a 1-based row number in ``name``.

    Each task keeps only its local top ``n`` rows per group before the shuffle, so skewed groups
    are not a problem.
    """
    if n > ONE_TASK_ROWS:
        numbered = _with_distributed_row_number(df, order, name, keys)
        return numbered.filter(F.col(name) <= n).withColumn(
            name, F.col(name).cast("int")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    if not keys:
        return df.orderBy(*order).limit(n).withColumn(name, row_number)
    # Spark only pushes a group limit below the shuffle up to this threshold (1,000 by default).
    conf = df.sparkSession.conf
    conf.set(_GROUP_LIMIT_SETTING, max(n, int(conf.get(_GROUP_LIMIT_SETTING))))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def sort_scores(scores: DataFrame) -> DataFrame:
    """Sort all rows into board order using a distributed sort."""
    return scores.orderBy(*score_order(scores))


def top_n_by_id(players: DataFrame, n: int, keys: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` players with their ``position``, breaking ties by user id."""
    return top_n(players, board_order(), n, "position", keys)


def top_n_by_name(
    players: DataFrame, n: int, keys: Sequence[str] = (), last_resort: str = "user_id"
) -> DataFrame:
    """Return the top ``n`` players with a unique ``rank``, breaking ties by username."""
    return top_n(players, rank_order(last_resort), n, "rank", keys)


def rank_players(
    players: DataFrame, board_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the top players, breaking ties by user id, then rank them, breaking ties by name."""
    board = top_n_by_id(players, board_size, keys).drop("position")
    return top_n_by_name(board, board_size, keys)


def project_board(players: DataFrame) -> DataFrame:
    """Select the published leaderboard columns in output order."""
    return players.select(*BOARD_COLUMNS)


def _with_distributed_row_number(
    df: DataFrame, order: SortOrder, name: str, keys: Sequence[str]
) -> DataFrame:
    if not keys:
        return with_row_number(df, order, name)
    with_ones = df.withColumn("_one", F.lit(1))
    return with_running_totals(with_ones, keys, order, sums={name: "_one"}).drop("_one")

"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from podium.contest import utc_datetime
from podium.operators.columns import require_columns

# When the account snapshot was taken. Also the default as-of time for computing ages.
SNAPSHOT_TIME = utc_datetime(2025, 10, 6)

_EVENT_LOG = (
    "event_id bigint, user_id string, created_at timestamp, event_name string, payload string,"
    " received_at timestamp"
)

SCHEMAS = {
    "game_events": _EVENT_LOG,
    "practice_events": _EVENT_LOG,
    "player_accounts": "user_id string, username string, created_at timestamp",
    "account_changes": (
        "change_id bigint, user_id string, changed_at timestamp, change_kind string,"
        " username string, created_at timestamp"
    ),
    "deny_list": "userid string",
    "prize_schedule": "line_no bigint, rank_text string, tokens_text string, usd_text string",
    "contests": (
        "contest_id bigint, title string, starts_at timestamp, ends_at timestamp,"
        " signup_before timestamp, bonus_rate decimal(4,2), bonus_rarity int, board_size int,"
        " last_paid_rank int"
    ),
    "site_files": (
        "file_id bigint, site_id bigint, file_kind string, modified_at timestamp, content string"
    ),
    "board_searches": "search_id bigint, searched_at timestamp, search_text string",
    "wallet_links": "link_id bigint, user_id string, wallet string, linked_at timestamp",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables, each a Parquet file or directory named ``<table>.parquet``.

    With an explicit schema, Spark reads missing columns as null. Publishing jobs set ``verify``
    to raise an error instead, at the cost of one Parquet footer read per table.
    ``received_before`` gives a point-in-time view of the event log.
    """

    spark: SparkSession
    folder: str
    verify: bool = False
    received_before: datetime | None = None

    def read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        df = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        if self.verify:
            require_columns(self.spark.read.parquet(path), df.columns, table)
        return df

    @property
    def events(self) -> DataFrame:
        events_df = self.read("game_events")
        if self.received_before is None:
            return events_df
        return events_df.filter(events_df.received_at < self.received_before)

    @property
    def practice_events(self) -> DataFrame:
        return self.read("practice_events")

    @property
    def accounts(self) -> DataFrame:
        return self.read("player_accounts")

    @property
    def account_changes(self) -> DataFrame:
        return self.read("account_changes")

    @property
    def deny_list(self) -> DataFrame:
        return self.read("deny_list")

    @property
    def prize_lines(self) -> DataFrame:
        return self.read("prize_schedule")

    @property
    def contests(self) -> DataFrame:
        return self.read("contests")

    @property
    def site_files(self) -> DataFrame:
        return self.read("site_files")

    @property
    def searches(self) -> DataFrame:
        return self.read("board_searches")

    @property
    def wallet_links(self) -> DataFrame:
        return self.read("wallet_links")

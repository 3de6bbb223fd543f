"""Live leaderboards, republished in full after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.contest import MAIN_CONTEST, Contest
from podium.functions.times import in_time_range
from podium.operators import merges
from podium.operators.eligibility import (
    denied_ids,
    distinct_ids,
    exclude_id_prefix,
    filter_allowed_players,
)
from podium.operators.metrics import with_metrics
from podium.operators.ordered import keep_last_per_key
from podium.operators.ranking import BOARD_COLUMNS, top_n_by_id
from podium.operators.scoring import metric_sums
from podium.operators.site_files import filter_by_kind, site_payouts
from podium.plans.leaderboard import PAYOUT_COLUMNS, build_payout_table
from podium.sources.scratch import pin, unique_scratch_path
from podium.sources.tables import Tables
from podium.streaming.job import StreamJob
from podium.streaming.replay import replay
from podium.streaming.scores import ScoreStream


class PayoutStream(ScoreStream):
    """Publishes ranks and provisional prizes. Accounts, deny list and prizes come from ``tables``.

    Totals are stored for all players, not just the leaders, because a negative amount can drop a
    leader below a long-inactive player. Each micro-batch considers only its own players and the
    leaders. Accounts are snapshotted once, and an unban takes effect on the player's next event.
    """

    def __init__(
        self, tables: Tables, folder: str, contest: Contest = MAIN_CONTEST
    ) -> None:
        super().__init__(tables.spark, folder, contest)
        self.tables = tables

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = pin(batch_df)
        deny_list_df = self.tables.deny_list
        contest = self.contest
        super().apply(totals_df, batch_id)
        accounts_table = self._keyed_table("accounts", "user_id")
        merges.init_accounts_table(accounts_table, self.tables.accounts)
        leaders_df = merges.merge_leaders(
            self._table("leaders"),
            totals_df.select("user_id").union(denied_ids(deny_list_df)),
            filter_allowed_players(
                totals_df, accounts_table.matching(totals_df), deny_list_df, contest
            ),
            lambda: filter_allowed_players(
                self.totals.read(), accounts_table.read(), deny_list_df, contest
            ),
            contest.board_size,
            batch_id,
        )
        payouts_df = build_payout_table(leaders_df, self.tables.prize_lines, contest)
        self._table("payouts").replace(payouts_df.select(*PAYOUT_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self._table("payouts").read()


class BoardStream(StreamJob):
    """Publishes the leaderboard whenever the event or account change stream has new data.

    Scores are stored for all players, so a newly eligible player's earlier events still count.
    The two streams are unioned into one query so that the leaderboard has a single writer.
    """

    def __init__(
        self, tables: Tables, folder: str, contest: Contest = MAIN_CONTEST
    ) -> None:
        super().__init__(tables.spark, folder, contest)
        self.tables = tables

    def prepare(self, events_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return events_df.select(F.struct("*").alias("event")).unionByName(
            changes_df.select(F.struct("*").alias("change")), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scores_table = self._keyed_table("scores", "user_id")
        accounts_table = self._keyed_table("accounts", "user_id")
        # Each action on the batch rescans both streams' files, so checkpoint one shared summary.
        summary_df = pin(self._summary(batch_df))
        changes_df = summary_df.filter("change IS NOT NULL").select("change.*")
        merges.merge_scores(scores_table, summary_df, batch_id, self.contest)
        merges.init_accounts_table(accounts_table, self.tables.accounts)
        merges.merge_accounts(accounts_table, pin(changes_df), batch_id)

        deny_list_df = self.tables.deny_list
        board_size = self.contest.board_size
        # Drop excluded IDs up front so that both lookups use the same keys and reuse one shuffle.
        affected_df = exclude_id_prefix(summary_df, self.contest.excluded_id_prefix)

        def filter_eligible(totals_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
            return filter_allowed_players(
                totals_df, accounts_df.filter("NOT deleted"), deny_list_df, self.contest
            )

        leaders_df = merges.merge_leaders(
            self._table("leaders"),
            distinct_ids(affected_df).union(denied_ids(deny_list_df)),
            filter_eligible(
                scores_table.matching(affected_df), accounts_table.matching(affected_df)
            ),
            lambda: filter_eligible(scores_table.read(), accounts_table.read()),
            board_size,
            batch_id,
        )
        board_df = top_n_by_id(leaders_df, board_size)
        self._table("board").replace(
            board_df.select("position", *BOARD_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self._table("board").read()

    def _summary(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to one row per distinct ``change`` and one per player with any event.

        Scoring treats a player's row as a single pre-parsed event whose metrics are the sums over
        their counted events. ``counted`` is false if the player has no counted events.
        """
        contest = self.contest
        in_contest = in_time_range(
            F.col("event.created_at"), contest.starts_at, contest.ends_at
        )
        events_df = batch_df.select(
            "change",
            F.coalesce("event.user_id", "change.user_id").alias("user_id"),
            "event.created_at",
            # Null the name of events outside the contest window so they are not scored or parsed.
            F.when(in_contest, F.col("event.event_name")).alias("event_name"),
            "event.payload",
        )
        last_counted_at = F.max(F.when(F.col("counted"), F.col("created_at")))
        return (
            with_metrics(events_df, contest)
            .groupBy("change", "user_id")
            .agg(*metric_sums(), last_counted_at.alias("created_at"))
            .withColumn("counted", F.col("created_at").isNotNull())
            .withColumn("event_name", F.lit(contest.events.scored_events[0]))
        )


class SitePayoutStream(StreamJob):
    """Recomputes payouts only for sites that received a new leaderboard or prize file."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_kind(stream_df, "board", "prizes").drop("modified_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        files_table = self._keyed_table("files", "site_id", "file_kind")
        latest_files_df = pin(
            keep_last_per_key(batch_df, ["site_id", "file_kind"], ["file_id"])
        )
        files_table.upsert(latest_files_df, batch_id)

        sites_df = latest_files_df.select("site_id").distinct()
        payouts_df = site_payouts(
            files_table.matching(sites_df, ["site_id"]), self.contest
        )
        # Store a site's payouts as one array (bounded by board size) so an upsert replaces them all.
        places = F.collect_list(F.struct(*payouts_df.columns[1:])).alias("places")
        nested_payouts_df = sites_df.join(
            payouts_df.groupBy("site_id").agg(places), "site_id", "left"
        )
        self._keyed_table("payouts", "site_id").upsert(nested_payouts_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self._keyed_table("payouts", "site_id")
            .read()
            .select("site_id", F.inline("places"))
        )


def stream_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the event log through `PayoutStream` and return the last published payouts."""
    tables = Tables(spark, data_dir)
    job = PayoutStream(tables, output_dir or unique_scratch_path(spark, "live-payouts"))
    return replay(job, tables, "game_events")


def stream_board_with_account_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay events and account changes through `BoardStream` and return the final leaderboard."""
    tables = Tables(spark, data_dir)
    job = BoardStream(tables, output_dir or unique_scratch_path(spark, "live-board"))
    return replay(job, tables, "game_events", "account_changes")


def stream_site_payouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the site files through `SitePayoutStream` and return the payouts for every site."""
    job = SitePayoutStream(
        spark, output_dir or unique_scratch_path(spark, "live-site-payouts")
    )
    return replay(job, Tables(spark, data_dir), "site_files")

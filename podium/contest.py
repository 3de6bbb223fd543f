"""Immutable contest configuration, passed to every operator as a parameter."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Return a timezone-aware UTC datetime for the given date and hour."""
    return datetime(year, month, day, hour, tzinfo=UTC)


@dataclass(frozen=True)
class EventFormat:
    """Names of the scored game events and the dotted JSON paths of their payload fields."""

    reward_events: tuple[str, ...] = ("ClaimChallengesAction", "UnlockChallengeAction")
    draw_event: str = "SpendGachaAction"
    direct_amount_path: str = "output.purpleStones.amount"
    nested_amount_path: str = "output.rewards.purpleStones.amount"
    items_path: str = "output"
    rarity_field: str = "rarity"
    banner_path: str = "input.banner"
    challenge_path: str = "input.challengeId"

    @property
    def scored_events(self) -> tuple[str, ...]:
        return (*self.reward_events, self.draw_event)


@dataclass(frozen=True)
class PrizePool:
    """The prize pool and token rate as advertised to players."""

    tokens: int = 500_000
    usd: Decimal = Decimal("15500")
    usd_per_token: Decimal = Decimal("0.031")


@dataclass(frozen=True)
class Contest:
    """Contest rules: eligibility, event window, scoring and number of paid ranks.

    The window includes ``starts_at`` and excludes ``ends_at``. A player's score is
    ``purple * (1 + bonus_rate * legendaries)``, where a legendary is a drawn item of
    ``bonus_rarity``. The defaults are the rules of the main contest.
    """

    starts_at: datetime = utc_datetime(2025, 9, 23, 16)
    ends_at: datetime = utc_datetime(2025, 9, 29, 16)
    signup_before: datetime = utc_datetime(2025, 9, 13)
    bonus_rate: Decimal = Decimal("0.10")
    bonus_rarity: int = 2
    board_size: int = 3000
    last_paid_rank: int = 1000
    excluded_id_prefix: str = "line"
    placeholder_names: tuple[str, ...] = ("Secret Dino",)
    events: EventFormat = EventFormat()
    pool: PrizePool = PrizePool()

    def __post_init__(self) -> None:
        if self.board_size < 0:
            raise ValueError(f"board_size must not be negative, got {self.board_size}")
        if any(
            ts.tzinfo is None
            for ts in (self.starts_at, self.ends_at, self.signup_before)
        ):
            raise ValueError("contest times need a time zone")
        # Float error would rank 100 * 1.1 above an exact 110, and a third decimal place would be
        # lost to rounding.
        if not isinstance(self.bonus_rate, Decimal) or self.bonus_rate * 100 % 1:
            raise ValueError(
                "bonus_rate must be a Decimal with at most two decimal places"
            )

    def periods(self, duration: timedelta) -> int:
        """Return the number of periods of this duration in the contest window, rounded up."""
        return -((self.starts_at - self.ends_at) // duration)


MAIN_CONTEST = Contest()

"""Contest leaderboards, prize payouts and their audits, computed from a game's event log."""

from podium.contest import MAIN_CONTEST, Contest, EventFormat, PrizePool

__all__ = ["MAIN_CONTEST", "Contest", "EventFormat", "PrizePool"]

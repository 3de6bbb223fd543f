"""The TOML settings of a publishing run. ``examples/publish.toml`` shows every entry."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from typing import Any

from podium.contest import Contest, EventFormat, PrizePool
from podium.sources.jdbc import DatabaseSource


@dataclass(frozen=True)
class PublishSettings:
    """Sources, rules and output of a run. Each source is a database or a Parquet path."""

    events: DatabaseSource | str
    accounts: DatabaseSource | str
    deny_csv: str
    output_dir: str
    contest: Contest
    strict: bool
    scoring_query: str | None
    eligibility_query: str | None
    prize_csv: str | None
    token_column: str


def load_contest(path: Path) -> Contest:
    """Load a file's ``[contest]`` table. Omitted keys default to the main contest's values."""
    return _parse_contest(_read(path))


def load_settings(path: Path) -> PublishSettings:
    """Load the settings for a run. SQL file paths are resolved relative to the settings file."""
    settings = _read(path)
    missing = sorted({"events", "accounts", "deny_csv", "output_dir"} - settings.keys())
    if missing:
        raise ValueError(f"{path} lacks {', '.join(missing)}")

    def read_query(key: str) -> str | None:
        return (
            (path.parent / settings[key]).read_text("utf-8")
            if key in settings
            else None
        )

    return PublishSettings(
        events=_source(**settings["events"]),
        accounts=_source(**settings["accounts"]),
        deny_csv=settings["deny_csv"],
        output_dir=settings["output_dir"],
        contest=_parse_contest(settings),
        strict=settings.get("strict", False),
        scoring_query=read_query("scoring_sql"),
        eligibility_query=read_query("eligibility_sql"),
        prize_csv=settings.get("prize_csv"),
        token_column=settings.get("token_column", "tokens"),
    )


def _read(path: Path) -> dict[str, Any]:
    return tomllib.loads(path.read_text("utf-8"), parse_float=Decimal)


def _parse_contest(settings: Mapping[str, Any]) -> Contest:
    def lists_to_tuples(table: Mapping[str, Any]) -> dict[str, Any]:
        return {
            key: tuple(item) if isinstance(item, list) else item
            for key, item in table.items()
        }

    rules = lists_to_tuples(settings.get("contest", {}))
    rules["events"] = EventFormat(**lists_to_tuples(rules.get("events", {})))
    rules["pool"] = PrizePool(**rules.get("pool", {}))
    rules["bonus_rate"] = Decimal(rules.get("bonus_rate", Contest.bonus_rate))
    return Contest(**rules)


def _source(
    path: str | None = None,
    url: str = "",
    password_variable: str | None = None,
    properties: Mapping[str, str] | None = None,
    **connection_options: Any,
) -> DatabaseSource | str:
    if path:
        return path
    properties = dict(properties or {})
    if password_variable:
        if password_variable not in os.environ:
            raise ValueError(f"the environment variable {password_variable} is not set")
        properties["password"] = os.environ[password_variable]
    return DatabaseSource(url, properties=properties, **connection_options)

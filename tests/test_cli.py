"""Test the CLI and its config file. The password is a dummy value."""

import json
from pathlib import Path

import pytest

from podium import cli
from podium.contest import MAIN_CONTEST
from podium.settings import load_settings
from tests.support import (
    make_eligible_accounts,
    claim_event,
    read_csv_records,
    draw_event,
    rows,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "publish.toml"


@pytest.fixture
def folder(spark, write_tables, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    events = [
        claim_event("a", 10),
        draw_event("a", 2),
        claim_event("b", 15),
        claim_event("c", "x"),
    ]
    return write_tables(
        game_events=events, player_accounts=make_eligible_accounts("a", "b")
    )


def test_example_config_requires_password_and_matches_defaults(monkeypatch):
    monkeypatch.delenv("EVENTS_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="EVENTS_PASSWORD"):
        load_settings(EXAMPLE_CONFIG_PATH)
    monkeypatch.setenv("EVENTS_PASSWORD", "not-real")
    settings = load_settings(EXAMPLE_CONFIG_PATH)
    assert settings.contest == MAIN_CONTEST
    assert settings.events.options()["password"] == "not-real"


def test_list_prints_job_summaries(capsys):
    assert cli.main(["list"]) == 0
    assert "contest_payouts: The final rank and prize" in capsys.readouterr().out


def test_run_applies_custom_rules(spark, folder, tmp_path):
    rules_path = tmp_path / "rules.toml"
    output_path = str(tmp_path / "result")
    rules_path.write_text("[contest]\nbonus_rate = 1\nboard_size = 1")
    assert (
        cli.main(
            [
                "run",
                "contest_payouts",
                folder,
                f"--rules={rules_path}",
                f"--save={output_path}",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(output_path).select("user_id", "score")) == [
        ("a", 20)
    ]
    assert cli.main(["run", "no_such_job", folder]) == 1
    assert cli.main(["run", "site_freshness", folder, f"--rules={rules_path}"]) == 1


def test_publish_reports_success_and_failure(folder, tmp_path, capsys):
    config_path = tmp_path / "publish.toml"
    base_config = f"""
        output_dir = "{tmp_path}/out"
        deny_csv = "{tmp_path}/deny.csv"
        events.path = "{folder}/game_events.parquet"
        accounts.path = "{folder}/player_accounts.parquet"
    """
    (tmp_path / "deny.csv").write_text("userid\nb\n")
    config_path.write_text(f"{base_config}strict = true")
    assert cli.main(["publish", str(config_path)]) == 1
    assert not (tmp_path / "out").exists()

    (tmp_path / "prizes.csv").write_text("Rank,GEMS,USD\n1,70,2\n")
    config_path.write_text(
        f'{base_config}prize_csv = "{tmp_path}/prizes.csv"\ntoken_column = "gems"'
    )
    assert cli.main(["publish", str(config_path)]) == 0
    report = json.loads(capsys.readouterr().out)
    assert report["funnel"] == {"scored": 2, "ineligible": 0, "denied": 1, "kept": 1}
    [leaderboard_file] = Path(report["board_path"]).glob("part-*.csv")
    assert leaderboard_file.read_text().splitlines()[1:] == ["name of a,11.00,10,1,a"]
    assert read_csv_records(report["payouts_path"])[1][-3:] == ["a", "70", "2.00"]

    assert (
        cli.main(
            ["pay", report["board_path"], f"{tmp_path}/prizes.csv", f"{tmp_path}/pay"]
        )
        == 0
    )
    assert read_csv_records(tmp_path / "pay")[1][0] == "rejected"

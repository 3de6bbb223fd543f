"""The command line: list or run the jobs, publish a leaderboard, pay one, or extract its inputs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from podium.contest import MAIN_CONTEST, Contest
from podium.jobs import discover_jobs
from podium.plans.databases import extract_contest, publish_from_sources
from podium.plans.publisher import Outputs
from podium.plans.publishing import compute_payouts_from_files
from podium.session import build_session
from podium.settings import load_contest, load_settings
from podium.sources.csv_files import read_denylist, write_players

log = logging.getLogger("podium")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 for invalid inputs or settings, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, OSError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir", help="where the job keeps the files and tables that it writes"
    )
    run.add_argument("--rules", type=Path, help="a TOML file with a [contest] table")
    run.add_argument("--save", help="write the result to this new Parquet folder")
    run.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )
    run.set_defaults(command=_run_job)

    publish = subparsers.add_parser(
        "publish", help="export the scores and publish the board"
    )
    publish.add_argument("settings", type=Path, help="a TOML file")
    publish.set_defaults(command=_publish)

    pay = subparsers.add_parser(
        "pay", help="rank a published board and pay it from a prize file"
    )
    pay.add_argument("board")
    pay.add_argument("prizes")
    pay.add_argument("output", help="the folder of the CSV export")
    pay.add_argument(
        "--token-column", default="tokens", help="the header of the prize amounts"
    )
    pay.add_argument("--rules", type=Path, help="a TOML file with a [contest] table")
    pay.set_defaults(command=_run_payouts)

    extract = subparsers.add_parser(
        "extract", help="copy a contest's rows out of its databases"
    )
    extract.add_argument("settings", type=Path, help="a TOML file, as for publish")
    extract.add_argument("output", help="the folder of the two Parquet tables")
    extract.set_defaults(command=_extract)
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        raise ValueError(f"there is no job {options.job}; see 'podium list'")
    optional_args = {
        "output_dir": options.output_dir,
        "contest": load_contest(options.rules) if options.rules else None,
    }
    job_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    unsupported_args = job_kwargs.keys() - inspect.signature(job).parameters.keys()
    if unsupported_args:
        raise ValueError(
            f"{options.job} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    result_df = job(build_session(), options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=40)


def _publish(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    outputs = Outputs.under(settings.output_dir)
    report = publish_from_sources(
        settings.events,
        settings.accounts,
        read_denylist(build_session(), settings.deny_csv),
        outputs,
        settings.contest,
        settings.strict,
        settings.scoring_query,
        settings.eligibility_query,
    )
    output_paths = asdict(outputs)
    if settings.prize_csv:
        payout_inputs = outputs.board_path, settings.prize_csv, settings.token_column
        output_paths["payouts_path"] = f"{settings.output_dir}/payouts"
        _write_payouts(*payout_inputs, settings.contest, output_paths["payouts_path"])
    print(json.dumps({**asdict(report), **output_paths}))


def _run_payouts(options: argparse.Namespace) -> None:
    contest = load_contest(options.rules) if options.rules else MAIN_CONTEST
    _write_payouts(
        options.board, options.prizes, options.token_column, contest, options.output
    )


def _write_payouts(
    board: str, prizes: str, token_column: str, contest: Contest, path: str
) -> None:
    payouts_df = compute_payouts_from_files(
        build_session(), board, prizes, token_column, contest
    )
    write_players(payouts_df.orderBy("rank"), path)


def _extract(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    sources = settings.events, settings.accounts
    if any(isinstance(source, str) for source in sources):
        raise ValueError("an extract needs a database for both events and accounts")
    report = extract_contest(
        build_session(), *sources, options.output, settings.contest
    )
    print(json.dumps(asdict(report)))

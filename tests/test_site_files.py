"""Tests for parsing published and manually maintained files. Malformed inputs are synthetic."""

import csv
import io
import os
import random
from decimal import Decimal

import pytest
from podium.functions.text import BYTE_ORDER_MARK
from podium.operators import site_files
from podium.plans import sites
from tests.support import make_eligible_accounts, read_csv_records, make_df, rows

LEADERBOARD_HEADER = "username,score,purple,legendaries,userId\n"


def create_files_df(spark, texts):
    return make_df(spark, "file_id int, content string", list(enumerate(texts)))


def parse_csv_texts(spark, texts):
    """Parse each delimited text into a list of records."""
    tables = [[] for _ in texts]
    cells_df = site_files.parse_delimited_cells(
        create_files_df(spark, texts), "file_id"
    )
    for file_id, _, cell_no, _, cell in rows(cells_df):
        if cell_no == 1:
            tables[file_id].append([])
        tables[file_id][-1].append(cell)
    return tables


def test_parses_quotes_and_detects_delimiters(spark):
    cases = {
        None: [],
        f" {BYTE_ORDER_MARK}\r\n": [],
        '"a,b,c";d\n1,5;2': [["a,b,c", "d"], ["1,5", "2"]],
        "a\tb,c": [["a\tb", "c"]],
        "a;b\tc": [["a;b", "c"]],
        "a,b\r\n\r\n,\r\n": [["a", "b"], [""], ["", ""]],
        'a"b,c"d,e""f,"""",\\': [["ab,cd", "ef", '"', "\\"]],
        '"a\nb";c\n"open;\n""end': [["a\nb", "c"], ['open;\n"end']],
        'a,"$1\N{LINE SEPARATOR}"': [["a", "$1\N{LINE SEPARATOR}"]],
    }
    assert parse_csv_texts(spark, list(cases)) == list(cases.values())


def test_csv_writer_output_round_trips(spark):
    rng, tables, texts = random.Random(5), [], []
    for delimiter in ",\t;" * 30:
        table = [["a", "b", "c"]]
        for _ in range(4):
            table.append(
                ["".join(rng.choices('x🦕 ",;\t\n\\', k=n)) for n in (3, 0, 6)]
            )
        tables.append([*table, ["end"]])
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=delimiter).writerows(tables[-1])
        texts.append(buffer.getvalue())
    assert parse_csv_texts(spark, texts) == tables


def test_long_cell_is_not_truncated(spark):
    [table] = parse_csv_texts(spark, ['a\n"' + 'x""\n' * 200_000 + '"'])
    assert table == [["a"], ['x"\n' * 200_000]]


def test_leaderboard_columns_are_resolved_by_name(spark):
    texts = ["Score; USERID ;score;note\n1;007;2,000\n\n3", "username,note\n x ,y"]
    assert rows(site_files.board_rows(create_files_df(spark, texts), "file_id")) == [
        (0, 1, "", 2000, 0, 0, "007"),
        (0, 2, "", 0, 0, 0, None),
        (0, 3, "", 0, 0, 0, None),
        (1, 1, " x ", 0, 0, 0, None),
    ]


MESSY_DENYLIST_CSV = (
    'why," User ID ",userid\r\n"a,\r\nb",\t007 ,x\r\nshort\r\n\r\nc,007\r\n'
)
DENYLIST_CASES = {
    BYTE_ORDER_MARK + MESSY_DENYLIST_CSV: ["007"],
    "account,note\n1,a\n ,b\nA": ["1", "A"],
    "11\n12": ["12"],
    "\n11\n12": ["11", "12"],
    'userid\n5" tall\n"say ""hi"""': ['5" tall', 'say "hi"'],
    'userid\na""b': ['a""b'],
    "userid": [],
    "": [],
}


def test_parses_user_ids_from_denylist_files(spark):
    expected = [
        (n, user_id)
        for n, user_ids in enumerate(DENYLIST_CASES.values())
        for user_id in user_ids
    ]
    assert (
        rows(
            site_files.parse_deny_ids(
                create_files_df(spark, [*DENYLIST_CASES, None]), "file_id"
            )
        )
        == expected
    )


def test_unusable_leaderboards_are_reported_without_failing(
    spark, write_tables, caplog
):
    input_dir = write_tables(
        site_files=[
            (1, 1, "board", None, LEADERBOARD_HEADER + "a,1,1,0,7"),
            (2, 2, "board", None, " \n"),
            (3, 3, "prizes", None, "rank,tokens,usd\n1,5,1"),
            (4, 4, "board", None, LEADERBOARD_HEADER),
        ]
    )
    assert rows(sites.site_payout_tables(spark, input_dir).select("site_id")) == [(1,)]
    report_records = read_csv_records(caplog.messages[-1].split()[-1])
    assert sorted(report_records[1:]) == [["2", "empty"], ["3", "missing"]]
    summary_df = sites.site_summary(spark, input_dir).select(
        "site_id", "qualifying", "pool_tokens"
    )
    assert rows(summary_df) == [(1, 1, 0), (2, None, 0), (3, None, 5), (4, 0, 0)]


def test_score_validation_is_exact_at_tolerance_boundary(spark, write_tables):
    large_value = Decimal(10) ** 31
    cases = {
        "110.005,100,1": False,
        "110.005001,100,1": True,
        "0.995,1,0.000001": True,
        f"{large_value},{large_value},0": False,
        f"1,{large_value},{large_value}": True,
    }
    files = [
        (n, n, "board", None, f"{LEADERBOARD_HEADER}x,{fields},a")
        for n, fields in enumerate(cases)
    ]
    input_dir = write_tables(
        site_files=files, player_accounts=make_eligible_accounts("a")
    )
    expected = [
        (n, "wrong_score") for n, is_invalid in enumerate(cases.values()) if is_invalid
    ]
    assert (
        rows(sites.board_file_audit(spark, input_dir).select("site_id", "problem"))
        == expected
    )


def test_every_unusable_site_is_reported(spark, write_tables, tmp_path, caplog):
    kinds = ["board", "prizes"] * 25
    input_dir = write_tables(
        site_files=[(n, n, kind, None, " ") for n, kind in enumerate(kinds)]
    )
    sites.site_payout_tables(spark, input_dir, str(tmp_path))
    assert len(read_csv_records(tmp_path / "unusable_boards")[1:]) == 50
    assert "50 sites" in caplog.text

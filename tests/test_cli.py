"""Tests for the command-line interface."""

import pandas as pd
import pytest

from keepline.cli import get_all_jobs, main
from tests.support import read_report

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_all_jobs())


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    assert main(["overall_churn", "--source-dir", str(tmp_path)]) == 1
    assert "overall_churn: Table subscribers not found" in capsys.readouterr().err


def test_ask_prints_and_logs_successful_and_blocked_requests(tiny, output, capsys):
    def run_ask(statement: str) -> int:
        dir_args = ["--source-dir", tiny, "--output-dir", str(output)]
        return main(
            [
                "ask",
                *dir_args,
                "--question",
                "How many offers?",
                "--statement",
                statement,
            ]
        )

    assert run_ask("SELECT COUNT(*) AS offers FROM offer_catalogue") == 0
    assert capsys.readouterr().out.startswith(
        "Rows returned: 1\noffers\n28\n\nStatement: SELECT COUNT(*)"
    )
    assert run_ask("DROP TABLE offer_catalogue") == 1
    assert capsys.readouterr().out.startswith("SQL_BLOCKED")
    assert sorted(read_report(output / "audit_log_csv")["result_status"]) == [
        "BLOCKED",
        "SUCCESS",
    ]

"""Tests for the corpus operator CLI."""

import numpy as np
import pandas as pd
import pytest

from keepline.llm.cli import JOBS, main
from keepline.llm.licence_templates import TEMPLATES

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_job_help_lists_options(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--result" in capsys.readouterr().out


def test_counts_tokens_per_document(tmp_path, output):
    np.array([5, 6, 70_000, 70_000, 7], dtype="<u4").tofile(tmp_path / "part.bin")
    options = [
        "--path",
        str(tmp_path),
        "--separator",
        "70000",
        "--token-type",
        "<u4",
        "--result",
        str(output),
    ]
    assert main(["count_document_tokens", *options]) == 0
    assert pd.read_parquet(output).sort_values("document")["n_tokens"].tolist() == [
        2,
        0,
        1,
    ]


def test_licence_scan_succeeds_only_when_files_table_exists(tmp_path, output, capsys):
    args = ["file_licences", "--source-dir", str(tmp_path), "--result", str(output)]
    assert main(args) == 1
    assert "file_licences: Table files not found" in capsys.readouterr().err

    files = {
        "repository": "tools",
        "path": ["LICENSE", "src/main.c"],
        "text": [TEMPLATES["MIT"][0], "int main;"],
    }
    pd.DataFrame(files).to_parquet(tmp_path / "files.parquet")
    assert main(args) == 0
    result_df = pd.read_parquet(output).sort_values("path")
    assert result_df[["licence", "origin"]].to_numpy().tolist() == [
        ["MIT", "licence_file"],
        ["MIT", "inherited"],
    ]

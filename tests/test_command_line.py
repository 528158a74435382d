"""Test running jobs from the command line."""

from pathlib import Path

import pytest

from riskfold.__main__ import build_parser, main
from riskfold.jobs import JOBS
from tests.helpers import published


def test_job_help_includes_docstring_summary(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_job_writes_output_to_result_dir(spark, tiny_data, tmp_path):
    assert (
        main(
            [
                "proportional_sample",
                tiny_data,
                "--size",
                "10",
                "--result-dir",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert len(published(tmp_path, "proportional_sample")) == 10

"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from martsmith.catalog import QUERIES, summary
from martsmith.cli import JOBS

ROOT = Path(__file__).parents[1]


def read_repo_file(path: str) -> str:
    return (ROOT / path).read_text(encoding="utf-8")


def test_every_query_is_documented():
    query_docs = read_repo_file("docs/queries.md")
    for name, query in QUERIES.items():
        assert (
            f"`{name}`" in query_docs
            and summary(query).replace("``", "`") in query_docs
        )


def test_every_command_is_documented():
    guides = read_repo_file("README.md") + read_repo_file("docs/operations.md")
    assert [name for name in JOBS if name.replace("_", "-") not in guides] == []


def test_readme_example_runs(spark, odd_folder, capsys):
    [example] = re.findall(
        r"```python\n(.*?)```", read_repo_file("README.md"), re.DOTALL
    )
    exec(
        example.replace("build_session()", "spark").replace(
            '"exports"', repr(odd_folder)
        ),
        {"spark": spark},
    )
    assert "sales_share" in capsys.readouterr().out

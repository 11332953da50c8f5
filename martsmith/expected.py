"""Reference DuckDB SQL that defines the expected result of each query.

Each statement is a file in the ``sql`` directory next to the query's module, and is kept as simple
as possible. It reads the input tables through views with the same names. An ``-- include: name`` line
is replaced with the contents of a shared file, whose path is relative to the including file.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+)$", re.MULTILINE)


def load_expected_sql(query: Callable) -> str | None:
    """Load the reference SQL for a query function, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _read(path) if path.exists() else None


def _read(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _read(path.parent / match.group(1)).rstrip(),
        path.read_text(encoding="utf-8"),
    )

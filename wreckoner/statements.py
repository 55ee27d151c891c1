"""Reference SQL statements that define the expected query results.

Most queries have a ``sql/<query name>.sql`` file in their package. It is written in the DuckDB
dialect with no regard for scale, and serves as both a precise specification and an independent
test oracle. ``{{name}}`` inside a statement includes the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement."""
    return _INCLUDE.sub(lambda match: load_statement(match[1]), sql)


def load_statement(name: str) -> str:
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))

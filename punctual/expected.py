"""Reference DuckDB SQL that the tests use to compute each query's expected result.

A query's SQL is in `sql/<function name>.sql` in the query's own package and reads the snapshot
tables as views. A `{{ name }}` placeholder expands to the shared fragment `sql/<name>.sql` next to
this module.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "sql"


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as one statement, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _load_sql(path) if path.exists() else None


def expand_fragments(sql: str) -> str:
    return re.sub(
        r"\{\{ (\w+) \}\}",
        lambda match: _load_sql(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        sql,
    )


def _load_sql(path: Path) -> str:
    return expand_fragments(path.read_text(encoding="utf-8").strip())

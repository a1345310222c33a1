"""Reference implementations of the jobs in plain DuckDB SQL.

The queries are stored in the ``sql`` directories next to the jobs. They favour clarity over
performance, and the tests compare each job's output with that of its reference query.
"""

import re
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

_JOB_FOLDERS = (files("billsift.plans") / "sql", files("billsift.streaming") / "sql")
_SHARED_FOLDER = files("billsift.sources") / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference queries by job name, each depending only on the input tables."""
    return {
        name: with_shared_views(sql) for name, sql in _read_sql_files(*_JOB_FOLDERS)
    }


def with_shared_views(sql: str) -> str:
    """Prepend a CTE for each shared view that the query references, directly or transitively."""
    shared_views = dict(_read_sql_files(_SHARED_FOLDER))
    used_views = {}

    def collect_dependencies(query: str) -> None:
        for name, view in shared_views.items():
            if name not in used_views and re.search(rf"\b{name}\b", query):
                collect_dependencies(view)
                used_views[name] = view

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{view})" for name, view in used_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if used_views else sql


def _read_sql_files(*folders: Traversable) -> Iterator[tuple[str, str]]:
    for folder in folders:
        for file in sorted(folder.iterdir(), key=lambda file: file.name):
            yield file.name.removesuffix(".sql"), file.read_text(encoding="utf-8")

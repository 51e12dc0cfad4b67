"""Reference SQL, in the DuckDB dialect, for validating query results.

Each query's SQL is in a ``.sql`` file of the same name next to its module. Tables are referenced
by name, and ``${name}`` expands to the subquery or expression in ``fragments/name.sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if package and (sql_file := files(package) / f"{query.__name__}.sql").is_file():
        return _expand_fragments(sql_file.read_text("utf-8"))
    return None


def _expand_fragments(template: str) -> str:
    def load_fragment(match: re.Match) -> str:
        body = (files(__package__) / "fragments" / f"{match[1]}.sql").read_text("utf-8")
        return f"(\n{_expand_fragments(body)})"

    return _FRAGMENT_PATTERN.sub(load_fragment, template)

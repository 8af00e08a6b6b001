"""Load the DuckDB SQL equivalent of a query from the ``sql`` directory next to its module."""

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable


def _load_sql(sql_dir: Traversable, name: str) -> str:
    template = sql_dir.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{_load_sql(sql_dir, match[1])})", template
    )


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the SQL statement for a query function, or ``None`` if it has no SQL equivalent.

    Each ``{{NAME}}`` placeholder expands to a subquery loaded from ``NAME.sql`` in the same directory.
    """
    sql_dir = resources.files(query.__module__.rpartition(".")[0]).joinpath("sql")
    return (
        _load_sql(sql_dir, query.__name__)
        if sql_dir.joinpath(f"{query.__name__}.sql").is_file()
        else None
    )

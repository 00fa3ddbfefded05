"""What the queries return, stated once more in plain SQL for DuckDB.

The statement of a query lies in ``sql/<query>.sql`` next to its module. It takes
the shortest path to the result with no thought for scale, and the tests compare
the two. The statements share the views in ``sources/sql/views.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_VIEWS = Path(__file__).parent / "sources" / "sql" / "views.sql"


def with_views(select: str) -> str:
    """A statement that may use the shared views, made self-contained."""
    return f"{_VIEWS.read_text()}\nSELECT * FROM (\n{select})"


def check_sql(query: Callable) -> str | None:
    """The self-contained statement for a query function; None if its result is not fixed exactly."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_views(path.read_text()) if path.exists() else None

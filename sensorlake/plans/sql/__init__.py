"""DuckDB reference queries that independently compute each job's result from the input datasets.

`<job>.sql` may start with a `-- uses: a, b` directive that includes files from `shared/`. Each
included file defines common table expressions (CTEs) that the query can reference.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def statement(job: str) -> str:
    """Load a job's reference query with its includes resolved."""
    return resolve_includes((_SQL_DIR / f"{job}.sql").read_text())


def resolve_includes(query: str) -> str:
    """Prepend the shared CTEs listed in the query's leading `-- uses:` directive, if any."""
    uses_match = re.match(r"\s*-- uses: (.+)", query)
    if not uses_match:
        return query
    ctes = [
        (_SQL_DIR / "shared" / f"{name}.sql").read_text()
        for name in uses_match[1].split(", ")
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{query})"

"""Reference SQL for the queries, used as independent checks of the Spark jobs.

Each ``<query>.sql`` file beside this module states one query in plain SQL
over the feed tables (DuckDB dialect). Shared building blocks (typed silver
tables, the identity ladder, the margin fact) are ``<name>.sql`` files too;
a file lists the blocks it reads on its first line as ``-- uses: a, b``, and
``query_sql`` prefixes them as common table expressions in dependency order.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0] if _text(name) else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(name: str) -> str:
    lines = _text(name).splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _closure(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def query_sql(name: str) -> str:
    """Standalone SQL for ``name`` with every block it reads inlined as a CTE."""
    deps: list[str] = []
    _closure(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"


def query_names() -> list[str]:
    """Queries with reference SQL (building blocks start with an underscore)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def all_queries() -> dict[str, str]:
    return {n: query_sql(n) for n in query_names()}

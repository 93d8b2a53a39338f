"""Reference SQL kept beside the queries it states.

Some queries have a plain-SQL statement of their result over the delivered
tables, registered as views under their own names.  Each statement lives in
a ``<name>.sql`` file next to the operator code that computes the same
thing.  A file may start with ``-- uses: a, b`` to name other statements it
reads as views; :func:`load_sql` inlines those as common table expressions,
so every statement returned is self-contained.  The statements serve as
independent checks of the Spark plans (they are run with DuckDB in tests).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.M)


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def sql_names() -> list[str]:
    """Names of all statements in the package."""
    return sorted(_files())


def _text(name: str) -> str:
    return _files()[name].read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def load_sql(name: str) -> str:
    """The statement ``name`` with everything it uses inlined."""
    order: list[str] = []
    _order(name, order)
    ctes = ",\n".join(f"{n} AS (\n{_body(n)}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not _USES.match(ln)]
    return "\n".join(lines).strip().rstrip(";")

"""Reference SQL of the queries, for checking the Spark plans against an independent
engine.

Each query that can be stated in plain SQL has a ``<name>.sql`` file beside the module
that implements it, written for DuckDB over the input tables registered as views under
their table names, at the default report date. A file may build on other queries by
naming them in a first-line comment ``-- uses: a, b``; :func:`sql` inlines those as
common table expressions, so the text it returns runs on its own.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(_files())


def _text(name: str) -> str:
    return _files()[name].read_text()


def _deps(name: str) -> list[str]:
    m = _USES.search(_text(name))
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def _ordered(name: str, seen: dict[str, None]) -> None:
    for d in _deps(name):
        if d not in seen:
            _ordered(d, seen)
    seen.setdefault(name, None)


def sql(name: str) -> str:
    """Stand-alone SQL of query ``name``, with the queries it uses inlined."""
    order: dict[str, None] = {}
    _ordered(name, order)
    deps = [d for d in order if d != name]
    body = _text(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes},\n_query AS (\n{body}\n)\nSELECT * FROM _query"

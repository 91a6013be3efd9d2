"""Reference SQL (DuckDB dialect) stating what each job returns, for cross-checking.

The texts live in ``sql/<job>.sql`` beside this module. They are written against views
named after the delivered tables, in a different form from the Spark plans (``COUNT
DISTINCT`` and ``CASE`` instead of two-level aggregation). A line ``-- @include name``
pulls in the shared fragment ``sql/name.sql`` once; ``-- @provide name`` marks that
fragment as already defined by the file itself, so later includes skip it.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_DIRECTIVE = re.compile(r"^-- @(include|provide) (\w+)\s*$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def expand_text(text: str, seen: set[str] | None = None) -> str:
    """Resolve the include and provide directives of an SQL text."""
    seen = set() if seen is None else seen

    def repl(m: re.Match) -> str:
        kind, inc = m.group(1), m.group(2)
        if inc in seen:
            return ""
        seen.add(inc)
        return "" if kind == "provide" else expand_text(_read(inc), seen)

    return _DIRECTIVE.sub(repl, text)


def reference_sql(name: str) -> str:
    """Full SQL text of job ``name`` with its fragments expanded."""
    return expand_text(_read(name))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))

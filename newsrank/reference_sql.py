"""DuckDB statements that state what each job returns.

Each ``<name>.sql`` file beside the operators is one SELECT over the input
tables (registered as views under their names) and may name other statements
as tables; ``statement(name)`` turns those names into common table
expressions, in dependency order. The statements are a second,
independent formulation used to test the Spark jobs on small data.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIRS = [Path(__file__).parent / d for d in ("operators", "plans", "streaming")]


@lru_cache(maxsize=None)
def _sources() -> dict[str, str]:
    found = {}
    for d in SQL_DIRS:
        for p in sorted(d.glob("*.sql")):
            found[p.stem] = p.read_text()
    return found


def names() -> list[str]:
    return sorted(_sources())


def _deps(name: str, texts: dict[str, str]) -> list[str]:
    body = re.sub(r"--[^\n]*", "", texts[name])
    return [n for n in texts if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def _strip(sql: str) -> str:
    """The statement without comment lines and surrounding blanks."""
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def _substitutions(sql: str) -> dict[str, str]:
    """``-- using table = other`` lines: read ``other`` wherever ``table`` is read."""
    found = {}
    for m in re.finditer(r"^--\s*using\s+(\w+)\s*=\s*(\w+)\s*$", sql, re.M):
        found[m.group(1)] = m.group(2)
    return found


def compose(text: str, name: str = "_main") -> str:
    """A self-contained statement for SQL ``text`` that names statements of
    this library as tables."""
    return statement(name, {name: text})


def statement(name: str, extra: dict[str, str] | None = None) -> str:
    """The self-contained DuckDB statement for ``name``."""
    texts = {**_sources(), **(extra or {})}
    subs = _substitutions(texts[name])
    # Statements a substitute is built from keep reading the original tables.
    keep: set[str] = set()

    def closure(n: str):
        if n in keep:
            return
        keep.add(n)
        for d in _deps(n, texts):
            closure(d)

    for target in subs.values():
        closure(target)
    order: list[str] = []

    def visit(n: str, path: tuple = ()):
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle through {n}")
        for d in _deps(n, texts):
            visit(d, path + (n,))
        for target in subs.values():
            if n not in keep and any(re.search(rf"\b{t}\b", _strip(texts[n])) for t in subs):
                visit(target, path + (n,))
        order.append(n)

    visit(name)

    def body(n: str) -> str:
        text = _strip(texts[n])
        if n not in keep:
            for table, other in subs.items():
                text = re.sub(rf"\b{table}\b", other, text)
        return text

    ctes = [f"{n} AS (\n{body(n)}\n)" for n in order[:-1]]
    main = body(name)
    if not ctes:
        return main
    if main.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + main[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + main

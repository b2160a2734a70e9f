"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file is one SELECT over the raw tables, registered
as views under their own names. A first line ``-- with: a, b`` makes the
statements ``a`` and ``b`` available as common table expressions, so gold
and mart statements build on the silver ones.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _deps(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- with:"):
            return [d.strip() for d in line[len("-- with:"):].split(",") if d.strip()]
    return []


def reference_sql(name: str) -> str:
    """The statement ``name`` with every statement it builds on inlined as a CTE."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(_text(n)):
            if d not in order:
                visit(d)
                order.append(d)

    visit(name)
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"

"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is a standalone query over the stored tables,
registered as views under their table names. A line ``-- include: part``
pulls in ``_part.sql`` (a shared WITH-clause fragment). Tests compare the
Spark jobs with these brute-force statements on small tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.strip().startswith("-- include:"):
            part = line.split(":", 1)[1].strip()
            out.append(_expand((HERE / f"_{part}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


def sql_text(name: str) -> str:
    """The expanded reference SQL of job ``name``."""
    return _expand((HERE / f"{name}.sql").read_text())


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))

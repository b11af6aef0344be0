"""DuckDB SQL that states what some queries return, for comparison in tests.

Each statement expects the intake tables registered as views under their own
names.  The SQL is an independent, cell-by-cell formulation of the same rules
(one row per line and contract column), kept next to the operators in
``landcheck/operators/sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"
SHARED = ("judged_cells.sql", "delivery_facts.sql")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_queries() -> dict[str, str]:
    """Query name to a complete DuckDB statement."""
    prefix = ",\n".join(_strip_comments((SQL_DIR / f).read_text()).strip() for f in SHARED)
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name in SHARED:
            continue
        out[path.stem] = f"WITH {prefix}\n{_strip_comments(path.read_text())}"
    return out

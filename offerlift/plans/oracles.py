"""DuckDB statements that state what some jobs return, used to test them.

Each job with a statement has ``<job>.sql`` in this folder. A statement whose first line is
``-- after: <name>`` continues the WITH clause in ``<name>.sql``. The statements read views
named like the input tables: offer_catalog, profiles and customer_events.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# WITH clauses that other statements continue.
SHARED = {"campaign_panel", "segment_policy", "sent_and_unsent"}


def sql_text(name: str) -> str:
    """The full statement for ``name``, with any shared WITH clause in front."""
    text = (_HERE / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- after:"):
        base = first.split(":", 1)[1].strip()
        return sql_text(base).rstrip() + "\n" + text
    return text


def available() -> list[str]:
    """Names of the jobs that have a statement (the shared clauses are not jobs)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in SHARED)

"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, over
the tables registered as views under their own names.  Files that read the
team-game export use the shared ``games`` and ``labelled`` definitions of
``sql/_games.sql``.  They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def statement(job: str) -> str:
    """The complete statement for ``job``, with the shared definitions in front."""
    body = _read(f"{job}.sql")
    if "games" in body or "labelled" in body:
        return f"WITH {_read('_games.sql')},\nq AS (\n{body}\n)\nSELECT * FROM q"
    return body


def jobs() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))

"""Independent SQL statements of job results, used to test the jobs.

Each ``sql/<job>.sql`` file states, in plain SQL over the tables (each
registered as a view under its own name), what the job of that name
returns. A statement may use another as a subquery by writing its name
between ``@`` signs; names starting with ``_`` are shared pieces, not jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@([A-Za-z_][A-Za-z0-9_]*)@")


def _expand(name: str, texts: dict[str, str], seen: tuple = ()) -> str:
    if name in seen:
        raise ValueError(f"statement {name} includes itself")
    body = texts[name]
    return _INCLUDE.sub(lambda m: "(" + _expand(m.group(1), texts, seen + (name,)) + ")", body)


def oracle_sql() -> dict[str, str]:
    """Job name -> self-contained SQL text, for every job with a statement."""
    texts = {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: _expand(name, texts) for name in texts if not name.startswith("_")}

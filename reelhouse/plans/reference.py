"""Independent reference SQL for the warehouse queries, for DuckDB.

Each query's SQL lives in its own ``.sql`` file in this folder, named for what
it computes. Shared Silver tables are written once as their own files and are
prefixed to a query as common table expressions; a query file names the
tables it reads in a first ``-- needs:`` line. The SQL reads the raw tables as
views under their own names and states results in the plain join-then-group
form, so it checks the pre-aggregated Spark plans independently.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_DIR = os.path.join(_HERE, "sql")


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    first, _, rest = text.partition("\n")
    needs = first[len("-- needs:"):].split() if first.startswith("-- needs:") else []
    body = rest if first.startswith("-- needs:") else text
    return needs, body.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    needs, _ = _read(name)
    for dep in needs:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def reference_sql(name: str) -> str:
    """The standalone SQL of one query, with the Silver tables it needs as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    ctes = [f"{dep} AS (\n{_read(dep)[1]}\n)" for dep in chain[:-1]]
    body = _read(name)[1]
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        # The query's own common table expressions follow the shared ones.
        return f"WITH {', '.join(ctes)},\n{body[4:].lstrip()}"
    return f"WITH {', '.join(ctes)}\n{body}"


def reference_queries() -> dict[str, str]:
    """SQL of every query that has a reference file (Silver building blocks included)."""
    if not os.path.isdir(_DIR):
        return {}
    names = sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {n: reference_sql(n) for n in names}

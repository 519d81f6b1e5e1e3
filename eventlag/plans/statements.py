"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<name>.sql`` file reads the raw tables, or the staged and matched relations
named after their jobs; ``statement(name)`` prefixes the relations it needs as common
table expressions, so the result runs over the raw tables alone.
"""

from __future__ import annotations

import re
from importlib import resources

# Shared relations, in dependency order, with the relations each one reads.
_LAYERS = {
    "stg_recalls": [],
    "stg_outbreaks": [],
    "recall_quarantine": [],
    "outbreak_quarantine": [],
    "firm_recall_summary": [],
    "recall_page_ingest": [],
    "recall_change_history": [],
}


def _text(name: str) -> str:
    body = resources.files("eventlag.plans").joinpath("sql", f"{name}.sql").read_text()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    folder = resources.files("eventlag.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _refers(body: str, relation: str) -> bool:
    return re.search(rf"\b{relation}\b", body) is not None


def statement(name: str) -> str:
    """A self-contained DuckDB query for ``name`` over the raw tables."""
    body = _text(name)
    needed: set[str] = set()
    todo = [layer for layer in _LAYERS if layer != name and _refers(body, layer)]
    while todo:
        layer = todo.pop()
        if layer not in needed:
            needed.add(layer)
            todo.extend(_LAYERS[layer])
    if not needed:
        return body
    ordered = [layer for layer in _LAYERS if layer in needed]
    ctes = ",\n".join(f"{layer} AS (\n{_text(layer)}\n)" for layer in ordered)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"

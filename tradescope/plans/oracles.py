"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

Each ``sql/<name>.sql`` file computes one job's result from the raw tables,
registered as views under their table names.  Shared building blocks live in
``sql/_<name>.sql`` and are prepended as common table expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_BLOCK = re.compile(r"--\s*uses:\s*(.*)")


def _read(name: str) -> str:
    return resources.files("tradescope.plans").joinpath(f"sql/{name}.sql").read_text()


def _blocks_of(text: str) -> list[str]:
    m = _BLOCK.search(text)
    return [b.strip() for b in m.group(1).split(",") if b.strip()] if m else []


def _with_blocks(text: str) -> str:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in _blocks_of(_read(f"_{name}")):
            visit(dep)
        order.append(name)

    for b in _blocks_of(text):
        visit(b)
    if not order:
        return text
    ctes = ",\n".join(f"{b} AS (\n{_strip(_read('_' + b))}\n)" for b in order)
    body = _strip(text)
    if body.lstrip().upper().startswith("WITH "):
        body = body.lstrip()[5:]
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.strip().startswith("-- uses:")).strip().rstrip(";")


@lru_cache(maxsize=1)
def oracle_queries() -> dict[str, str]:
    """Every job's reference SQL by job name."""
    folder = resources.files("tradescope.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = _with_blocks(entry.read_text())
    return out

"""DuckDB statements of what each report returns, kept beside the Spark plans.

They restate the reports in plain SQL over the raw input tables (registered as views
named ``premium_charges``, ``contract_export`` and ``accounting_close``) and serve as
an independent check of the Spark plans. A file may start with ``-- uses: a, b``; the
named files are then prepended as common table expressions, dependencies first.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> tuple[list[str], str]:
    text = (_HERE / f"{name}.sql").read_text()
    uses: list[str] = []
    body_lines = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body_lines.append(line)
    return uses, "\n".join(body_lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


@cache
def statement(name: str) -> str:
    """The complete DuckDB query for ``name``, with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in stack:
            raise ValueError(f"circular dependency through {n}")
        uses, _ = _read(n)
        for dep in uses:
            visit(dep, stack + (n,))
        if n not in order:
            order.append(n)

    visit(name, ())
    deps = order[:-1]
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    code = "\n".join(ln for ln in lines if not ln.startswith("--")).strip()
    if code[:4].upper() == "WITH" and code[4:5].isspace():
        return "\n".join(comments) + f"\nWITH {ctes},\n{code[5:]}"
    return f"WITH {ctes}\n{body}"

"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement reads the raw feeds as views named after them
(``shop_customers`` ...). Statements over the star begin with the shared
definitions in ``operators/sql/star_ctes.sql``. The test suite runs them in
DuckDB and compares with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_STAR = _ROOT / "operators" / "sql" / "star_ctes.sql"


def _body(path: Path) -> str:
    return path.read_text().strip().rstrip(";")


def star_sql(path: Path) -> str:
    """The star definitions followed by the statement in ``path``.

    A statement with its own ``WITH`` list continues the shared one.
    """
    lines = [ln for ln in _body(path).splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    if body[:4].upper() == "WITH":
        body = "," + body[4:]
    return _body(_STAR) + "\n" + body


def statements() -> dict[str, str]:
    """Every reference statement by query name."""
    out: dict[str, str] = {}
    for folder in ("plans/sql", "operators/sql"):
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if path == _STAR:
                continue
            text = path.read_text()
            out[path.stem] = star_sql(path) if text.lstrip().startswith("-- star") else _body(path)
    return out

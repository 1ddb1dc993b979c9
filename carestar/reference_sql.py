"""DuckDB SQL that states what some jobs return, computed straight from the
input tables.  Each statement is a ``.sql`` file beside the code of its job,
named after the job; tests compare the job with it."""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def statements() -> dict[str, str]:
    """Reference SQL by job name."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}

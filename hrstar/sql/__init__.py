"""DuckDB statements that state what some jobs return, for differential tests.

Each ``.sql`` file beside this module is named for the job it checks and
reads the input tables as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out

"""The SQL files beside this module: each states what the query of its name returns, in
DuckDB's dialect, over views named like the landed tables."""

from __future__ import annotations

import os


def check_sql() -> dict[str, str]:
    """SQL text by query name. A file that starts with ``-- continues <name>`` goes on from the
    common table expressions of that other file, whose last line it replaces."""
    folder, texts = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql"), {}
    for file in sorted(os.listdir(folder)):
        if file.endswith(".sql"):
            with open(os.path.join(folder, file), encoding="utf-8") as fh:
                texts[file.removesuffix(".sql")] = fh.read().strip()
    out = {}
    for name, text in texts.items():
        first, _, rest = text.partition("\n")
        base = first.removeprefix("-- continues ") if first.startswith("-- continues ") else None
        out[name] = f"{texts[base].rsplit('\n', 1)[0]}\n{rest}" if base else text
    return out

"""Reference SQL (DuckDB dialect) stating what some jobs return, over tables registered by name."""

from __future__ import annotations

import os

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, one ``.sql`` file per job beside the job code."""
    out = {}
    for name in sorted(os.listdir(_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out

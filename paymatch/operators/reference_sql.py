"""DuckDB statements stating what some queries return, kept beside the
operators as ``<query name>.sql`` files and used to cross-check them."""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Query name -> SQL over the input tables registered as views."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out

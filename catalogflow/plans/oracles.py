"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file in sql/ is named for the job it checks and reads the tables as
views under their own names.  Trimming follows the library's rule: Unicode
white space and U+001C..U+001F at both ends.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def all_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out

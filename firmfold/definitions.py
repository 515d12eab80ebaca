"""Reference SQL definitions of the datasets, in the DuckDB dialect.

Each `.sql` file next to a job defines its expected output and is not optimized for scale. The
tests compare the Spark jobs against these definitions.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Load `<name>.sql`, recursively expanding each `${other}` reference to its definition."""
    files = [
        path
        for folder in (_PACKAGE_DIR, *extra_dirs)
        for path in folder.rglob(f"{name}.sql")
    ]
    if len(files) != 1:
        raise LookupError(f"Expected one file {name}.sql, found {len(files)}.")
    sql = files[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda ref: "\n" + load_sql_definition(ref[1], extra_dirs), sql
    )

"""DataFrame operators: each takes and returns DataFrames, lazily.

Some operators have a reference statement in DuckDB SQL beside them
(`<name>.sql`), written separately from the DataFrame code and used by the
tests to cross-check results over the same tables."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL statement `<name>.sql` kept in this package.
    `{other}` in it stands for the statement of that name."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z]\w+)\}", lambda used: f"(\n{reference_sql(used[1])})", text)


def reference_sql_names() -> list[str]:
    """Names of all reference SQL statements kept in this package."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))

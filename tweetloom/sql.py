"""Reference SQL for the library's queries, in the DuckDB dialect.

Most queries have a `.sql` file next to their implementation that defines the result as simply as
possible, ignoring scalability. A file may start with `-- uses: a, b` to depend on other files.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_statement(name_or_path: str | Path) -> str:
    """Build a standalone query over the input tables, with a file and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(path: Path) -> None:
        sql_text = path.read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(sql_text)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            if dependency not in ctes:
                collect_ctes(sql_files()[dependency])
        ctes[path.stem] = _USES_PATTERN.sub("", sql_text).strip()

    path = name_or_path if isinstance(name_or_path, Path) else sql_files()[name_or_path]
    collect_ctes(path)
    cte_sql = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {path.stem}"

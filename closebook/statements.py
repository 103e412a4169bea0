"""DuckDB reference queries, stored alongside the plans, that independently define their expected results.

Each statement is a single SELECT in ``<name>.sql``. ``-- uses: a, b`` headers declare the statements
it depends on and reads as tables. A dependency without a file is a table that the caller must provide.
"""

import re
from pathlib import Path


class SqlStatements:
    """SQL statements loaded from this package and any ``extra_folders``."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._sql = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._sql

    def text(self, name: str) -> str:
        """Return the statement's SQL with its dependencies prepended as CTEs."""
        ctes = (
            f"{dep} AS (\n{self._sql[dep]})"
            for dep in self._closure(name)
            if dep in self
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def is_self_contained(self, name: str) -> bool:
        """Return whether the statement exists and requires only the source tables."""
        return all(dep in self for dep in self._closure(name))

    def _closure(self, name: str) -> list[str]:
        headers = re.findall(r"^-- uses: (.+)$", self._sql.get(name, ""), re.MULTILINE)
        direct_deps = [dep for header in headers for dep in header.split(", ")]
        return list(
            dict.fromkeys(
                [
                    *(
                        transitive_dep
                        for dep in direct_deps
                        for transitive_dep in self._closure(dep)
                    ),
                    name,
                ]
            )
        )

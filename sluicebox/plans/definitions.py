"""Reference SQL definitions, which the tests run on DuckDB and compare with the jobs' results.

Each ``sql/<name>.sql`` next to a job is one ``SELECT`` over the datasets of an extract. A
``-- uses: a, b`` line includes other definitions as CTEs. ``a(source)`` is definition ``a`` reading
from ``source`` instead of ``recent_changes``, aliased as ``a_of_source``.
``a(b=c)`` is definition ``a`` with its dependency ``b`` replaced by ``c``, aliased as ``a_of_c``.
"""

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REFERENCE = re.compile(r"(\w+)(?:\((?:(\w+)=)?(\w+)\))?")


class SqlDefinitions:
    """Registry of the SQL definitions in this package and any additional directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str, dependency: str = "", replacement: str = "") -> str:
        """Render a definition as a SQL statement, self-contained except for any ``replacement``."""
        sql = self._files[name].read_text(encoding="utf-8")
        references = [
            ref for line in _USES.findall(sql) for ref in _REFERENCE.findall(line)
        ]
        if not references:
            return sql
        ctes = ",\n".join(
            (
                f"{dependency} AS (FROM {replacement})"
                if ref[0] == dependency
                else self._named(*ref)
            )
            for ref in references
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{sql})"

    def _named(self, name: str, dependency: str, source: str) -> str:
        statement = self.statement(name, dependency, source)
        if source and not dependency:
            statement = statement.replace("recent_changes", source)
        return f"{name}{source and '_of_'}{source} AS (\n{statement})"

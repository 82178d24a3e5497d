"""Reference implementations of the jobs for the current season, in plain DuckDB SQL.

The ``sql`` directories next to the jobs contain one query file per result. The queries use different algorithms from
the jobs (no tiling, no Arrow UDFs, brute-force comparison of edge pairs), so they only suit small datasets. The tests
compare their results with the job output.

A query references another by name, as if it were a table. The directive ``-- replace parcels by live_parcels``
substitutes ``live_parcels`` for ``parcels`` in that query and all of its dependencies.
"""

import re
from collections.abc import Collection, Iterable
from pathlib import Path

_TABLE_REFERENCE_RE = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_REPLACE_DIRECTIVE_RE = re.compile(r"^-- replace (\w+) by (\w+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of the SQL files in this package and any additional packages with the same layout."""

    def __init__(self, *packages: Path):
        files = (
            file
            for package in (Path(__file__).parent, *packages)
            for file in package.glob("*/sql/*.sql")
        )
        self.texts = {file.stem: file.read_text() for file in files}

    def reads(self, name: str) -> list[str]:
        """Return a query's direct dependencies: its replacement tables, if any, or else the queries it references."""
        replacements = [
            new for _, new in _REPLACE_DIRECTIVE_RE.findall(self.texts[name])
        ]
        return replacements or self._named_in(name)

    def statement(self, name: str, materialized: Collection[str] = ()) -> str:
        """Build one SQL statement for a query, adding a CTE for each dependency not already ``materialized``."""
        return self._with(self._steps(self.reads(name), materialized), self._body(name))

    def _named_in(self, name: str) -> list[str]:
        return [
            table
            for table in _TABLE_REFERENCE_RE.findall(self.texts[name])
            if table in self.texts
        ]

    def _steps(
        self, names: Iterable[str], materialized: Collection[str]
    ) -> dict[str, str]:
        ctes = {}
        for name in names:
            if name not in materialized and name not in ctes:
                ctes |= self._steps(self.reads(name), {*materialized, *ctes}) | {
                    name: self._body(name)
                }
        return ctes

    def _body(self, name: str) -> str:
        overrides = {
            old: f"SELECT * FROM {new}\n"
            for old, new in _REPLACE_DIRECTIVE_RE.findall(self.texts[name])
        }
        return self._with(
            overrides and overrides | self._steps(self._named_in(name), overrides),
            self.texts[name],
        )

    @staticmethod
    def _with(ctes: dict[str, str], body: str) -> str:
        cte_sql = ",\n".join(
            f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM (\n{body})\n" if ctes else body

"""SQL specifications: independent DuckDB reference queries that define each job's expected output.

Each spec lives in the ``sql`` directory next to its job and reads the raw tables by name. Tests compare the
job's output against it. Two placeholders keep the files short:

``${name}``
    the result of the file ``name.sql``, as a table;
``${name: a, b}``
    the expression or query in ``name.sql``, in parentheses and with ``$1`` and ``$2`` substituted.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_PATTERN = re.compile(r"\$\{(\w+)\}")
_TEMPLATE_PATTERN = re.compile(r"\$\{(\w+): ([^{}]+)\}")


class Specs:
    """Registry of the library's SQL specifications and any others found under the given directories."""

    def __init__(self, *extra_dirs: Path):
        roots = (Path(__file__).parent, *extra_dirs)
        self._files = {
            path.stem: path for root in roots for path in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Render a spec as a single SELECT, with its dependencies as common table expressions (CTEs)."""
        ctes: dict[str, str] = {}

        def render(spec_name: str, *arguments: str) -> str:
            sql = self._files[spec_name].read_text(encoding="utf-8")
            for position, argument in enumerate(arguments, 1):
                sql = sql.replace(f"${position}", argument)
            sql = _TABLE_PATTERN.sub(lambda match: register_cte(match[1]), sql)
            return _TEMPLATE_PATTERN.sub(
                lambda match: f"({render(match[1], *match[2].split(', '))})", sql
            )

        def register_cte(table: str) -> str:
            if table not in ctes:
                ctes[table] = render(table)
            return table

        register_cte(name)
        definitions = ",\n".join(
            f"{table} AS (\n{body})" for table, body in ctes.items()
        )
        return f"WITH {definitions}\nSELECT * FROM {name}"

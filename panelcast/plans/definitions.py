"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The statements are in the ``sql`` directories next to the jobs. They document the expected results,
and the tests validate the Spark jobs against them. A statement can select from others by declaring
them as dependencies in a ``-- uses:`` line.
"""

import re
from functools import cache
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        files("panelcast") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.iterdir()
        if path.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def build_query(name: str) -> str:
    """Build a single query for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

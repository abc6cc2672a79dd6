"""Reference queries in plain DuckDB SQL, used to verify the Spark results independently.

Each package keeps its queries in its ``sql`` directory, one file per result. They reference input tables by name. A
first line ``-- uses: a, b`` declares a query's dependencies on other results. They favour readability over speed.
"""

import re
from functools import cache
from pathlib import Path

USES_PREFIX = "-- uses:"
OVER_PATTERN = re.compile(r"\{(\w+) over (\w+)\}")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _dependency_order(name: str) -> list[str]:
    """Return a query's transitive dependencies in topological order, followed by its own name."""
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(USES_PREFIX).split(",")
        if first_line.startswith(USES_PREFIX)
        else []
    )
    return [
        *dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in _dependency_order(direct_dep.strip())
        ),
        name,
    ]


def has_check_sql(name: str) -> bool:
    """Return whether a reference query exists for this result."""
    return name in _load_statements()


def build_check_sql(name: str) -> str:
    """Build a self-contained SQL statement for a result, with its dependencies as CTEs.

    The placeholder ``{a over b}`` expands to query ``a`` evaluated with result ``b`` in place of ``invoice_lines``.
    """
    *deps, target = _dependency_order(name)
    ctes = ",\n".join(f"{dep} AS (\n{_expand_placeholders(dep)})" for dep in deps)
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_placeholders(target)})"
        if deps
        else _expand_placeholders(target)
    )


def _expand_placeholders(name: str) -> str:
    return OVER_PATTERN.sub(
        lambda match: f"(WITH invoice_lines AS (SELECT * FROM {match[2]}) SELECT * FROM (\n{build_check_sql(match[1])}))",
        _load_statements()[name],
    )

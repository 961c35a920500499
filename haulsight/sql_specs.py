"""DuckDB SQL specs that define each query's expected result independently of the Spark code.

Each ``sql/<name>.sql`` file next to a ``queries`` module is one SELECT over the input tables. An
optional first line ``-- uses: a, b`` declares the other specs that it references as tables.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _read_spec_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_spec_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    resolved_deps = [
        spec for dep in direct_deps for spec in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*resolved_deps, name]))


def has_spec(name: str) -> bool:
    """Return True if the query has a SQL spec."""
    return name in _read_spec_files()


def build_spec_sql(name: str) -> str:
    """Build the full SQL statement for a spec, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS (\n{_read_spec_files()[spec]})"
        for spec in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

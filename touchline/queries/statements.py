"""Reference DuckDB SQL that defines each query's expected output from the input tables.

The statements favour readability over speed and share no logic with the Spark code. The directive
`-- uses: a, b=c` includes `sql/parts/a.sql` as CTE `a` and `sql/parts/c.sql` as CTE `b`. The alias
also applies to later includes that use `b`.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with its includes resolved."""
    return resolve_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def resolve_includes(sql: str) -> str:
    """Recursively resolve the `-- uses:` directives in `sql` and prepend the includes as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(text: str) -> str:
        for include in (
            entry for line in _USES_PATTERN.findall(text) for entry in line.split(", ")
        ):
            name, _, file_stem = include.partition("=")
            if name not in ctes:
                path = _SQL_DIR / "parts" / f"{file_stem or name}.sql"
                ctes[name] = collect_ctes(path.read_text(encoding="utf-8"))
        return _USES_PATTERN.sub("", text).strip()

    body = collect_ctes(sql)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{name} AS (\n{text}\n)" for name, text in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body}\n)"

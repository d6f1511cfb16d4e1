"""Reference implementations in DuckDB SQL, used to verify the Spark queries independently."""

from __future__ import annotations

import re
from importlib.resources import files

# Text normalization macros used by the SQL files. DuckDB's lower() lacks Unicode's final sigma rule.
_SPACE = r"[\pZ\x09-\x0D\x1C-\x1F\x85]+"
_TRIMMED = f"nullif(regexp_replace({{}}, '^{_SPACE}|{_SPACE}$', '', 'g'), '')"
_SQL_MACROS = {
    "trimmed": _TRIMMED,
    "folded": rf"lower(regexp_replace({_TRIMMED}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))",
}
_SQL_FOLDER = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())


def reference_sql(name: str) -> str:
    """Return a query's SQL with macros expanded. The SQL expects each table as a view of the same name."""
    statement = (_SQL_FOLDER / f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\b(trimmed|folded)\((\w+)\)",
        lambda match: _SQL_MACROS[match[1]].format(match[2]),
        statement,
    )

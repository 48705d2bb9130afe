"""Access to the SQL files that state, for DuckDB, what some jobs return."""

from __future__ import annotations

from importlib import resources
from pathlib import PurePath


def sql_beside(module_file: str, name: str) -> str:
    """Text of ``<name>.sql`` in the folder of ``module_file``, a module of a direct subpackage; it
    may lie in a zip file."""
    package = f"{__name__.split('.')[0]}.{PurePath(module_file).parent.name}"
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")

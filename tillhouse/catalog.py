"""Discover the ready-to-run queries and load the reference SQL that defines their expected results."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "sources",
    "model",
    "plans",
    "analytics",
    "quality",
    "incremental",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    modules = [importlib.import_module(f"tillhouse.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or None if it has no SQL equivalent.

    The statement is loaded from the ``sql`` directory in the query's package. It reads views named
    after the raw tables and may use the definitions in ``shared_definitions.sql``. It is written
    for clarity and used to test the Spark implementation.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_definitions(statement: str) -> str:
    """Wrap a DuckDB query so that it can use the shared definitions of cleaned orders and CSV records."""
    shared_sql = (resources.files("tillhouse") / "shared_definitions.sql").read_text(
        "utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{statement}\n)"

"""Save and load a lake's build metadata, so later jobs can rebuild it with the same configuration.

The order key is stored alongside silver. Each gold release stores the builder function and options for every table.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.kpis import channel_kpis, kpi_dashboard
from tillhouse.model.dimensions import dim_customer, dim_date, dim_product, dim_region
from tillhouse.model.fact import channel_fact, fact_sales
from tillhouse.storage import files
from tillhouse.storage.lake import Lake
from tillhouse.storage.releases import Release

GoldTableBuilders = Mapping[str, Callable[[DataFrame], DataFrame]]

# Allowlist of builders that stored metadata may reference, so loading it never runs arbitrary code.
_DIMENSION_BUILDERS = (dim_customer, dim_product, dim_region, dim_date)
_BUILDERS = {
    builder.__name__: builder
    for builder in (
        *_DIMENSION_BUILDERS,
        fact_sales,
        channel_fact,
        kpi_dashboard,
        channel_kpis,
    )
}


class UnknownRecipeError(LookupError):
    """Raised when a lake has no build metadata for a table."""


def save_order_key(lake: Lake, order_key: Sequence[str]) -> None:
    """Save the key columns that uniquely identify an order in silver."""
    files.write_text(lake.spark, _order_key_path(lake), json.dumps(list(order_key)))


def load_order_key(lake: Lake) -> tuple[str, ...]:
    """Load the key columns that uniquely identify an order in silver."""
    return tuple(_read_json(lake.spark, _order_key_path(lake)))


def save_gold_builders(release: Release, gold_tables: GoldTableBuilders) -> None:
    """Save the builder name and options for each table in a release. Call before committing the release."""
    builder_specs = {name: _describe(builder) for name, builder in gold_tables.items()}
    files.write_text(
        release.spark, _gold_tables_path(release), json.dumps(builder_specs, indent=2)
    )


def load_gold_builders(release: Release) -> GoldTableBuilders:
    """Load the functions that build a release's tables from silver. Raise if any table used a custom builder."""
    builder_specs = _read_json(release.spark, _gold_tables_path(release))
    if custom_tables := [name for name, spec in builder_specs.items() if spec is None]:
        raise UnknownRecipeError(
            f"pass the functions that build the gold tables: {', '.join(custom_tables)} had its own"
        )
    return {
        name: partial(_BUILDERS[spec["function"]], **spec["options"])
        for name, spec in builder_specs.items()
    }


def _describe(builder: Callable) -> dict | None:
    bound_builder = partial(builder)
    is_supported = bound_builder.func in _BUILDERS.values() and not bound_builder.args
    return (
        {"function": bound_builder.func.__name__, "options": bound_builder.keywords}
        if is_supported
        else None
    )


def _read_json(spark: SparkSession, path: str) -> list | dict:
    if not files.exists(spark, path):
        raise UnknownRecipeError(
            f"{path} is missing; building the lake again writes it"
        )
    return json.loads(files.read_text(spark, path))


def _order_key_path(lake: Lake) -> str:
    return lake.path("silver", "_order_key.json")


def _gold_tables_path(release: Release) -> str:
    return f"{release.folder}/_tables.json"

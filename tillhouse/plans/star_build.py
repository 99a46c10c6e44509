"""Main pipeline: load raw orders into bronze and silver, run the quality gates, and build gold.

Each layer is written and read back, so deduplication runs once regardless of the number of gold
tables. Gold is committed as a single release, and only if both gates pass. Restarting a build
with the same ``load_id`` skips the tables it has already completed.
"""

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.analytics.kpis import kpi_dashboard
from tillhouse.functions.money import total
from tillhouse.functions.parsing import finite
from tillhouse.model import dimensions
from tillhouse.model.bronze import to_bronze
from tillhouse.model.fact import fact_sales
from tillhouse.model.silver import ORDER_KEY, KeepStrategy, to_silver
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.task_size import bounded_tasks
from tillhouse.plans.recipes import (
    GoldTableBuilders,
    save_gold_builders,
    save_order_key,
)
from tillhouse.quality.gates import GateResult, Gates
from tillhouse.storage.lake import BRONZE_TABLE, SILVER_TABLE, Lake
from tillhouse.storage.releases import Release, validate_load_id
from tillhouse.storage.workspace import materialize

logger = logging.getLogger(__name__)

FACT_AND_KPIS: GoldTableBuilders = {
    "fact_sales": fact_sales,
    "kpi_dashboard": kpi_dashboard,
}


def star_tables(
    policy: dimensions.DedupPolicy = "last",
    region_order: dimensions.RegionOrder = "alphabetical",
    padded_dates: bool = False,
) -> GoldTableBuilders:
    """Return the functions that build the four dimensions, the fact table and the KPI table from silver."""
    return {
        "dim_customer": partial(dimensions.dim_customer, policy=policy),
        "dim_product": partial(dimensions.dim_product, policy=policy),
        "dim_region": partial(dimensions.dim_region, order=region_order),
        "dim_date": partial(dimensions.dim_date, padded=padded_dates),
        **FACT_AND_KPIS,
    }


@dataclass(frozen=True)
class BuildResult:
    """The stored tables and gate results of a build. ``gold`` is empty if a gate failed."""

    bronze: DataFrame
    silver: DataFrame
    gates: list[GateResult]
    gold: dict[str, DataFrame]

    @property
    def passed(self) -> bool:
        """Whether both quality gates passed, allowing gold to be committed."""
        return all(gate.passed for gate in self.gates)

    def inventory(self) -> DataFrame:
        """Return one row per stored table with its layer, row count and total cleaned sales, if it has any."""
        tables = [
            ("bronze", BRONZE_TABLE, self.bronze.select()),
            ("silver", SILVER_TABLE, self.silver),
        ]
        tables += [("gold", name, df) for name, df in self.gold.items()]
        return reduce(
            DataFrame.unionByName,
            [
                table_totals(name, df).withColumn("layer", lit(layer))
                for layer, name, df in tables
            ],
        ).select("table_name", "layer", "row_count", "total_sales")


@dataclass
class StarBuild:
    """A single load of raw orders into a lake. ``raw`` must contain the ten order fields and ``ingest_seq``."""

    raw: DataFrame
    lake: Lake
    gold_tables: GoldTableBuilders = field(default_factory=star_tables)
    gates: Gates | None = field(default_factory=Gates)
    keep: KeepStrategy = "first"
    date_format: str | None = None
    ingestion_ts: dt.datetime | None = None
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    order_key: Sequence[str] = ORDER_KEY

    def __post_init__(self) -> None:
        validate_load_id(self.load_id)

    def run(self) -> BuildResult:
        """Run or resume the build. A failed gate is logged and leaves the live gold release unchanged."""
        gold = self.stage_gold(self.gold_tables)
        if gold and self._release != self.lake.gold.live():
            save_gold_builders(self._release, self.gold_tables)
            self.lake.gold.commit(self._release)
            logger.info(
                "load %s is live as release %d", self.load_id, self._release.number
            )
        return BuildResult(self._bronze, self._silver, self._gate_results, gold)

    def stage_gold(self, table_names: Iterable[str]) -> dict[str, DataFrame]:
        """Write bronze and silver and, if the gates pass, stage the given gold tables without exposing them to readers."""
        with bounded_tasks(self._bronze):
            if not all(gate.passed for gate in self._gate_results):
                return {}
            table_names, silver, release, builders = (
                list(table_names),
                self._silver,
                self._release,
                self.gold_tables,
            )
            staged_dfs = run_in_parallel(
                self.lake.spark,
                lambda name: release.write(name, builders[name](silver)),
                table_names,
            )
        return dict(zip(table_names, staged_dfs))

    @cached_property
    def _bronze(self) -> DataFrame:
        return self.lake.bronze.write_once(
            to_bronze(self.raw, self.ingestion_ts), self.load_id
        )

    @cached_property
    def _silver(self) -> DataFrame:
        cleaned_df = to_silver(
            self._bronze, self.keep, self.date_format, self.order_key
        )
        save_order_key(self.lake, self.order_key)
        if self.lake.file_format == "parquet":
            return self.lake.silver.write_once(cleaned_df, self.load_id)
        # Materialize a shared Parquet copy so the gates and gold tables don't each re-parse the CSV.
        if self.lake.silver.holds(self.load_id):
            return materialize(self.lake.silver.read(cleaned_df.schema))
        cleaned_df = materialize(cleaned_df)
        self.lake.silver.write_once(cleaned_df, self.load_id)
        return cleaned_df

    @cached_property
    def _gate_results(self) -> list[GateResult]:
        results = self.gates.check(self._silver) if self.gates else []
        for gate in results:
            logger.log(
                logging.INFO if gate.passed else logging.ERROR,
                "load %s: gate %s",
                self.load_id,
                gate,
            )
        return results

    @cached_property
    def _release(self) -> Release:
        live_release = self.lake.gold.live()
        return (
            live_release
            if live_release and live_release.load_id == self.load_id
            else self.lake.gold.stage(self.load_id)
        )


def table_totals(name: str, df: DataFrame) -> DataFrame:
    """Return one row with the table name, row count and sum of finite sales (null if there is no sales column)."""
    sales_col = next(
        (col_name for col_name in ("sales", "total_sales") if col_name in df.columns),
        None,
    )
    amounts = df.select(
        (finite(col(sales_col)) if sales_col else lit(None).cast("double")).alias(
            "amount"
        )
    )
    return amounts.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        when(lit(bool(sales_col)), total("amount")).alias("total_sales"),
    )

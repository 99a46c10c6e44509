"""Quality gates for a load: a minimum order count and a positive sales total."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillhouse.functions.money import total


class GateResult(NamedTuple):
    """The observed value, threshold and outcome of a single quality gate."""

    check_name: str
    observed: float
    threshold: float
    passed: bool

    def __str__(self) -> str:
        outcome = "passed" if self.passed else "failed"
        return f"{self.check_name} {outcome} (observed {self.observed:.15g}, threshold {self.threshold:.15g})"


@dataclass(frozen=True)
class Gates:
    """Quality thresholds for a load. By default, sales with a null region are excluded, matching the dashboard."""

    min_orders: int = 1000
    regional_sales_only: bool = True

    def measures(self) -> list[Column]:
        """Return the ``orders`` and ``total_sales`` aggregate expressions that the gates evaluate on cleaned orders."""
        sales_filter = col("region").isNotNull() if self.regional_sales_only else None
        return [
            count("*").alias("orders"),
            total("sales", sales_filter).alias("total_sales"),
        ]

    def passed(self) -> Column:
        """Return a predicate that is true when a row of ``measures`` passes both gates."""
        return self._has_enough_orders() & self._has_positive_sales()

    def report(self, orders: DataFrame) -> DataFrame:
        """Return one row per gate from a single pass over the orders. Both gates are evaluated even if one fails."""
        checks = [
            ("min_rows", col("orders"), self.min_orders, self._has_enough_orders()),
            ("positive_total", col("total_sales"), 0, self._has_positive_sales()),
        ]
        result_structs = [
            struct(
                lit(name), observed.cast("double"), lit(float(threshold)), passed
            ).cast(
                "struct<check_name: string, observed: double, threshold: double, passed: boolean>"
            )
            for name, observed, threshold, passed in checks
        ]
        return orders.agg(*self.measures()).select(inline(array(*result_structs)))

    def check(self, orders: DataFrame) -> list[GateResult]:
        """Evaluate the gates and collect the results."""
        return [GateResult(*row) for row in self.report(orders).collect()]

    def _has_enough_orders(self) -> Column:
        return col("orders") >= self.min_orders

    @staticmethod
    def _has_positive_sales() -> Column:
        return col("total_sales") > 0

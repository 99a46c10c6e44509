"""Column expressions for order labels and calendar keys."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, trunc, when, year

# An order gets the first segment whose threshold its sales exceed, or the base segment otherwise.
SEGMENT_BOUNDS = (("High Value", 1000), ("Medium Value", 500))
BASE_SEGMENT = "Low Value"


def value_segment(sales: Column) -> Column:
    """Label an order by its sales. Thresholds are exclusive, so exactly 500 is still Low Value."""
    (top_label, top_threshold), *lower_segments = SEGMENT_BOUNDS
    segment = when(sales > top_threshold, top_label)
    for label, threshold in lower_segments:
        segment = segment.when(sales > threshold, label)
    return segment.otherwise(BASE_SEGMENT)


def order_month() -> Column:
    """Return the first day of the order's month, aliased as ``month``."""
    return trunc("order_date", "month").alias("month")


def order_year() -> Column:
    """Return the order's calendar year, aliased as ``year``."""
    return year("order_date").alias("year")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a sorted, comma-separated string."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )

"""Time-based train/test split that holds out the most recent days to evaluate models on unseen orders."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Placeholder for when no order has a date, in which case any cutoff selects no rows.
_EMPTY_CUTOFF = dt.date(1970, 1, 1)


def cutoff_date(orders: DataFrame, holdout_days: int) -> dt.date:
    """Return the last date of the training period, ``holdout_days`` before the latest order."""
    latest_date = orders.agg(F.max("order_date")).first()[0]
    return (
        latest_date - dt.timedelta(days=holdout_days) if latest_date else _EMPTY_CUTOFF
    )

"""Monetary arithmetic that gives the same result regardless of row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.schemas import REVENUE_TYPE

# A running total: an exact decimal part, plus a remainder for anything beyond the decimal's range or scale.
BALANCE_TYPE = "struct<exact: decimal(38,8), rest: double>"


def to_cents(amount: str) -> Column:
    """Convert an amount to cents, as a double that is integral whenever the amount is whole cents.

    Integral doubles sum exactly in any order (up to about 90 trillion currency units), at the speed
    of plain doubles. Fractional cents and very large amounts are kept, with ordinary double precision.
    """
    return expr(
        f"if(rint(`{amount}` * 100) / 100 = `{amount}`, rint(`{amount}` * 100), `{amount}` * 100)"
    )


def total(amount: str, where: Column | None = None) -> Column:
    """Sum an amount column, optionally filtered by ``where``. Return 0 if no rows match."""
    cents = to_cents(amount) if where is None else when(where, to_cents(amount))
    return coalesce(F.sum(cents) / 100, lit(0.0))


def mean(amount: str) -> Column:
    """Return the mean of an amount column."""
    return avg(to_cents(amount)) / 100


def sum_rounded_cents(amount: str) -> Column:
    """Round each amount half up to cents and return the sum in whole cents, as a double.

    The sum uses decimal arithmetic. Amounts too large for cent precision are summed separately, so none is lost.
    """
    fits_decimal = F.abs(amount) < 1e15
    decimal_sum = F.sum(when(fits_decimal, col(amount).try_cast("decimal(18,2)")))
    return (
        zeroifnull(decimal_sum * 100).cast("double")
        + zeroifnull(F.sum(when(~fits_decimal, col(amount)))) * 100
    )


def as_balance(amount: Column) -> Column:
    """Convert an amount to a balance struct that can be added to a running total and later retracted."""
    exact = when(F.abs(amount) < 1e24, amount).otherwise(0).cast("decimal(38,8)")
    return struct(exact.alias("exact"), (amount - exact.cast("double")).alias("rest"))


def balance_sum(balance: Column | str) -> Column:
    """Sum a column of balance structs into a single balance."""
    balance = col(balance) if isinstance(balance, str) else balance
    return struct(*[F.sum(balance[field]).alias(field) for field in ("exact", "rest")])


def balance_value(balance: str) -> Column:
    """Convert a balance struct to a double."""
    return col(balance)["exact"].cast("double") + col(balance)["rest"]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null if the denominator is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def revenue(sales: str = "sales", quantity: str = "quantity") -> Column:
    """Sales times quantity, rounded half up to cents; null beyond ``decimal(18,2)``.

    A product of doubles can land just under a half cent (1.15 x 1.5) and round the wrong way. The
    usual case, whole cents times whole units, is exact as an integer. Otherwise the 17 decimal digits
    of both factors are multiplied as integers, because Spark would round a product of fractions.
    """
    price = f"`{sales}`"
    units = f"`{quantity}`"
    result_type = REVENUE_TYPE.simpleString()
    cents = f"rint({price} * 100)"
    formatted_factors = [
        f"format_string('%.16e', {factor})" for factor in (price, units)
    ]
    significand = " * ".join(
        f"try_cast(replace(substring_index({text}, 'e', 1), '.') AS decimal(17,0))"
        for text in formatted_factors
    )
    exponent = " + ".join(
        f"try_cast(substring_index({text}, 'e', -1) AS int) - 16"
        for text in formatted_factors
    )
    return expr(f"""CASE
          WHEN {cents} / 100 = {price} AND rint({units}) = {units} AND abs({cents} * {units}) < 1e15
            THEN cast(cast(bigint({cents} * {units}) AS decimal(15,0)) * 0.01 AS {result_type})
          WHEN abs({price} * {units}) < 1e-3 THEN 0
          ELSE try_cast(concat({significand}, 'E', {exponent}) AS {result_type})
        END""")

"""Column functions for prices and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column


def price_or_null(price: ColumnOrName = "price") -> Column:
    """Replace NaN prices with null so that NaN does not propagate through sums."""
    return F.nanvl(price, F.lit(None))


def sum_prices(price: ColumnOrName = "price") -> Column:
    """Sum the prices that are neither null nor NaN, returning 0 if there are none."""
    return F.coalesce(F.sum(price_or_null(price)), F.lit(0.0))


def to_cents(amount: ColumnOrName) -> Column:
    """Round the amount half up to the nearest cent.

    Floating-point sums vary slightly with the order of addition. Rankings compare rounded
    amounts so that equal revenues tie on every run.
    """
    return F.round(amount, 2)


def whole_currency(amount: ColumnOrName, symbol: str = "$") -> Column:
    """Format the amount in whole currency units, e.g. 1025.9 as ``$1025``.

    Truncates toward zero and returns null if the amount does not fit in a 64-bit integer.
    """
    amount = as_column(amount)
    truncated = F.when(amount < float(2**63), amount.try_cast("long"))
    return F.concat(F.lit(symbol), truncated.cast("string"))

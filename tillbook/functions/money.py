"""Exact arithmetic on prices, quantities and sales amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide

TOTAL_TYPE = "decimal(31,2)"
AVERAGE_TYPE = "decimal(34,12)"


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum; null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def decimal_average(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` to 12 decimal places, rounding half away from zero; null if ``count`` is 0.

    ``avg`` keeps only six decimal places. These operand types give the division itself a scale of exactly 12.
    """
    return try_divide(amount.cast("decimal(28,2)"), count.cast("decimal(9,0)")).cast(
        AVERAGE_TYPE
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_quantity(quantity: Column) -> Column:
    """Round to the nearest integer, half to even; null for NaN, infinities and values that overflow 32 bits."""
    return rint(quantity).try_cast("int")

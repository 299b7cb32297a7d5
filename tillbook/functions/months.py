"""Calendar month expressions and window specifications."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import month, trunc, year


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def calendar_month_window(month_col: str, *partition_cols: str) -> WindowSpec:
    """Return a window in which ``rangeBetween`` counts calendar months, including months with no rows.

    Use it only on monthly aggregates, so that each partition has one row per month regardless of data volume.
    """
    return Window.partitionBy(*partition_cols).orderBy(month_index(month_col))


def trailing_months_window(
    month_col: str, num_months: int, *partition_cols: str
) -> WindowSpec:
    """Return a window of ``num_months`` calendar months ending at the row's month. Null months form their own frame."""
    return calendar_month_window(month_col, *partition_cols).rangeBetween(
        1 - num_months, 0
    )

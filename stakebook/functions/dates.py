"""Calendar and fiscal date arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period lengths in months.
MONTHS_PER_MONTH = 1
MONTHS_PER_QUARTER = 3
MONTHS_PER_YEAR = 12


def period_number(date_col: Column | str, period_months: int) -> Column:
    """Return the index of the calendar period containing `date_col`; consecutive periods differ by one."""
    return F.floor(
        (F.year(date_col) * MONTHS_PER_YEAR + F.month(date_col) - 1) / period_months
    ).cast("int")


def period_start(period_index: Column, period_months: int) -> Column:
    """Return the first day of the period with the given index."""
    return F.add_months(
        F.make_date(F.lit(0), F.lit(1), F.lit(1)), period_index * period_months
    )


def period_end(period_index: Column, period_months: int) -> Column:
    """Return the last day of the period with the given index."""
    return F.date_sub(period_start(period_index + 1, period_months), 1)


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of the calendar quarter containing `date_col`."""
    return F.last_day(
        F.add_months(F.trunc(date_col, "quarter"), MONTHS_PER_QUARTER - 1)
    )


def fiscal_year(date_col: Column | str, start_month: int) -> Column:
    """Return the fiscal year of `date_col`, labeled by the calendar year in which it starts."""
    return F.year(F.add_months(date_col, 1 - start_month))


def fiscal_quarter(date_col: Column | str, start_month: int) -> Column:
    """Return the fiscal quarter (1 to 4) of `date_col`."""
    return F.quarter(F.add_months(date_col, 1 - start_month))

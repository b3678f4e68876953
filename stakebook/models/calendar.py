"""Gold: the calendar dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.dates import (
    MONTHS_PER_QUARTER,
    MONTHS_PER_YEAR,
    fiscal_quarter,
    fiscal_year,
    quarter_end,
)
from stakebook.functions.keys import UNKNOWN_KEY, surrogate_key
from stakebook.operators.dimensions import append_literal_row
from stakebook.operators.joins import flag_exists
from stakebook.operators.timelines import date_spine, cumulative_window
from stakebook.settings import DEFAULT_SETTINGS, Settings

_ISO_SATURDAY = 6
_UNKNOWN_DATE_ID = -1


def build_calendar_days(
    spark: SparkSession,
    settings: Settings = DEFAULT_SETTINGS,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Build one row per calendar day, with its ISO, fiscal and business-day attributes.

    `holidays` lists each `holiday_date` as a date or as yyyy-mm-dd; other values are ignored. On business days only,
    `business_day_of_month` is the day of the month and `business_day_seq` is the month's running count of business days.
    """
    day = F.col("date")
    start_month = settings.fiscal_start_month
    iso_dow = F.weekday(day) + 1
    is_month_end = day == F.last_day(day)
    fiscal_start = F.make_date(
        fiscal_year(day, start_month), F.lit(start_month), F.lit(1)
    )
    is_weekend = iso_dow >= _ISO_SATURDAY
    is_business_day = ~is_weekend & ~F.col("is_holiday")
    attributes = {
        "date_key": surrogate_key("date"),
        "date_id": F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day),
        "date": day,
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "iso_week": F.weekofyear(day),
        "iso_dow": iso_dow,
        "week_monday": F.trunc(day, "week"),
        "month_start_date": F.trunc(day, "month"),
        "month_end_date": F.last_day(day),
        "quarter_start_date": F.trunc(day, "quarter"),
        "quarter_end_date": quarter_end(day),
        "year_start_date": F.trunc(day, "year"),
        "year_end_date": F.make_date(F.year(day), F.lit(12), F.lit(31)),
        "fiscal_year": fiscal_year(day, start_month),
        "fiscal_quarter": fiscal_quarter(day, start_month),
        "fiscal_year_start_date": fiscal_start,
        "fiscal_year_end_date": F.date_sub(
            F.add_months(fiscal_start, MONTHS_PER_YEAR), 1
        ),
        "is_month_end": is_month_end,
        "is_quarter_end": day == quarter_end(day),
        "is_fiscal_month_end": is_month_end,
        "is_fiscal_quarter_end": is_month_end
        & (F.pmod(F.month(day) + 1 - start_month, F.lit(MONTHS_PER_QUARTER)) == 0),
        "is_weekend": is_weekend,
        "is_holiday": F.col("is_holiday"),
        "is_business_day": is_business_day,
        "business_day_of_month": F.when(is_business_day, F.dayofmonth(day)),
    }
    spine = date_spine(spark, settings.calendar_start, settings.calendar_end)
    days = _flag_holidays(spine, holidays if settings.include_holidays else None)
    return _count_business_days(
        days.select(*(value.alias(name) for name, value in attributes.items()))
    )


def dim_date(
    spark: SparkSession,
    settings: Settings = DEFAULT_SETTINGS,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Build the calendar dimension, including an unknown member whose flags are all false."""
    days = build_calendar_days(spark, settings, holidays).drop("business_day_seq")
    flags = {
        column: False for column, data_type in days.dtypes if data_type == "boolean"
    }
    return append_literal_row(
        days, {"date_key": UNKNOWN_KEY, "date_id": _UNKNOWN_DATE_ID, **flags}
    )


def _flag_holidays(days: DataFrame, holidays: DataFrame | None) -> DataFrame:
    if holidays is None:
        return days.withColumn("is_holiday", F.lit(False))
    holiday_dates = holidays.select(
        F.trim(F.col("holiday_date").cast("string")).alias("iso_date")
    )
    return flag_exists(
        days.withColumn("iso_date", F.col("date").cast("string")),
        holiday_dates,
        ["iso_date"],
        "is_holiday",
    )


def _count_business_days(days: DataFrame) -> DataFrame:
    month_key = ["month_start_date"]
    business_day = F.when(F.col("is_business_day"), F.col("date"))
    running_count = (
        F.count(business_day).over(cumulative_window(month_key, "date")).cast("int")
    )
    return days.withColumns(
        {
            "is_last_business_day_of_month": F.col("date")
            == F.max(business_day).over(Window.partitionBy(*month_key)),
            "business_day_seq": F.when(F.col("is_business_day"), running_count),
        }
    )

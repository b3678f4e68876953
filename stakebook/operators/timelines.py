"""Operators on timelines: DataFrames with at most one row per key and day.

A key's row count is bounded by the number of calendar days regardless of event volume, so windowing by key is safe.
Aggregate events by day first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stakebook.functions.dates import period_end, period_number


def timeline_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date."""
    return Window.partitionBy(*keys).orderBy(date_col)


def cumulative_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window over a key's rows up to and including the current row."""
    return timeline_window(keys, date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_timeline_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window over all of a key's rows, ordered by date."""
    return timeline_window(keys, date_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def forward_fill(value_col: Column | str, keys: Sequence[str], date_col: str) -> Column:
    """Return the key's latest non-null value on or before the row's date."""
    return F.last(value_col, ignorenulls=True).over(cumulative_window(keys, date_col))


def is_latest(keys: Sequence[str], date_col: str) -> Column:
    """Return whether the row has the latest date for its key."""
    return F.col(date_col) == F.max(date_col).over(Window.partitionBy(*keys))


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per `date` from `start` to `end`, inclusive."""
    return spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )


def expand_days(
    periods: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each period into one row per day, including both bounds. Periods that end before they start are dropped."""
    return periods.withColumn(
        output_col,
        F.explode(
            F.when(F.col(start_col) <= F.col(end_col), F.sequence(start_col, end_col))
        ),
    )


def expand_period_ends(
    periods: DataFrame, start_col: str, end_col: str, output_col: str, months: int
) -> DataFrame:
    """Like `expand_days`, but generate only month-end, quarter-end or year-end dates."""
    earliest = period_number(start_col, months)
    latest = period_number(F.date_add(end_col, 1), months) - 1
    exploded = periods.withColumn(
        "_period", F.explode(F.when(earliest <= latest, F.sequence(earliest, latest)))
    )
    return exploded.withColumn(output_col, period_end(F.col("_period"), months)).drop(
        "_period"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
) -> DataFrame:
    """Join each left row to its key's latest right row on or before its date. Unmatched rows get nulls.

    Both timelines are unioned and sorted once, so the cost does not grow with the product of their lengths.
    """
    right_cols = [column for column in right.columns if column not in keys]
    left_rows = left.select(
        *keys,
        F.col(left_date_col).alias("_day"),
        F.struct(*left.columns).alias("_left"),
    )
    right_struct = F.when(F.col(right_date_col).isNotNull(), F.struct(*right_cols))
    right_rows = right.select(
        *keys, F.col(right_date_col).alias("_day"), right_struct.alias("_right")
    )
    right_first_window = (
        Window.partitionBy(*keys)
        .orderBy("_day", F.col("_left").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left_rows.unionByName(right_rows, allowMissingColumns=True)
        .withColumn(
            "_right", F.last("_right", ignorenulls=True).over(right_first_window)
        )
        .filter(F.col("_left").isNotNull())
        .select("_left.*", "_right.*")
    )


def build_scd2_versions(
    timeline: DataFrame, keys: Sequence[str], date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with the same attributes into SCD Type 2 versions, using null-safe equality.

    Each has a `version` starting at 1, a `valid_from`, and an exclusive `valid_to` that is null for the current version.
    """
    window = timeline_window(keys, date_col)
    state = F.struct(*attributes)
    changes = timeline.withColumn(
        "_same", state.eqNullSafe(F.lag(state).over(window))
    ).filter(~F.col("_same"))
    return changes.select(
        *keys,
        F.row_number().over(window).alias("version"),
        *attributes,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )

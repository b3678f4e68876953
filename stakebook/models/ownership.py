"""Silver: the investor's ownership of each fund, as cumulative commitments divided by fund size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.money import TOTAL_TYPE, to_cents, share
from stakebook.models.staging import COMMITMENT
from stakebook.settings import DEFAULT_SETTINGS, Settings


def _periods_sql(events: str, settings: Settings) -> str:
    start = f"DATE '{settings.calendar_start}'"
    end = f"DATE '{settings.calendar_end}'"
    run_date = f"DATE '{settings.run_date}'"
    # A fund's non-commitment rows are grouped under a null date, which captures their fund sizes without a second scan.
    # That row sorts first, and becomes a period only if the fund has no dated commitments.
    return f"""
        WITH commitment_days AS (
            SELECT upper(fund_name) AS fund_name,
                   CASE WHEN transaction_type = '{COMMITMENT}' THEN transaction_date END AS day,
                   sum(CASE WHEN transaction_type = '{COMMITMENT}' THEN transaction_amount END) AS amount,
                   max(fund_size) AS fund_size
            FROM {events}
            WHERE fund_name IS NOT NULL
            GROUP BY 1, 2
        ),
        steps AS (
            SELECT fund_name, day,
                   lead(day) OVER by_day AS next_day,
                   CAST(coalesce(sum(CASE WHEN day >= {start} THEN amount END) OVER by_day, 0) AS {TOTAL_TYPE}) AS committed,
                   max(fund_size) OVER (PARTITION BY fund_name) AS fund_size
            FROM commitment_days
            WINDOW by_day AS (PARTITION BY fund_name ORDER BY day NULLS FIRST)
        ),
        periods AS (
            SELECT fund_name,
                   greatest(coalesce(day, {run_date}), {start}) AS first_day,
                   least(coalesce(date_sub(next_day, 1), day, {run_date}), {end}) AS last_day,
                   least(date_sub(next_day, 1), {end}) AS in_force_through,
                   committed, fund_size,
                   try_divide(CAST(committed AS double), CAST(fund_size AS double)) AS ownership_pct
            FROM steps
            WHERE day IS NOT NULL OR next_day IS NULL
        )
        SELECT * FROM periods WHERE first_day <= last_day
    """


def ownership_periods(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `fund_ownership` as date ranges, with one row per period (`first_day` to `last_day`) between commitments.

    The daily series stops at a fund's last commitment. Ownership remains effective after that, so
    `in_force_through` extends to the end of the calendar.
    """
    return events.sparkSession.sql(_periods_sql("{events}", settings), events=events)


def fund_ownership_sql(events: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Build the SQL for `fund_ownership` over the relation named `events`."""
    return f"""
        SELECT fund_name, explode(sequence(first_day, last_day)) AS asof_date, committed, fund_size, ownership_pct
        FROM ({_periods_sql(events, settings)})
    """


def fund_ownership(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the investor's daily ownership from each fund's first commitment to its last.

    The maximum fund size is a proxy for the latest, and ownership is not capped. Commitments before the calendar
    start are excluded. A fund without dated commitments gets one row on the run date, with zero committed.
    """
    return events.sparkSession.sql(
        fund_ownership_sql("{events}", settings), events=events
    )


def capped_ownership() -> Column:
    """Cap a period's `ownership_pct` at 1. Unlike `least`, this preserves nulls."""
    return F.when(F.col("ownership_pct") > 1, 1.0).otherwise(F.col("ownership_pct"))


def owned_amount(amount: Column) -> Column:
    """Scale `amount` by the period's exact ownership ratio, capped at 100%."""
    committed = F.col("committed")
    fund_size = F.col("fund_size")
    exceeds_cap = (F.col("ownership_pct") >= 1) & (
        F.abs(to_cents(committed)) > F.abs(to_cents(fund_size))
    )
    return F.when(exceeds_cap, amount).otherwise(share(amount, committed, fund_size))

"""Fund NAV reports: current, daily, quarterly and portfolio-level."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.dates import MONTHS_PER_QUARTER, quarter_end
from stakebook.functions.money import coalesce_zero
from stakebook.models.book import Book
from stakebook.models.fund_nav import (
    FUND_KEY,
    NavPolicy,
    filter_anchored_rows,
    merge_fund_days,
    fact_fund_nav,
    fund_days,
    filter_named_funds,
    nav_periods,
    net_flows,
    roll_forward_nav,
    valuation_windows,
)
from stakebook.models.staging import stage
from stakebook.operators.timelines import (
    expand_days,
    expand_period_ends,
    cumulative_window,
    timeline_window,
)
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import deduplicate_messages
from stakebook.storage.files import materialize
from stakebook.storage.messages import receipt_time

# The policy documented by the business. The published fact table does not follow it.
DOCUMENTED_POLICY = NavPolicy(
    highest_amount_wins=True, sign_by_type=True, same_day_flows=False
)

# Publication timestamps of the quarterly reports in the year covered by the feeds.
REPORT_TIMESTAMPS = tuple(datetime(2025, month, 15, 12) for month in (2, 5, 8, 11))


def nav_to_date(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the NAV periods of named funds from the calendar start through the run date."""
    return nav_periods(
        filter_named_funds(days), settings.calendar_start, settings.run_date
    )


def fund_nav_daily(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each fund's daily NAV from its first valuation through the run date."""
    return expand_days(
        nav_to_date(days, settings), "first_day", "last_day", "nav_date"
    ).select(
        "fund_name",
        "nav_date",
        "valuation_date_anchor",
        "flows_cum_from_anchor",
        "nav",
        (F.col("nav_date") == settings.run_date).alias("is_current"),
    )


def nav_at_period_ends(
    days: DataFrame, months_per_period: int, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fund's NAV at every month or quarter end (`nav_date`), without generating daily rows."""
    return expand_period_ends(
        nav_to_date(days, settings),
        "first_day",
        "last_day",
        "nav_date",
        months_per_period,
    )


def nav_on_run_date(
    days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the NAV of each fund valued by the run date, with its anchor valuation and cumulative flows."""
    latest = nav_to_date(days, settings).filter(F.col("last_day") == settings.run_date)
    flows_since = F.col("flows_cum_from_anchor").alias("flows_since")
    return latest.select(
        "fund_name", "valuation_date_anchor", "valuation_amount", flows_since, "nav"
    )


def fund_nav_current(
    funds: DataFrame, days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `nav_on_run_date` for every fund in the dimension, with nulls for funds not yet valued."""
    current_nav = nav_on_run_date(days, settings)
    return funds.join(current_nav, FUND_KEY, "left").select(
        "fund_key", *current_nav.columns
    )


def fund_nav_on_transaction_dates(
    events: DataFrame, policy: NavPolicy = DOCUMENTED_POLICY
) -> DataFrame:
    """Return NAV under `policy` on each valuation or cash flow date, including dates outside the calendar."""
    rolled_forward = filter_anchored_rows(
        roll_forward_nav(filter_named_funds(fund_days(events, policy)), policy=policy)
    )
    return rolled_forward.select(
        "fund_name", F.col("day").alias("nav_date"), "valuation_date_anchor", "nav"
    )


def nav_bridge(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Break down each fund's quarterly NAV change into calls, distributions and revaluation (the residual)."""
    qtd_window = Window.partitionBy("fund_name", quarter_end("day")).orderBy("day")
    qtd_flows = {
        f"{flow}_in_quarter": F.sum(flow).over(qtd_window)
        for flow in ("called", "distributed")
    }
    closing_navs = nav_at_period_ends(
        days.withColumns(qtd_flows), MONTHS_PER_QUARTER, settings
    )

    # Quarter-end rows are forward-filled from the latest event, so its quarter-to-date flows apply only
    # if it falls in the same quarter.
    in_quarter = quarter_end("day") == F.col("nav_date")
    called, distributed = (
        coalesce_zero(F.when(in_quarter, F.col(flow))) for flow in qtd_flows
    )
    return closing_navs.withColumn(
        "opening_nav",
        F.lag("nav", default=0).over(timeline_window(FUND_KEY, "nav_date")),
    ).select(
        "fund_name",
        F.col("nav_date").alias("quarter_end"),
        "opening_nav",
        called.alias("called"),
        distributed.alias("distributed"),
        (F.col("nav") - F.col("opening_nav") - called - distributed).alias(
            "revaluation"
        ),
        F.col("nav").alias("closing_nav"),
    )


def portfolio_nav_daily(
    funds: DataFrame, days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily total fund NAV per sector through the run date.

    Per-fund deltas are aggregated by sector first, so only the sector totals are expanded to daily rows.
    """
    sector_key = ["sector"]

    def compute_delta(value: Column) -> Column:
        return value - F.lag(value, default=0).over(
            timeline_window(FUND_KEY, "first_day")
        )

    deltas = nav_to_date(days, settings).select(
        "fund_name",
        "first_day",
        (F.row_number().over(timeline_window(FUND_KEY, "first_day")) == 1)
        .cast("int")
        .alias("fund_count"),
        compute_delta(F.col("nav").isNull().cast("int")).alias("unvalued_funds"),
        compute_delta(coalesce_zero("nav")).alias("total_nav"),
    )
    metrics = ["fund_count", "unvalued_funds", "total_nav"]
    by_sector = deltas.join(funds.select("fund_name", "sector"), FUND_KEY).groupBy(
        "sector", "first_day"
    )
    sector_window = timeline_window(sector_key, "first_day")
    running_totals = by_sector.agg(
        *(F.sum(metric).alias(metric) for metric in metrics)
    ).select(
        "sector",
        "first_day",
        F.coalesce(
            F.date_sub(F.lead("first_day").over(sector_window), 1),
            F.lit(settings.run_date),
        ).alias("last_day"),
        *(
            F.sum(metric).over(cumulative_window(sector_key, "first_day")).alias(metric)
            for metric in metrics
        ),
        F.when(F.row_number().over(sector_window) > 1, F.col("total_nav")).alias(
            "step"
        ),
    )
    day_change = F.when(
        F.col("nav_date") == F.col("first_day"), F.col("step")
    ).otherwise(0)
    daily = expand_days(running_totals, "first_day", "last_day", "nav_date")
    return daily.select("sector", "nav_date", *metrics, day_change.alias("day_change"))


def nav_restatements(
    days: DataFrame, late_events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the quarter-end NAVs that are added or changed by `late_events`.

    Only funds with a late event dated on or before the run date are recomputed, with and without the late events.
    """
    late_days = fund_days(late_events).filter(F.col("day") <= settings.run_date)
    affected_days = days.join(late_days, FUND_KEY, "semi")
    reported = nav_at_period_ends(affected_days, MONTHS_PER_QUARTER, settings).select(
        "fund_name",
        "nav_date",
        F.col("nav").alias("reported_nav"),
        F.lit("changed").alias("change"),
    )
    restated = nav_at_period_ends(
        merge_fund_days(affected_days, late_days), MONTHS_PER_QUARTER, settings
    )
    comparison = restated.join(reported, ["fund_name", "nav_date"], "left")
    return comparison.filter(
        F.col("change").isNull() | ~F.col("nav").eqNullSafe(F.col("reported_nav"))
    ).select(
        "fund_name",
        F.col("nav_date").alias("quarter_end"),
        F.coalesce("change", F.lit("added")).alias("change"),
        "reported_nav",
        F.col("nav").alias("restated_nav"),
        (F.col("nav") - F.col("reported_nav")).alias("difference"),
    )


def nav_as_known_on(
    days: DataFrame,
    messages: DataFrame,
    moments: Sequence[datetime],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the NAV change points as of each timestamp in `moments`, from `days` and the messages received by then."""

    def build_snapshot(as_of: datetime) -> DataFrame:
        received_days = fund_days(
            messages.filter(F.col("received_at") <= receipt_time(as_of))
        )
        return fact_fund_nav(merge_fund_days(days, received_days), settings).select(
            receipt_time(as_of).alias("known_on"),
            "fund_key",
            "fund_name",
            "nav_date",
            "valuation_date_anchor",
            "nav",
        )

    return reduce(DataFrame.union, map(build_snapshot, sorted(set(moments))))


def run_fund_valuation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List one valuation per fund and day, with its effective date range."""
    return valuation_windows(Book.open(spark, data_dir).fund_days)


def run_fund_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls and distributions into one net flow per fund and day."""
    return net_flows(Book.open(spark, data_dir).fund_days)


def run_fund_nav_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each fund's daily NAV."""
    return fund_nav_daily(Book.open(spark, data_dir).fund_days, settings)


def run_fund_nav_current(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each fund's NAV as of the run date."""
    book = Book.open(spark, data_dir)
    return fund_nav_current(book.funds, book.fund_days, settings)


def run_fund_nav_on_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NAV on transaction dates, selecting the highest valuation and deferring same-day flows to the next day."""
    return fund_nav_on_transaction_dates(Book.open(spark, data_dir).fund_events)


def run_nav_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each fund's quarterly change in NAV."""
    return nav_bridge(Book.open(spark, data_dir).fund_days, settings)


def run_portfolio_nav_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the investor's daily total NAV by fund sector."""
    book = Book.open(spark, data_dir)
    return portfolio_nav_daily(book.funds, book.fund_days, settings)


def run_nav_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the quarter-end NAVs restated by the fund feed."""
    book = Book.open(spark, data_dir)
    return nav_restatements(
        book.fund_days, stage(deduplicate_messages(book.source("fund_feed"))), settings
    )


def run_nav_as_known_on(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    moments: Sequence[datetime] = REPORT_TIMESTAMPS,
) -> DataFrame:
    """Reconstruct point-in-time fund NAV at each timestamp in `moments`, excluding later restatements."""
    book = Book.open(spark, data_dir)
    book.keep("fund_days")
    messages = materialize(stage(deduplicate_messages(book.source("fund_feed"))))
    return nav_as_known_on(book.fund_days, messages, moments, settings)

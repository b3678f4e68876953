"""Fund performance reports: cash flows, multiples, returns and market sensitivity."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.dates import quarter_end
from stakebook.functions.money import TOTAL_TYPE, ratio, total
from stakebook.functions.rates import cash_flow, internal_rate_of_return
from stakebook.models.book import Book
from stakebook.models.calendar import build_calendar_days
from stakebook.models.fund_nav import (
    FUND_KEY,
    filter_anchored_rows,
    filter_named_funds,
    net_flows,
    roll_forward_nav,
    with_anchor_valuation,
)
from stakebook.models.staging import CALL, COMMITMENT, DISTRIBUTION, with_matching_keys
from stakebook.operators.ranking import rank_descending, add_group_median
from stakebook.operators.timelines import cumulative_window, timeline_window
from stakebook.reports.fund_nav import nav_on_run_date
from stakebook.settings import DEFAULT_SETTINGS, Settings

# The investor's fiscal year runs from April to March.
FISCAL_SETTINGS = replace(DEFAULT_SETTINGS, fiscal_start_month=4)


def fiscal_cash_flows(
    days: DataFrame, holidays: DataFrame | None, settings: Settings = FISCAL_SETTINGS
) -> DataFrame:
    """Aggregate cash flows by fund and fiscal quarter, with YTD net flow and a count of non-business-day flows."""
    calendar = build_calendar_days(days.sparkSession, settings, holidays).select(
        F.col("date").alias("flow_date"),
        "fiscal_year",
        "fiscal_quarter",
        "is_business_day",
    )
    # The calendar is safe to broadcast: it has one narrow row per day in its range, regardless of data volume.
    flows = net_flows(days).join(F.broadcast(calendar), "flow_date")
    quarterly_flows = flows.groupBy("fund_name", "fiscal_year", "fiscal_quarter").agg(
        *(
            F.sum(measure).alias(measure)
            for measure in ("called", "distributed", "net_flow", "flow_count")
        ),
        F.sum(F.when(F.col("is_business_day"), 0).otherwise(F.col("flow_count"))).alias(
            "non_business_flows"
        ),
    )
    return quarterly_flows.withColumn(
        "net_flow_ytd",
        F.sum("net_flow").over(
            cumulative_window([*FUND_KEY, "fiscal_year"], "fiscal_quarter")
        ),
    )


def fund_multiples(
    events: DataFrame, days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each fund's capital totals and multiples (DPI, TVPI) as of the run date, ranked within its vintage."""
    transaction_date = F.col("transaction_date")
    amount = F.col("transaction_amount")

    def value_through_run_date(transaction_type: str, value: Column) -> Column:
        return F.when(
            (F.col("transaction_type") == transaction_type)
            & (transaction_date <= settings.run_date),
            value,
        )

    fund_groups = filter_named_funds(with_matching_keys(events)).groupBy(*FUND_KEY)
    capital = fund_groups.agg(
        F.year(F.min(value_through_run_date(COMMITMENT, transaction_date))).alias(
            "vintage"
        ),
        total(value_through_run_date(COMMITMENT, amount)).alias("committed"),
        total(value_through_run_date(CALL, amount)).alias("paid_in"),
        total(value_through_run_date(DISTRIBUTION, -amount)).alias("paid_out"),
    )
    paid_in = F.when(F.col("paid_in") > 0, F.col("paid_in"))
    multiples = capital.join(nav_on_run_date(days, settings), FUND_KEY, "left").select(
        *capital.columns,
        (F.col("committed") - F.col("paid_in")).alias("unfunded"),
        "nav",
        ratio(F.col("paid_out"), paid_in).alias("realized_multiple"),
        ratio(F.col("paid_out") + F.col("nav"), paid_in).alias("total_multiple"),
    )
    ranked = rank_descending(
        multiples, ["vintage"], "total_multiple", "fund_name", "vintage_rank"
    )
    is_rankable = F.col("vintage").isNotNull() & F.col("total_multiple").isNotNull()
    return ranked.withColumn("vintage_rank", F.when(is_rankable, F.col("vintage_rank")))


def fund_period_returns(days: DataFrame) -> DataFrame:
    """Compute each fund's modified Dietz return between consecutive valuations.

    The gain is divided by the opening value plus the cash flows, each weighted by the fraction of the period remaining.
    """
    start = F.col("valuation_date_anchor")
    period_groups = filter_anchored_rows(
        with_anchor_valuation(filter_named_funds(days))
    ).groupBy(
        "fund_name",
        start.alias("start_date"),
        F.col("valuation_amount").alias("start_value"),
    )
    flows = period_groups.agg(
        F.sum("net_flow").alias("net_flow"),
        F.sum(F.col("net_flow") * F.datediff("day", start)).alias("days_not_in"),
    )
    fund_window = timeline_window(FUND_KEY, "start_date")
    periods = flows.withColumns(
        {
            "end_date": F.lead("start_date").over(fund_window),
            "end_value": F.lead("start_value").over(fund_window),
        }
    )
    period_days = F.datediff("end_date", "start_date")
    gain = (F.col("end_value") - F.col("start_value") - F.col("net_flow")).cast(
        TOTAL_TYPE
    )
    # Capital-days is an exact decimal, so zero capital is detected without rounding error.
    capital_days = (F.col("start_value") + F.col("net_flow")) * period_days - F.col(
        "days_not_in"
    )
    return periods.filter(F.col("end_date").isNotNull()).select(
        "fund_name",
        "start_date",
        "end_date",
        "start_value",
        "end_value",
        "net_flow",
        gain.alias("gain"),
        F.when(capital_days > 0, ratio(gain * period_days, capital_days)).alias(
            "period_return"
        ),
    )


def fund_annual_returns(
    period_returns: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each fund's time-weighted return per calendar year from the periods completed by the run date.

    Periods that span a year end are prorated by day at a constant growth rate. The return covers `start_date` to
    `end_date`, which may be a partial year (see `whole_year`), and is null if any of its period returns is null.
    """
    year = F.col("year")
    completed_periods = period_returns.filter(F.col("end_date") <= settings.run_date)
    periods_by_year = completed_periods.withColumn(
        "year",
        F.explode(F.sequence(F.year(F.date_add("start_date", 1)), F.year("end_date"))),
    )
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    prior_year_end = F.date_sub(year_start, 1)
    year_end = F.make_date(year, F.lit(12), F.lit(31))
    start = F.greatest("start_date", prior_year_end)
    end = F.least("end_date", year_end)
    period_fraction = F.datediff(end, start) / F.datediff("end_date", "start_date")
    # A return below -100% has no constant growth rate and cannot be prorated, so map the resulting NaN to null.
    growth_factor = F.nanvl(
        F.pow(1 + F.col("period_return"), period_fraction), F.lit(None)
    )
    return periods_by_year.groupBy("fund_name", "year").agg(
        F.min(start).alias("start_date"),
        F.max(end).alias("end_date"),
        F.count("*").alias("periods"),
        F.when(
            F.count(growth_factor) == F.count("*"), F.product(growth_factor) - 1
        ).alias("time_weighted_return"),
        ((F.min(start) == prior_year_end) & (F.max(end) == year_end)).alias(
            "whole_year"
        ),
    )


def fund_irr(days: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute each fund's IRR: the annual rate at which its cash flows compound to its NAV on the run date.

    Cash flows are netted before they are collected, so each fund's array has at most one element per day.
    """
    age_days = F.datediff(F.lit(settings.run_date), "day")
    fund_groups = (
        roll_forward_nav(filter_named_funds(days), settings.calendar_start)
        .filter(age_days >= 0)
        .groupBy(*FUND_KEY)
    )
    flows = fund_groups.agg(
        F.count_if(F.col("flow_count") > 0).alias("flow_days"),
        F.max_by("nav", "day").alias("nav"),
        F.sort_array(
            F.collect_list(
                F.when(age_days > 0, cash_flow(age_days, -F.col("net_flow")))
            )
        ).alias("earlier"),
        total(F.when(age_days == 0, F.col("net_flow"))).alias("paid_today"),
    )
    terminal_flow = cash_flow(F.lit(0), F.col("nav") - F.col("paid_today"))
    cash_flows = F.filter(
        F.array_prepend("earlier", terminal_flow), lambda flow: flow["amount"] != 0
    )
    eligible_funds = flows.filter(
        F.col("nav").isNotNull() & (F.col("flow_days") > 0)
    ).withColumn("cash_flows", cash_flows)
    return eligible_funds.select(
        "fund_name",
        "flow_days",
        "nav",
        internal_rate_of_return(F.col("cash_flows")).alias("irr"),
    )


def fund_market_sensitivity(
    period_returns: DataFrame, min_periods: int = 6
) -> DataFrame:
    """Fit an OLS regression of each fund's quarterly returns on the market return (the median across all funds)."""
    start, end, fund_return, market_return = map(
        F.col, ("start_date", "end_date", "period_return", "market_return")
    )
    quarterly_periods = period_returns.filter(
        (start == quarter_end(start)) & (end == quarter_end(F.date_add(start, 1)))
    )
    returns = quarterly_periods.select("fund_name", end, fund_return)
    fund_groups = add_group_median(
        returns, ["end_date"], "period_return", "fund_name", "market_return"
    ).groupBy(*FUND_KEY)
    regressions = fund_groups.agg(
        F.count("*").alias("periods"),
        F.regr_intercept(fund_return, market_return).alias("alpha"),
        F.regr_slope(fund_return, market_return).alias("beta"),
        F.when(
            F.min(fund_return) < F.max(fund_return),
            F.regr_r2(fund_return, market_return),
        ).alias("r_squared"),
        (F.min(market_return) < F.max(market_return)).alias("market_moved"),
    )
    return regressions.filter(
        (F.col("periods") >= min_periods) & F.col("market_moved")
    ).drop("market_moved")


def run_dim_date_fiscal(
    spark: SparkSession, data_dir: str, settings: Settings = FISCAL_SETTINGS
) -> DataFrame:
    """Generate the calendar for a fiscal year starting in April, with a running count of business days."""
    return build_calendar_days(
        spark, settings, Book.open(spark, data_dir, settings).holidays
    ).select(
        "date",
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
        "is_fiscal_quarter_end",
        "is_business_day",
        "business_day_seq",
    )


def run_fiscal_cash_flows(
    spark: SparkSession, data_dir: str, settings: Settings = FISCAL_SETTINGS
) -> DataFrame:
    """Report each fund's capital calls and distributions by fiscal quarter."""
    book = Book.open(spark, data_dir, settings)
    return fiscal_cash_flows(book.fund_days, book.holidays, settings)


def run_fund_multiples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each fund's paid-in capital, unfunded commitment and value multiples."""
    book = Book.open(spark, data_dir)
    return fund_multiples(book.fund_events, book.fund_days, settings)


def run_fund_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's return between consecutive valuations."""
    return fund_period_returns(Book.open(spark, data_dir).fund_days)


def run_fund_annual_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Chain-link each fund's period returns into annual returns."""
    return fund_annual_returns(run_fund_period_returns(spark, data_dir), settings)


def run_fund_irr(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each fund's internal rate of return."""
    return fund_irr(Book.open(spark, data_dir).fund_days, settings)


def run_fund_market_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each fund's quarterly returns on the median return across all funds."""
    return fund_market_sensitivity(run_fund_period_returns(spark, data_dir))

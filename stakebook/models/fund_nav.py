"""Fund net asset value (NAV): the latest valuation plus subsequent cash flows.

NAV only changes on event dates, so it is computed for those dates and, if needed, expanded to calendar days as
the last step. Events are aggregated by day before any sort by fund, which limits skew: even the largest fund
has at most one row per day.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.keys import date_key, coalesce_unknown_key, surrogate_key
from stakebook.functions.money import TOTAL_TYPE, coalesce_zero, total
from stakebook.models.staging import CALL, DISTRIBUTION, VALUATION
from stakebook.operators.joins import repartition_by_keys
from stakebook.operators.timelines import (
    forward_fill,
    cumulative_window,
    timeline_window,
)
from stakebook.settings import DEFAULT_SETTINGS, Settings

FUND_KEY = ["fund_name"]


@dataclass(frozen=True)
class NavPolicy:
    """Configurable business rules for NAV. The defaults match the published fact table."""

    # Deduplicate same-day valuations by highest amount instead of highest index.
    highest_amount_wins: bool = False
    # Treat calls as positive and distributions as negative, regardless of their stored sign.
    sign_by_type: bool = False
    # Include a valuation date's cash flows in that day's NAV, rather than starting the next day.
    same_day_flows: bool = True


PUBLISHED_POLICY = NavPolicy()


def is_nav_event() -> Column:
    """Return whether a staged event is a valuation, call or distribution with a non-null date."""
    return (
        F.col("transaction_type").isin(VALUATION, CALL, DISTRIBUTION)
        & F.col("transaction_date").isNotNull()
    )


def valuation_rank(policy: NavPolicy = PUBLISHED_POLICY) -> Column:
    """Build a ranking struct with the event's `index` and `amount`. Its maximum selects the day's valuation.

    When ranking by index, a null index ranks highest and the amount breaks ties.
    """
    index = F.col("transaction_index")
    amount = F.col("transaction_amount")
    if policy.highest_amount_wins:
        return F.struct(amount.alias("amount"), index.alias("index"))
    return F.struct(
        index.isNull().alias("unindexed"), index.alias("index"), amount.alias("amount")
    )


def fund_days(events: DataFrame, policy: NavPolicy = PUBLISHED_POLICY) -> DataFrame:
    """Aggregate NAV events by fund and `day` into the top-ranked `valuation`, if any, and cash flow totals."""
    transaction_type = F.col("transaction_type")
    amount = F.col("transaction_amount")
    called, distributed = (
        (F.abs(amount), -F.abs(amount)) if policy.sign_by_type else (amount, amount)
    )
    return (
        events.filter(is_nav_event())
        .groupBy(
            F.upper("fund_name").alias("fund_name"),
            F.col("transaction_date").alias("day"),
        )
        .agg(
            F.max(F.when(transaction_type == VALUATION, valuation_rank(policy))).alias(
                "valuation"
            ),
            total(F.when(transaction_type == CALL, called)).alias("called"),
            total(F.when(transaction_type == DISTRIBUTION, distributed)).alias(
                "distributed"
            ),
            F.count_if(transaction_type != VALUATION).alias("flow_count"),
            total(
                F.when(transaction_type == CALL, called).when(
                    transaction_type == DISTRIBUTION, distributed
                )
            ).alias("net_flow"),
        )
    )


def merge_fund_days(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two `fund_days` aggregates into the aggregate of their combined events."""
    sums = (
        F.sum(column).alias(column)
        for column in ("called", "distributed", "flow_count", "net_flow")
    )
    return (
        left.unionByName(right)
        .groupBy(*FUND_KEY, "day")
        .agg(F.max("valuation").alias("valuation"), *sums)
    )


def filter_named_funds(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null fund name."""
    return df.filter(F.col("fund_name").isNotNull())


def filter_anchored_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have an anchor valuation."""
    return df.filter(F.col("valuation_date_anchor").isNotNull())


def valuation_windows(daily_events: DataFrame) -> DataFrame:
    """Return each named fund's selected valuations, effective through the day before `next_valuation_date`."""
    valuation_days = filter_named_funds(daily_events).filter(
        F.col("valuation").isNotNull()
    )
    return valuation_days.select(
        "fund_name",
        F.col("day").alias("valuation_date"),
        F.lead("day")
        .over(timeline_window(FUND_KEY, "day"))
        .alias("next_valuation_date"),
        F.col("valuation.index").alias("transaction_index"),
        F.col("valuation.amount").alias("valuation_amount"),
    )


def net_flows(daily_events: DataFrame) -> DataFrame:
    """Return each named fund's daily calls and distributions, including days on which they net to zero."""
    flow_days = (
        filter_named_funds(daily_events)
        .filter(F.col("flow_count") > 0)
        .withColumnRenamed("day", "flow_date")
    )
    return flow_days.select(
        "fund_name", "flow_date", "called", "distributed", "net_flow", "flow_count"
    )


def with_anchor_valuation(daily_events: DataFrame) -> DataFrame:
    """Forward-fill the latest valuation (null before the fund's first) and add the next event date as `next_day`."""
    valuation = F.struct(
        F.col("day").alias("valuation_date_anchor"),
        F.col("valuation.amount").alias("valuation_amount"),
    )
    window_columns = {
        "_anchor": forward_fill(
            F.when(F.col("valuation").isNotNull(), valuation), FUND_KEY, "day"
        ),
        "next_day": F.lead("day").over(timeline_window(FUND_KEY, "day")),
    }
    return (
        daily_events.withColumns(window_columns)
        .select("*", "_anchor.*")
        .drop("_anchor")
    )


def roll_forward_nav(
    daily_events: DataFrame,
    flows_from: date | None = None,
    policy: NavPolicy = PUBLISHED_POLICY,
) -> DataFrame:
    """Apply `with_anchor_valuation`, then add `flows_cum_from_anchor` and `nav` to each day.

    Flows before `flows_from` are excluded, as are flows with a null fund name, which match no valuation.
    """
    include_flow = F.col("fund_name").isNotNull()
    if flows_from is not None:
        include_flow &= F.col("day") >= flows_from
    cumulative_flows = F.sum(F.when(include_flow, F.col("net_flow"))).over(
        cumulative_window([*FUND_KEY, "valuation_date_anchor"], "day")
    )
    if not policy.same_day_flows:
        cumulative_flows = F.when(
            F.col("day") > F.col("valuation_date_anchor"), cumulative_flows
        )
    with_flows = with_anchor_valuation(daily_events).withColumn(
        "flows_cum_from_anchor", coalesce_zero(cumulative_flows)
    )
    return with_flows.withColumn(
        "nav",
        (F.col("valuation_amount") + F.col("flows_cum_from_anchor")).cast(TOTAL_TYPE),
    )


def nav_periods(daily_events: DataFrame, start: date, end: date) -> DataFrame:
    """Return NAV from `start` through `end`, with one row per period (`first_day` to `last_day`) between events.

    A valuation before `start` is carried forward, but flows before `start` are excluded.
    """
    bounds = {
        "first_day": F.greatest("day", F.lit(start)),
        "last_day": F.least(F.date_sub("next_day", 1), F.lit(end)),
    }
    periods = filter_anchored_rows(
        roll_forward_nav(daily_events, flows_from=start)
    ).withColumns(bounds)
    return periods.filter(F.col("first_day") <= F.col("last_day"))


def fact_fund_nav(
    daily_events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the NAV fact over the calendar range as change points: the first date of each NAV per anchor valuation."""
    change_points = (
        nav_periods(
            repartition_by_keys(daily_events, FUND_KEY),
            settings.calendar_start,
            settings.calendar_end,
        )
        .groupBy("fund_name", "valuation_date_anchor", "nav")
        .agg(F.min("first_day").alias("nav_date"))
    )
    return change_points.select(
        coalesce_unknown_key(surrogate_key("fund_name")).alias("fund_key"),
        coalesce_unknown_key(date_key("nav_date", settings)).alias("nav_date_key"),
        coalesce_unknown_key(date_key("valuation_date_anchor", settings)).alias(
            "valuation_date_anchor_key"
        ),
        "fund_name",
        "nav_date",
        "valuation_date_anchor",
        "nav",
    )

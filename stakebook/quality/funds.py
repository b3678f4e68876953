"""Data quality monitors for fund data that is valid but potentially misleading."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.money import TOTAL_TYPE, to_cents, ratio
from stakebook.models.book import Book
from stakebook.models.fund_nav import filter_named_funds, valuation_rank
from stakebook.models.staging import (
    CALL,
    COMMITMENT,
    DISTRIBUTION,
    VALUATION,
    with_matching_keys,
)
from stakebook.settings import DEFAULT_SETTINGS, Settings


def find_overcommitted_funds(ownership_periods: DataFrame) -> DataFrame:
    """Return funds whose commitments exceed the fund size, which indicates that the size is stale."""
    overcommitted = ownership_periods.filter(
        (F.col("fund_size") > 0)
        & (to_cents(F.col("committed")) > to_cents(F.col("fund_size")))
    )
    return overcommitted.groupBy("fund_name").agg(
        F.min("first_day").alias("first_date"),
        F.max("last_day").alias("last_date"),
        F.sum(F.datediff("last_day", "first_day") + 1).alias("days_above"),
        F.max("fund_size").alias("fund_size"),
        F.max("committed").alias("peak_committed"),
        F.max("ownership_pct").alias("peak_ownership_pct"),
    )


def same_day_flows(days: DataFrame) -> DataFrame:
    """Return cash flows on valuation dates. NAV double-counts them if the valuation already includes them."""
    amount = F.col("valuation.amount")
    valuations_with_flows = filter_named_funds(days).filter(
        F.col("valuation").isNotNull() & (F.col("flow_count") > 0)
    )
    return valuations_with_flows.select(
        "fund_name",
        F.col("day").alias("valuation_date"),
        amount.alias("valuation_amount"),
        "flow_count",
        "net_flow",
        (amount + F.col("net_flow")).alias("nav_with_flows"),
        ratio(F.col("net_flow"), amount).alias("impact"),
    )


def find_conflicting_fund_valuations(events: DataFrame) -> DataFrame:
    """Return dates with multiple valuations for a fund, with the gap between the selected and highest amounts."""
    index = F.col("transaction_index")
    amount = F.col("transaction_amount")
    valuations = filter_named_funds(with_matching_keys(events)).filter(
        F.col("transaction_type") == VALUATION
    )
    valuation_date = F.col("transaction_date").alias("valuation_date")
    candidates = valuations.groupBy("fund_name", valuation_date, index, amount).count()

    # The selected valuation has the highest amount at the top-ranked index. That index is not tied if the
    # valuation occurs once and still ranks first when the amount order is reversed.
    reverse_rank = F.struct(index.isNull(), index, amount.isNull(), -amount)
    daily_stats = candidates.groupBy("fund_name", "valuation_date").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct(amount).alias("distinct_amounts"),
        F.min(amount).alias("lowest_amount"),
        F.max(amount).alias("highest_amount"),
        F.max_by(
            F.struct(amount.alias("amount"), F.col("count").alias("copies")),
            valuation_rank(),
        ).alias("winner"),
        F.max_by(amount, reverse_rank).alias("rival_amount"),
    )
    chosen_amount = F.col("winner.amount")
    conflict_columns = {
        "chosen_amount": chosen_amount,
        "policy_gap": (F.col("highest_amount") - chosen_amount).cast(TOTAL_TYPE),
        "index_tied": (F.col("winner.copies") > 1)
        | ~chosen_amount.eqNullSafe(F.col("rival_amount")),
    }
    conflicts = daily_stats.filter(
        F.col("valuation_date").isNotNull() & (F.col("row_count") > 1)
    )
    return conflicts.withColumns(conflict_columns).drop("winner", "rival_amount")


def repeated_cash_flows(events: DataFrame) -> DataFrame:
    """Return duplicate commitments, calls and distributions, with the excess amount they contribute.

    Valuations are deduplicated but these events are summed, so every duplicate affects ownership or NAV.
    """
    event_columns = [
        "fund_name",
        "transaction_type",
        "transaction_date",
        "transaction_amount",
    ]
    additive_events = with_matching_keys(events).filter(
        F.col("transaction_type").isin(COMMITMENT, CALL, DISTRIBUTION)
    )
    event_counts = additive_events.groupBy(*event_columns, "transaction_index").agg(
        F.count("*").alias("copies")
    )
    excess = (F.col("transaction_amount") * (F.col("copies") - 1)).cast(TOTAL_TYPE)
    return (
        event_counts.filter(F.col("copies") > 1)
        .dropna(subset=event_columns)
        .withColumn("excess_amount", excess)
    )


def fund_freshness(
    fund_events: DataFrame, company_events: DataFrame, run_date: date
) -> DataFrame:
    """Measure the freshness of each fund's valuations, flows and company reports, and count future-dated rows."""
    event_type = F.col("transaction_type")
    event_date = F.col("transaction_date")
    is_fund_event = F.col("of_fund")

    def latest_date(condition: Column) -> Column:
        return F.max(F.when(condition & (event_date <= run_date), event_date))

    events = fund_events.select(
        "fund_name", event_type, event_date, F.lit(True).alias("of_fund")
    ).unionByName(
        company_events.select(
            "fund_name", event_type, event_date, F.lit(False).alias("of_fund")
        )
    )
    last_fund_valuation = latest_date(is_fund_event & (event_type == VALUATION))
    last_company_valuation = latest_date(~is_fund_event & (event_type == VALUATION))
    by_fund = filter_named_funds(with_matching_keys(events)).groupBy("fund_name")
    return by_fund.agg(
        last_fund_valuation.alias("last_fund_valuation"),
        latest_date(is_fund_event & event_type.isin(CALL, DISTRIBUTION)).alias(
            "last_flow"
        ),
        last_company_valuation.alias("last_company_valuation"),
        F.datediff(F.lit(run_date), last_fund_valuation).alias("valuation_age_days"),
        F.datediff(last_fund_valuation, last_company_valuation).alias(
            "company_lag_days"
        ),
        F.count_if(event_date > run_date).alias("future_rows"),
    )


def run_ownership_above_full(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find funds where the investor's calculated ownership exceeds 100%."""
    return find_overcommitted_funds(
        Book.open(spark, data_dir, settings).ownership_periods
    )


def run_same_day_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cash flows that fall on a valuation date."""
    return same_day_flows(Book.open(spark, data_dir).fund_days)


def run_competing_fund_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dates with multiple valuations for the same fund."""
    return find_conflicting_fund_valuations(Book.open(spark, data_dir).fund_events)


def run_repeated_cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments and cash flows that may have been double-counted."""
    return repeated_cash_flows(Book.open(spark, data_dir).fund_events)


def run_fund_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each fund's data freshness as of the run date."""
    book = Book.open(spark, data_dir)
    return fund_freshness(book.fund_events, book.company_events, settings.run_date)

"""Fund and company NAV, updated incrementally from messages that may arrive out of order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.money import total
from stakebook.models.book import Book
from stakebook.models.company_nav import REPORT_KEY, scaled_holdings
from stakebook.models.fund_nav import (
    FUND_KEY,
    filter_anchored_rows,
    merge_fund_days,
    fact_fund_nav,
    fund_days,
    is_nav_event,
    filter_named_funds,
)
from stakebook.models.staging import stage, with_matching_keys
from stakebook.models.valuations import HOLDING_KEY, company_valuations
from stakebook.operators.joins import lookup_join
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import TRANSACTION_COLUMNS, stream_table
from stakebook.storage.files import materialize
from stakebook.storage.tables import COMPRESSION
from stakebook.storage.targets import GOLD
from stakebook.storage.warehouse import Warehouse
from stakebook.streaming.job import FEED_MESSAGE_KEY, StreamJob, stream_both_feeds

# The feeds cover the year after the extracts.
FEED_SETTINGS = Settings(run_date=date(2025, 12, 31))


class CurrentFundNav(StreamJob):
    """Maintains each fund's NAV as of the run date, bootstrapped from the staged events in `history`.

    Each fund's row also stores its daily aggregates since the latest valuation. Earlier days can no longer affect
    the NAV, so a batch is merged with that row alone and the history is read only once.
    """

    name = "current_fund_nav"

    def __init__(
        self,
        warehouse: Warehouse,
        history: DataFrame,
        settings: Settings = FEED_SETTINGS,
    ) -> None:
        super().__init__(warehouse)
        self._settings = settings
        self._messages = self.message_log()
        self._positions = self.result(
            GOLD, keys=FUND_KEY, partitioning=warehouse.by_hash("fund_name")
        )
        if not self._positions.exists():
            self._positions.replace(self._position(self._days(history)))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        events = stage(batch_df).select(
            "event_id", "received_at", "fund_name", *TRANSACTION_COLUMNS
        )
        new_days = self._days(self._messages.admit(events, label))
        open_days = self._positions.read(only=new_days).select(
            "fund_name", F.inline("open_days")
        )
        self._positions.upsert(
            self._position(merge_fund_days(open_days, new_days)), label
        )

    def read(self) -> DataFrame:
        return filter_anchored_rows(self._positions.read()).drop("open_days")

    def _days(self, events: DataFrame) -> DataFrame:
        return filter_named_funds(fund_days(events)).filter(
            F.col("day") <= self._settings.run_date
        )

    def _position(self, days: DataFrame) -> DataFrame:
        day = F.col("day")
        latest_valuation_date = F.max(F.when(F.col("valuation").isNotNull(), day))
        days_with_anchor = days.withColumn(
            "anchor", latest_valuation_date.over(Window.partitionBy(*FUND_KEY))
        )
        funds = days_with_anchor.filter(
            F.col("anchor").isNull() | (day >= F.col("anchor"))
        ).groupBy(*FUND_KEY)
        valuation_amount = F.max("valuation.amount")
        net_flows = total(
            F.when(day >= self._settings.calendar_start, F.col("net_flow"))
        )
        return funds.agg(
            latest_valuation_date.alias("valuation_date_anchor"),
            valuation_amount.alias("valuation_amount"),
            net_flows.alias("flows_since"),
            (valuation_amount + net_flows).alias("nav"),
            F.collect_list(F.struct(*days.drop(*FUND_KEY).columns)).alias("open_days"),
        )


class ScaledCompanyNav(StreamJob):
    """Maintains the allocation of fund NAV across companies from a combined stream of both feeds.

    A message can only affect its own fund's reports on or after its transaction date. Those are recomputed
    and replaced, which also deletes the rows of any report whose NAV change point no longer exists.
    """

    name = "streamed_company_nav_scaled"

    def __init__(
        self, warehouse: Warehouse, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(warehouse)
        self._settings = settings
        fund_partitioning = warehouse.by_hash("fund_name")
        self._messages = self.message_log(FEED_MESSAGE_KEY, fund_partitioning)
        self._allocations = self.result(
            GOLD, keys=REPORT_KEY, partitioning=fund_partitioning
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        day = F.col("transaction_date")
        events = with_matching_keys(stage(batch_df))
        events = events.select(
            *FEED_MESSAGE_KEY,
            "received_at",
            *HOLDING_KEY,
            "company_name",
            *TRANSACTION_COLUMNS
        )
        new_events = filter_named_funds(self._messages.admit(events, label)).filter(
            is_nav_event()
        )
        affected_funds = new_events.groupBy(*FUND_KEY).agg(F.min(day).alias("since"))

        log = self._messages.read(only=affected_funds)
        fund_events = lookup_join(
            log.filter(F.col("feed") == "fund"), affected_funds, FUND_KEY, "semi"
        )
        company_events = lookup_join(
            log.filter(F.col("feed") == "company"),
            affected_funds,
            FUND_KEY,
            "semi",
            day >= F.col("since"),
        )
        fund_nav = materialize(
            fact_fund_nav(fund_days(fund_events), self._settings), COMPRESSION
        )
        updated_allocations = scaled_holdings(
            company_valuations(company_events), fund_nav
        ).select(
            *HOLDING_KEY,
            "company_name",
            "nav_date",
            "scale_to_fund",
            "valuation_amount",
            "company_nav"
        )
        affected_reports = company_events.select(
            "fund_name", day.alias("nav_date")
        ).distinct()
        self._allocations.upsert(updated_allocations, label, replacing=affected_reports)

    def read(self) -> DataFrame:
        return self._allocations.read()


def run_stream_fund_nav(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FEED_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Bootstrap from the fund extract, stream the fund feed and return each fund's current NAV."""
    job = CurrentFundNav(
        warehouse or Warehouse.sandbox(spark),
        Book.open(spark, data_dir).fund_events,
        settings,
    )
    return job.catch_up(stream_table(spark, data_dir, "fund_feed"))


def run_stream_company_nav_scaled(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream both feeds and return company NAVs scaled to fund NAV."""
    job = ScaledCompanyNav(warehouse or Warehouse.sandbox(spark), settings)
    return job.catch_up(stream_both_feeds(spark, data_dir))

"""Alerts for commitments that take the investor above 100% ownership of a fund."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.money import TOTAL_TYPE, to_cents, total
from stakebook.models.book import Book
from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.staging import COMMITMENT, stage, with_matching_keys
from stakebook.operators.joins import lookup_join
from stakebook.operators.ranking import add_running_total
from stakebook.sources.tables import stream_table
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse
from stakebook.streaming.job import StreamJob


class OwnershipAlerts(StreamJob):
    """Monitors the funds in `history`, whose staged events supply each fund's size and opening commitments.

    Commitments accumulate in order of receipt. A late-arriving one can raise or retract subsequent alerts, so
    each batch replays the streamed commitments of the affected funds and replaces their alerts.
    """

    name = "ownership_alerts"

    def __init__(self, warehouse: Warehouse, history: DataFrame) -> None:
        super().__init__(warehouse)
        fund_partitioning = warehouse.by_hash("fund_name")
        self._commitments = self.message_log(partitioning=fund_partitioning)
        self._watched = self.state("funds", fund_partitioning)
        self._alerts = self.result(OPERATIONS, keys=FUND_KEY)
        if not self._watched.exists():
            self._watched.replace(_opening_positions(history))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        amount = F.col("transaction_amount")
        events = with_matching_keys(stage(batch_df)).filter(
            F.col("transaction_type") == COMMITMENT
        )
        new_events = self._commitments.admit(
            events.select("event_id", "received_at", "fund_name", amount).dropna(),
            label,
        )

        affected_funds = self._watched.read(only=new_events, by=FUND_KEY)
        commitments = lookup_join(
            self._commitments.read(only=new_events), affected_funds, FUND_KEY
        )
        replayed = add_running_total(
            commitments,
            FUND_KEY,
            ["received_at", "event_id"],
            "transaction_amount",
            "streamed",
        )
        total_after = (F.col("opening") + F.col("streamed")).cast(TOTAL_TYPE)
        total_before = total_after - amount
        fund_size = to_cents(F.col("fund_size"))
        alerts = replayed.filter(
            (to_cents(total_before) <= fund_size) & (to_cents(total_after) > fund_size)
        ).select(
            "event_id",
            "received_at",
            "fund_name",
            "fund_size",
            total_before.alias("committed_before"),
            total_after.alias("committed_after"),
        )
        self._alerts.upsert(alerts, label, replacing=affected_funds)

    def read(self) -> DataFrame:
        return self._alerts.read()


def _opening_positions(events: DataFrame) -> DataFrame:
    commitment = F.when(
        F.col("transaction_type") == COMMITMENT, F.col("transaction_amount")
    )
    funds = filter_named_funds(with_matching_keys(events)).groupBy(*FUND_KEY)
    positions = funds.agg(
        F.max("fund_size").alias("fund_size"), total(commitment).alias("opening")
    )
    return positions.filter(F.col("fund_size") > 0)


def run_stream_ownership_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the fund feed and return the commitments that take ownership of a fund from at most 100% to above it."""
    job = OwnershipAlerts(
        warehouse or Warehouse.sandbox(spark), Book.open(spark, data_dir).fund_events
    )
    return job.catch_up(stream_table(spark, data_dir, "fund_feed"))

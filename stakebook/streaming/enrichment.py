"""Streaming parsing and enrichment of fund messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.keys import date_key, natural_key, coalesce_unknown_key
from stakebook.models.book import Book
from stakebook.models.staging import stage
from stakebook.operators.dimensions import lookup_surrogate_key
from stakebook.operators.joins import lookup_join
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import (
    CLASSIFICATION_COLUMNS,
    TRANSACTION_COLUMNS,
    stream_table,
)
from stakebook.storage.files import materialize
from stakebook.storage.messages import MessageLog, by_receipt_month
from stakebook.storage.targets import SILVER
from stakebook.storage.warehouse import Warehouse
from stakebook.streaming.job import StreamJob


def enrich_events(
    messages: DataFrame,
    register: DataFrame,
    funds: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage raw fund messages, join the fund register on `fund_id` and add dimension keys.

    The fund name in the register takes precedence over the name in the message.
    """
    entries = register.select(
        "fund_id", F.struct("fund_name", *CLASSIFICATION_COLUMNS).alias("entry")
    )
    in_register = F.col("entry").isNotNull()
    fund_name = natural_key(
        F.when(in_register, F.col("entry.fund_name")).otherwise(F.col("fund_name"))
    )
    events = lookup_join(stage(messages), entries, ["fund_id"], "left").withColumn(
        "fund_name", fund_name
    )
    return lookup_surrogate_key(events, funds, "fund_name", "fund_key").select(
        "event_id",
        "received_at",
        "fund_id",
        in_register.alias("in_register"),
        "fund_key",
        coalesce_unknown_key(date_key("transaction_date", settings)).alias("date_key"),
        "fund_name",
        *TRANSACTION_COLUMNS,
        *(f"entry.{column}" for column in CLASSIFICATION_COLUMNS),
    )


class EventEnrichment(StreamJob):
    """Deduplicates and enriches fund messages, then appends them to a stored table."""

    name = "enriched_fund_events"

    def __init__(
        self,
        warehouse: Warehouse,
        register: DataFrame,
        funds: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(warehouse)
        self._register = register
        # Materialize the dimension to avoid recomputing it for every batch.
        self._funds = materialize(funds.select("fund_name", "fund_key"))
        self._settings = settings
        self._events = self.result(SILVER, partitioning=by_receipt_month())

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_messages = MessageLog(self._events).unseen(batch_df)
        self._events.append(
            enrich_events(new_messages, self._register, self._funds, self._settings),
            label,
        )

    def read(self) -> DataFrame:
        return self._events.read()


def run_stream_enrich_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Stream the fund feed into typed events with register data and dimension keys."""
    book = Book.open(spark, data_dir)
    job = EventEnrichment(
        warehouse or Warehouse.sandbox(spark),
        book.source("fund_register"),
        book.funds,
        settings,
    )
    return job.catch_up(stream_table(spark, data_dir, "fund_feed"))

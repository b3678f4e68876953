"""Feed monitoring: daily health metrics, and sessionization of each fund's messages into report deliveries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.staging import VALUATION, stage, with_matching_keys
from stakebook.operators.joins import lookup_join
from stakebook.operators.timelines import forward_fill, timeline_window
from stakebook.sources.tables import stream_table
from stakebook.storage.messages import receipt_time
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse
from stakebook.streaming.job import FEED_MESSAGE_KEY, StreamJob, stream_both_feeds

# A message is backdated if its transaction date is more than this many days before its receipt date.
BACKDATED_DAYS = 90
# Session gap: a fund's report ends when no valuation is received from it for longer than this.
REPORT_GAP = timedelta(minutes=30)

_FEED_DAY_KEY = ["feed", "received_date"]
_REPORT_KEY = ["fund_name", "first_received"]


class FeedHealth(StreamJob):
    """Maintains counts of deliveries and of distinct, unusable and backdated messages per feed and receipt date."""

    name = "feed_health"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._messages = self.message_log(FEED_MESSAGE_KEY)
        self._days = self.result(OPERATIONS, keys=_FEED_DAY_KEY)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        received_date = F.to_date("received_at").alias("received_date")
        required_columns = (
            "fund_name",
            "transaction_type",
            "transaction_date",
            "transaction_amount",
        )
        flagged = stage(batch_df).select(
            *FEED_MESSAGE_KEY,
            "received_at",
            F.greatest(*map(F.isnull, required_columns)).alias("unusable"),
            (F.datediff(received_date, "transaction_date") > BACKDATED_DAYS).alias(
                "backdated"
            ),
        )
        new_messages_by_day = self._messages.admit(flagged, label).groupBy(
            "feed", received_date
        )
        message_counts = new_messages_by_day.agg(
            F.count("*").alias("messages"),
            F.count_if("unusable").alias("unusable"),
            F.count_if("backdated").alias("backdated"),
        )
        delivery_counts = batch_df.groupBy("feed", received_date).agg(
            F.count("*").alias("deliveries")
        )
        daily_metrics = delivery_counts.join(
            message_counts, _FEED_DAY_KEY, "left"
        ).fillna(0)
        if self._days.exists():
            existing_metrics = self._days.read(only=delivery_counts)
            sums = (
                F.sum(metric).alias(metric)
                for metric in daily_metrics.drop(*_FEED_DAY_KEY).columns
            )
            daily_metrics = (
                daily_metrics.unionByName(existing_metrics)
                .groupBy(*_FEED_DAY_KEY)
                .agg(*sums)
            )
        self._days.upsert(daily_metrics, label)

    def read(self) -> DataFrame:
        return self._days.read()


def sessionize_messages(messages: DataFrame, gap: timedelta = REPORT_GAP) -> DataFrame:
    """Return one row per session, in which a fund's consecutive messages are at most `gap` apart.

    Messages in the same tumbling window of length `gap` always share a session. Only the windows need sorting,
    and each is first aggregated to a single row, however large the burst of messages.
    """
    window_start = F.window(
        "received_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )["start"]
    windowed = messages.withColumn("slot", window_start)
    windows = windowed.groupBy(*FUND_KEY, "slot").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    is_same_session = F.col("first") <= F.lag("last").over(
        timeline_window(FUND_KEY, "slot")
    ) + _interval(gap)
    start = forward_fill(
        F.when(is_same_session, None).otherwise(F.col("first")), FUND_KEY, "slot"
    )
    sessions = lookup_join(
        windowed,
        windows.select(*FUND_KEY, "slot", start.alias("first_received")),
        [*FUND_KEY, "slot"],
    )
    return sessions.groupBy(*_REPORT_KEY).agg(
        F.max("received_at").alias("last_received"),
        F.count("*").alias("message_count"),
        F.count_distinct("company_id").alias("company_count"),
        F.max("transaction_date").alias("latest_valuation_date"),
    )


class ReportDeliveries(StreamJob):
    """Sessionizes each fund's company valuations into the reports in which they were delivered.

    A late message can extend a report or merge two. Each batch therefore recomputes an affected fund's reports
    from its earliest new message onward, leaving older reports unchanged.
    """

    name = "company_report_deliveries"

    def __init__(self, warehouse: Warehouse, gap: timedelta = REPORT_GAP) -> None:
        super().__init__(warehouse)
        self._gap = gap
        fund_partitioning = warehouse.by_hash("fund_name")
        self._messages = self.message_log(partitioning=fund_partitioning)
        self._reports = self.result(
            OPERATIONS, keys=_REPORT_KEY, partitioning=fund_partitioning
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        valuations = filter_named_funds(with_matching_keys(stage(batch_df))).filter(
            F.col("transaction_type") == VALUATION
        )
        messages = valuations.select(
            "event_id", "received_at", "fund_name", "company_id", "transaction_date"
        )
        new_messages = self._messages.admit(messages, label)
        if not self._reports.exists():
            self._reports.replace(sessionize_messages(new_messages, self._gap), label)
            return

        affected_funds = new_messages.groupBy(*FUND_KEY).agg(
            F.min("received_at").alias("since")
        )
        is_affected = F.col("last_received") + _interval(self._gap) >= F.col("since")
        reopened = lookup_join(
            self._reports.read(only=new_messages, by=()),
            affected_funds,
            FUND_KEY,
            "semi",
            is_affected,
        )
        cutoffs = (
            affected_funds.union(reopened.select(*_REPORT_KEY))
            .groupBy(*FUND_KEY)
            .agg(F.min("since").alias("since"))
        )
        earliest_cutoff = receipt_time(cutoffs.agg(F.min("since")).first()[0])
        recent_messages = self._messages.read(only=new_messages).filter(
            F.col("received_at") >= earliest_cutoff
        )
        replayed = lookup_join(
            recent_messages,
            cutoffs,
            FUND_KEY,
            "semi",
            F.col("received_at") >= F.col("since"),
        )
        self._reports.upsert(
            sessionize_messages(replayed, self._gap), label, replacing=reopened
        )

    def read(self) -> DataFrame:
        return self._reports.read()


def _interval(length: timedelta) -> Column:
    return F.expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def run_stream_feed_health(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream both feeds and return their daily volume and data quality metrics."""
    return FeedHealth(warehouse or Warehouse.sandbox(spark)).catch_up(
        stream_both_feeds(spark, data_dir)
    )


def run_stream_company_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the company feed and return the reports in which each fund delivered its valuations."""
    job = ReportDeliveries(warehouse or Warehouse.sandbox(spark))
    return job.catch_up(stream_table(spark, data_dir, "company_feed"))

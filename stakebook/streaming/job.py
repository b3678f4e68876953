"""Shared streaming job lifecycle: startup, backlog processing and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakebook.sources.tables import stream_table
from stakebook.storage.files import scratch_scope
from stakebook.storage.messages import MessageLog, by_receipt_month
from stakebook.storage.tables import Partitioning, StoredTable
from stakebook.storage.targets import OPERATIONS, Area
from stakebook.storage.warehouse import Warehouse

# Event IDs are only unique within a feed.
FEED_MESSAGE_KEY = ("feed", "event_id")


def stream_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fund and company feeds into one stream, with a `feed` column set to 'fund' or 'company'."""
    fund_stream, company_stream = (
        stream_table(spark, data_dir, f"{feed}_feed").withColumn("feed", F.lit(feed))
        for feed in ("fund", "company")
    )
    return fund_stream.unionByName(company_stream, allowMissingColumns=True)


class StreamJob(ABC):
    """Base class for jobs that apply micro-batches to warehouse tables.

    On restart, Spark replays the unfinished batch with the same batch ID. Every write includes that ID in its
    label, which makes the replay idempotent: committed writes are skipped and the remaining ones are run.
    Each batch reads only the affected partitions, then publishes the job's results to the catalog.
    """

    name: str

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._tables: list[StoredTable] = []
        self._results: dict[tuple[Area, str], StoredTable] = {}

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch of raw rows, using `label` as the idempotency key for every write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. If omitted, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(self._apply_numbered)
            .option(
                "checkpointLocation",
                self.warehouse.path(OPERATIONS, f"{self.name}_progress"),
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data available in `stream` since the last checkpoint and return the result."""
        self.start(stream).awaitTermination()
        if not all(table.exists() for table in self._results.values()):
            # No files have arrived yet, so initialize the tables with an empty batch.
            self.apply(self.warehouse.spark.createDataFrame([], stream.schema), "empty")
        self.publish()
        return self.read()

    def publish(self) -> None:
        """Publish the current snapshot of each result table to the catalog."""
        for (area, model), table in self._results.items():
            self.warehouse.publish_stored(area, model, table)

    def compact(self) -> None:
        """Compact each table to speed up full scans. Call only while the stream is stopped."""
        for table in filter(StoredTable.exists, self._tables):
            table.compact()

    def result(
        self,
        area: Area,
        suffix: str = "",
        keys: Sequence[str] = (),
        partitioning: Partitioning | None = None,
    ) -> StoredTable:
        """Register and return a result table to publish, named after the job."""
        model = f"{self.name}_{suffix}" if suffix else self.name
        self._results[area, model] = self.warehouse.table(
            area, model, keys, partitioning
        )
        self._tables.append(self._results[area, model])
        return self._tables[-1]

    def state(self, suffix: str, partitioning: Partitioning) -> StoredTable:
        """Register and return an internal state table."""
        self._tables.append(
            self.warehouse.table(
                OPERATIONS, f"{self.name}_{suffix}", partitioning=partitioning
            )
        )
        return self._tables[-1]

    def message_log(
        self,
        dedup_keys: Sequence[str] = ("event_id",),
        partitioning: Partitioning | None = None,
    ) -> MessageLog:
        """Register and return the job's log of processed messages, used for deduplication."""
        return MessageLog(
            self.state("messages", partitioning or by_receipt_month()), dedup_keys
        )

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch IDs restart from zero, but the new query ID keeps labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            self.apply(batch_df, f"{query_id}-{batch_id}")
        self.publish()

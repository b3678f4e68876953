"""Incremental ingestion of CSV extracts as they land in an inbox."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.money import TOTAL_TYPE
from stakebook.models.staging import stage
from stakebook.session import run_concurrently
from stakebook.sources.csv_files import (
    LAYOUTS,
    Layout,
    accepted_records,
    content_digest,
    parse_lines,
    read_lines,
    rejected_lines,
)
from stakebook.sources.tables import escape_glob, stream_table
from stakebook.storage.files import cached
from stakebook.storage.targets import BRONZE, OPERATIONS
from stakebook.storage.warehouse import Warehouse
from stakebook.streaming.job import StreamJob


class InboxLoader(StreamJob):
    """Deduplicates files, appends their typed records to a table per extract kind, and quarantines rejected lines.

    Expects a stream of file deliveries with the schema of the `extract_files` table.
    """

    name = "inbox"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.events = {
            layout.kind: self.result(BRONZE, f"{layout.kind}_events")
            for layout in LAYOUTS
        }
        self.rejected = self.result(OPERATIONS, "rejected_lines")
        self._taken = self.state("files", warehouse.by_hash("digest"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        files = batch_df.withColumn("digest", F.coalesce(content_digest(), F.lit("")))
        self._load(
            parse_lines(batch_df.join(self._take_new(files, label), "file_id", "semi")),
            label,
        )

    def read(self) -> DataFrame:
        """Return the row count, date range and control total of the loaded data per extract kind and fund."""
        summaries = (
            table.read()
            .groupBy(
                F.lit(kind).alias("extract_kind"),
                F.upper("fund_name").alias("fund_name"),
            )
            .agg(
                F.count("*").alias("row_count"),
                F.min("transaction_date").alias("first_date"),
                F.max("transaction_date").alias("last_date"),
                F.sum("transaction_amount").cast(TOTAL_TYPE).alias("control_total"),
            )
            for kind, table in self.events.items()
        )
        return reduce(DataFrame.unionByName, summaries)

    def _take_new(self, files: DataFrame, label: str) -> DataFrame:
        """Record and return the lowest `file_id` for each extract kind and `digest` not already loaded."""
        new_files = files.groupBy("extract_kind", "digest").agg(
            F.min("file_id").alias("file_id")
        )
        if self._taken.exists():
            new_files = new_files.join(
                self._taken.read(only=new_files), ["extract_kind", "digest"], "anti"
            )
        return self._taken.append(new_files, label)

    def _load(self, parsed_lines: DataFrame, label: str) -> None:
        with cached(parsed_lines) as lines:
            outputs = {
                self.events[layout.kind]: stage(accepted_records(lines, layout))
                for layout in LAYOUTS
            }
            outputs[self.rejected] = rejected_lines(lines)
            run_concurrently(
                lines.sparkSession,
                *(partial(table.append, df, label) for table, df in outputs.items()),
            )


class FolderLoader(InboxLoader):
    """An `InboxLoader` for files of one extract kind, listed by `sources.csv_files.watch_inbox` and read in splits."""

    def __init__(self, warehouse: Warehouse, layout: Layout) -> None:
        self.name = f"{layout.kind}_folder"
        super().__init__(warehouse)
        self._layout = layout

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Safe to collect: a batch holds at most `FILES_PER_BATCH` file paths.
        lines = read_lines(
            batch_df.sparkSession,
            [escape_glob(path) for (path,) in batch_df.collect()],
            self._layout,
        )
        # Hash each line with its record number, so a file's digest can be aggregated across splits in any order.
        hashes = (
            F.bit_xor(F.xxhash64(F.lit(salt), "record_number", "line"))
            for salt in range(2)
        )
        files = lines.groupBy("file_id", "extract_kind").agg(
            F.format_string("%016x%016x", *hashes).alias("digest")
        )
        self._load(lines.join(self._take_new(files, label), "file_id", "semi"), label)


def run_stream_load_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the delivered files into typed tables, skipping duplicate files, and return control totals."""
    return InboxLoader(warehouse or Warehouse.sandbox(spark)).catch_up(
        stream_table(spark, data_dir, "extract_files")
    )

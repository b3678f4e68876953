"""Input table schemas and readers. All tables are read with explicit schemas, without schema inference."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 1000

TRANSACTION_COLUMNS = (
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
)
CLASSIFICATION_COLUMNS = ("sector", "country", "region")
# Columns that a feed message carries in addition to its payload.
MESSAGE_METADATA_COLUMNS = ("event_id", "received_at")

# Columns of the two extracts, in source order.
FUND_COLUMNS = ("fund_name", "fund_size", *TRANSACTION_COLUMNS, *CLASSIFICATION_COLUMNS)
COMPANY_COLUMNS = (
    "fund_name",
    "company_id",
    "company_name",
    *TRANSACTION_COLUMNS,
    *CLASSIFICATION_COLUMNS,
)


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"{column} string" for column in columns)


_MESSAGE_METADATA_SCHEMA = "event_id bigint, received_at timestamp_ntz"

SCHEMAS = {
    "fund_extract": build_string_schema(FUND_COLUMNS),
    "company_extract": build_string_schema(COMPANY_COLUMNS),
    "fund_feed": f"{_MESSAGE_METADATA_SCHEMA}, fund_id bigint, {build_string_schema(('fund_name', 'fund_size', *TRANSACTION_COLUMNS))}",
    "company_feed": f"{_MESSAGE_METADATA_SCHEMA}, {build_string_schema(COMPANY_COLUMNS)}",
    "fund_register": f"fund_id bigint, fund_name string, fund_size decimal(18,0), {build_string_schema(CLASSIFICATION_COLUMNS)}",
    "extract_files": (
        "file_id bigint, file_name string, extract_kind string, delivered_at timestamp_ntz, csv_text string"
    ),
    "holidays": "holiday_date string",
    "country_spellings": "spelling string, country string, region string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader with a high `maxFileAge`, as the default skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table, starting with its existing files and then picking up new ones."""
    # Spark's file source needs a directory or a glob. A glob that matches only this path also works for a single file.
    pattern = table_path(escape_glob(str(data_dir)), f"{{{table}}}")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(pattern)
    )


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Drop redelivered messages, which are exact duplicates including `event_id`."""
    return feed.distinct()

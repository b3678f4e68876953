"""Jobs that load source CSV files into the seed tables and quarantine rejected lines."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.plans.layers import publish_table
from stakebook.session import run_concurrently
from stakebook.sources.csv_files import (
    COMPANY_LAYOUT,
    FUND_LAYOUT,
    LAYOUTS,
    Layout,
    accepted_records,
    parse_lines,
    read_lines,
    rejected_lines,
)
from stakebook.sources.tables import (
    CLASSIFICATION_COLUMNS,
    TRANSACTION_COLUMNS,
    read_table,
)
from stakebook.storage.files import cached
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse


def load_files(warehouse: Warehouse, files: DataFrame, layout: Layout) -> DataFrame:
    """Overwrite a seed table with the accepted records from files of `layout.kind`, and quarantine rejected lines."""
    return load_lines(
        warehouse,
        parse_lines(files.filter(F.col("extract_kind") == layout.kind)),
        layout,
    )


def load_lines(
    warehouse: Warehouse, parsed_lines: DataFrame, layout: Layout
) -> DataFrame:
    """Overwrite a seed table from parsed lines of one extract kind, and quarantine rejected lines."""
    with cached(parsed_lines) as lines:
        seed, _ = run_concurrently(
            warehouse.spark,
            lambda: publish_table(
                warehouse, layout.table, accepted_records(lines, layout)
            ),
            lambda: warehouse.publish_table(
                OPERATIONS, f"rejected_{layout.kind}_lines", rejected_lines(lines)
            ),
        )
    return seed


def run_load_fund_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the fund source files as rows of raw strings."""
    return load_files(
        warehouse or Warehouse.sandbox(spark),
        read_table(spark, data_dir, "extract_files"),
        FUND_LAYOUT,
    )


def run_load_company_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the company source files as rows of raw strings, dropping their two unnamed columns."""
    files = read_table(spark, data_dir, "extract_files")
    return load_files(warehouse or Warehouse.sandbox(spark), files, COMPANY_LAYOUT)


def run_load_files_by_header(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Load fund and company files into the seed tables, mapping each file's columns by header name.

    `folders` lists the fund directory, then the company directory. If omitted, files are read from `extract_files`.
    """
    warehouse = warehouse or Warehouse.sandbox(spark)

    def load_seed(layout: Layout) -> DataFrame:
        if folders:
            lines = read_lines(spark, folders[LAYOUTS.index(layout)], layout)
        else:
            files = read_table(spark, data_dir, "extract_files").filter(
                F.col("extract_kind") == layout.kind
            )
            lines = parse_lines(files, "file_name", by_name=True)
        return load_lines(warehouse, lines, layout).withColumn(
            "extract_kind", F.lit(layout.kind)
        )

    seeds = run_concurrently(spark, *(partial(load_seed, layout) for layout in LAYOUTS))
    columns = (
        "extract_kind",
        "fund_name",
        "fund_size",
        "company_id",
        "company_name",
        *TRANSACTION_COLUMNS,
        *CLASSIFICATION_COLUMNS,
    )
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), seeds)
    return combined.select(F.col("file_id").cast("bigint"), *columns)

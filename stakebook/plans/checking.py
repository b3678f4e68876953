"""Jobs that run one layer's data quality checks, store the results and warn about failures."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stakebook.models.book import Book
from stakebook.models.staging import flag_invalid_fund_events
from stakebook.plans.layers import GOLD_TABLES
from stakebook.quality.checks import Suite, evaluate_suite, report_failures
from stakebook.quality.suites import (
    DIMENSION_CHECKS,
    FACT_CHECKS,
    RAW_CHECKS,
    SILVER_CHECKS,
)
from stakebook.session import run_concurrently
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import read_table
from stakebook.storage.files import materialize
from stakebook.storage.targets import OPERATIONS
from stakebook.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_check_suite(
    warehouse: Warehouse, table: str, suite: Suite, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate `suite`, publish its results as `table` and report the failures."""
    return _publish_results(warehouse, table, evaluate_suite(suite, datasets))


def warn_about_duplicate_names(duplicates: DataFrame) -> None:
    """Log a warning with the number of company ids that have more than one name, if any."""
    if count := duplicates.count():
        logger.warning("%d company ids carry more than one name", count)


def run_checks_raw_extracts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check both raw extracts for missing, unexpected and unparseable values."""
    datasets = {table: read_table(spark, data_dir, table) for table in RAW_CHECKS}
    return run_check_suite(
        warehouse or Warehouse.sandbox(spark),
        "checks_raw_extracts",
        RAW_CHECKS,
        datasets,
    )


def run_checks_silver_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check the event log, the company valuations and the ownership series."""
    book = Book.open(spark, data_dir, settings)
    datasets = {
        "fund_events_checked": flag_invalid_fund_events(book.fund_events),
        "company_valuations": book.valuations,
        "fund_ownership": book.ownership,
    }
    return run_check_suite(
        warehouse or Warehouse.sandbox(spark),
        "checks_silver_views",
        SILVER_CHECKS,
        datasets,
    )


def run_checks_dimensions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check that the keys of the three dimensions are non-null and unique."""
    datasets = _build_gold_tables(
        Book.open(spark, data_dir, settings), DIMENSION_CHECKS
    )
    return run_check_suite(
        warehouse or Warehouse.sandbox(spark),
        "checks_dimensions",
        DIMENSION_CHECKS,
        datasets,
    )


def run_checks_facts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check the grain, required values and foreign keys of the four fact tables."""
    # Date keys do not depend on holidays, so skip reading the holiday list.
    book = Book.open(spark, data_dir, replace(settings, include_holidays=False))
    parent_keys = {
        check.parent: check.parent_column
        for checks in FACT_CHECKS.values()
        for check in checks
        if check.parent
    }

    def materialize_keys(dimension: str) -> DataFrame:
        return materialize(GOLD_TABLES[dimension](book).select(parent_keys[dimension]))

    persist_fact_inputs = partial(book.keep_for_facts, "ownership_periods", "fund_nav")
    _, *parents = run_concurrently(
        spark,
        persist_fact_inputs,
        *(partial(materialize_keys, dimension) for dimension in parent_keys),
    )

    def check_fact(fact: str) -> DataFrame:
        return evaluate_suite(
            {fact: FACT_CHECKS[fact]},
            {fact: GOLD_TABLES[fact](book), **dict(zip(parent_keys, parents))},
        )

    results = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(check_fact, fact) for fact in FACT_CHECKS)),
    )
    return _publish_results(
        warehouse or Warehouse.sandbox(spark), "checks_facts", results
    )


def _publish_results(warehouse: Warehouse, table: str, results: DataFrame) -> DataFrame:
    published = warehouse.publish_table(OPERATIONS, table, results.drop("rows_checked"))
    report_failures(published)
    return published


def _build_gold_tables(book: Book, models: Collection[str]) -> dict[str, DataFrame]:
    return dict(
        zip(
            models,
            run_concurrently(
                book.spark, *(partial(GOLD_TABLES[model], book) for model in models)
            ),
        )
    )

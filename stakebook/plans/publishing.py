"""Jobs that publish individual models directly from the input tables, then read them back by name.

If no `warehouse` is given, each job uses its own sandbox.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.models.book import Book
from stakebook.plans.checking import warn_about_duplicate_names
from stakebook.plans.layers import (
    AREAS,
    GOLD_TABLES,
    VIEWS,
    get_materialization,
    publish_stored,
    publish_table,
    publish_view,
)
from stakebook.session import run_concurrently
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import MESSAGE_METADATA_COLUMNS, read_table, table_path
from stakebook.storage.files import materialize
from stakebook.storage.targets import GOLD, SEEDS, TARGET_NAMES, Target
from stakebook.storage.warehouse import Warehouse


def counted(df: DataFrame, **labels: str | int) -> DataFrame:
    """Return a single row with `labels` as literal columns and the `row_count` of `df`."""
    return df.agg(
        *(F.lit(value).alias(name) for name, value in labels.items()),
        F.count("*").alias("row_count"),
    )


def run_stage_fund_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the fund extract as typed, trimmed events."""
    return _run_view_model(
        spark, data_dir, "stage_fund_events", DEFAULT_SETTINGS, warehouse
    )


def run_stage_company_events(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the company extract as typed, trimmed events."""
    return _run_view_model(
        spark, data_dir, "stage_company_events", DEFAULT_SETTINGS, warehouse
    )


def run_duplicate_company_names(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the company ids that have more than one name, and warn if there are any."""
    duplicates = _run_view_model(
        spark, data_dir, "duplicate_company_names", DEFAULT_SETTINGS, warehouse
    )
    warn_about_duplicate_names(duplicates)
    return duplicates


def run_fund_events_checked(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the fund event log, flagging events that fail validation."""
    return _run_view_model(
        spark, data_dir, "fund_events_checked", DEFAULT_SETTINGS, warehouse
    )


def run_company_valuations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one valuation per fund, company and day, preferring the lowest index."""
    return _run_view_model(
        spark, data_dir, "company_valuations", DEFAULT_SETTINGS, warehouse
    )


def run_fund_ownership(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the investor's daily ownership share of each fund."""
    return _run_view_model(spark, data_dir, "fund_ownership", settings, warehouse)


def run_dim_date(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the date dimension."""
    return _run_table_model(spark, data_dir, "dim_date", settings, warehouse)


def run_dim_funds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the fund dimension."""
    return _run_table_model(spark, data_dir, "dim_funds", DEFAULT_SETTINGS, warehouse)


def run_dim_company(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the company dimension."""
    return _run_table_model(spark, data_dir, "dim_company", DEFAULT_SETTINGS, warehouse)


def run_fact_fund_nav(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the change points of each fund's NAV."""
    return _run_table_model(spark, data_dir, "fact_fund_nav", settings, warehouse)


def run_fact_company_nav_owned(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write company NAV as valuation times ownership, joined to the full ownership history."""
    return _run_table_model(
        spark, data_dir, "fact_company_nav_owned", settings, warehouse
    )


def run_fact_company_nav_scaled(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write company NAV as each company's share of its fund's NAV."""
    return _run_table_model(
        spark, data_dir, "fact_company_nav_scaled", settings, warehouse
    )


def run_fact_company_nav_compared(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write ownership-based and scaled company NAV side by side."""
    return _run_table_model(
        spark, data_dir, "fact_company_nav_compared", settings, warehouse
    )


def run_publish_by_target(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    ops_schema: str = "ops_main",
) -> DataFrame:
    """Publish the fund models to every deployment target, and return their resolved names and row counts."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    book = Book.open(spark, data_dir)
    dim_funds = materialize(GOLD_TABLES["dim_funds"](book))

    def deploy(target: Target) -> list[DataFrame]:
        target_warehouse = replace(warehouse, target=target)
        published = {
            "fund_extract": publish_table(
                target_warehouse, "fund_extract", book.source("fund_extract")
            ),
            "stage_fund_events": publish_view(target_warehouse, "stage_fund_events"),
            "fund_events_checked": publish_view(
                target_warehouse, "fund_events_checked"
            ),
            "dim_funds": publish_table(target_warehouse, "dim_funds", dim_funds),
        }
        return [
            counted(
                df,
                target=target.name,
                model=model,
                kind=get_materialization(model),
                database_name=target.database_name(AREAS[model]),
                schema_name=target.schema_name(AREAS[model]),
            )
            for model, df in published.items()
        ]

    def deploy_sequentially(targets: Sequence[Target]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [summary for target in targets for summary in deploy(target)],
        )

    # Targets that share a database and schema overwrite each other's objects, so they must not write concurrently.
    by_namespace = defaultdict(list)
    for target in (
        replace(warehouse.target, name=name, schema=ops_schema) for name in TARGET_NAMES
    ):
        by_namespace[target.database_name(GOLD), target.schema_name(GOLD)].append(
            target
        )
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            *(partial(deploy_sequentially, group) for group in by_namespace.values()),
        ),
    )


def _run_view_model(
    spark: SparkSession,
    data_dir: str,
    model: str,
    settings: Settings,
    warehouse: Warehouse | None,
) -> DataFrame:
    """Publish a view and its dependencies. If no seed table exists, register the extract in place without copying it."""
    warehouse = warehouse or Warehouse.sandbox(spark)
    source = VIEWS[model].source
    if source in VIEWS:
        _run_view_model(spark, data_dir, source, settings, warehouse)
    elif (seed := warehouse.table(SEEDS, source)).exists():
        if not spark.catalog.tableExists(warehouse.name(SEEDS, source)):
            publish_stored(warehouse, source, seed, without=MESSAGE_METADATA_COLUMNS)
    else:
        warehouse.link_table(
            SEEDS,
            source,
            table_path(data_dir, source),
            read_table(spark, data_dir, source).dtypes,
        )
    return publish_view(warehouse, model, settings)


def _run_table_model(
    spark: SparkSession,
    data_dir: str,
    model: str,
    settings: Settings,
    warehouse: Warehouse | None,
) -> DataFrame:
    df = GOLD_TABLES[model](Book.open(spark, data_dir, settings))
    return publish_table(warehouse or Warehouse.sandbox(spark), model, df)

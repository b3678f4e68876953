"""Master data reports for funds and companies: SCD2 history, geography and register reconciliation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.keys import natural_key
from stakebook.functions.money import WHOLE_NUMBER_TYPE, ratio
from stakebook.models.book import Book
from stakebook.models.dimensions import DIM_COMPANY, DIM_FUNDS, NOT_APPLICABLE
from stakebook.models.fund_nav import FUND_KEY, valuation_windows
from stakebook.models.staging import with_matching_keys
from stakebook.operators.dimensions import dimension_sort_order
from stakebook.operators.joins import lookup_join
from stakebook.operators.ranking import add_group_row_number
from stakebook.operators.timelines import asof_join, forward_fill, build_scd2_versions
from stakebook.settings import DEFAULT_SETTINGS, Settings

ENTITIES = {"fund": DIM_FUNDS, "company": DIM_COMPANY}


def fund_size_history(events: DataFrame) -> DataFrame:
    """Build the SCD2 history of each fund's size, using the maximum size reported on each day."""
    daily_groups = with_matching_keys(events).groupBy("fund_name", "transaction_date")
    daily_sizes = daily_groups.agg(F.max("fund_size").alias("fund_size")).dropna()
    return build_scd2_versions(daily_sizes, FUND_KEY, "transaction_date", ["fund_size"])


def ownership_at_historic_size(
    days: DataFrame, periods: DataFrame, size_history: DataFrame
) -> DataFrame:
    """Compute ownership on each valuation date, using both the latest fund size and the size as of that date."""
    valuations = valuation_windows(days).select("fund_name", "valuation_date")
    ownership = periods.select(
        "fund_name", "first_day", "committed", "fund_size", "ownership_pct"
    )
    sizes = size_history.select(
        "fund_name", "valid_from", F.col("fund_size").alias("historic_size")
    )
    ownership_asof = asof_join(
        valuations, ownership, FUND_KEY, "valuation_date", "first_day"
    ).filter(F.col("first_day").isNotNull())
    return asof_join(
        ownership_asof, sizes, FUND_KEY, "valuation_date", "valid_from"
    ).select(
        "fund_name",
        "valuation_date",
        "committed",
        F.col("fund_size").alias("latest_size"),
        "historic_size",
        F.col("ownership_pct").alias("ownership_latest"),
        ratio(F.col("committed"), F.col("historic_size")).alias("ownership_historic"),
    )


def dim_company_history(events: DataFrame) -> DataFrame:
    """Build the SCD2 history of each company's name and sector, forward-filling missing values."""
    key_cols = ["company_id"]
    tracked_cols = ["company_name", "sector"]
    daily_groups = with_matching_keys(events).groupBy("company_id", "transaction_date")
    daily_values = daily_groups.agg(
        *(F.max(name).alias(name) for name in tracked_cols)
    ).dropna(subset=["company_id", "transaction_date"])
    filled = daily_values.withColumns(
        {
            name: forward_fill(name, key_cols, "transaction_date")
            for name in tracked_cols
        }
    )
    return build_scd2_versions(
        filled, key_cols, "transaction_date", tracked_cols
    ).withColumn("is_current", F.col("valid_to").isNull())


def standardize_geography(
    members: Mapping[str, DataFrame], spellings: DataFrame
) -> DataFrame:
    """Map the regular dimension members of each entity in `ENTITIES` to a standard country and region.

    Only 'mapped' rows are standardized. Rows with status 'missing', 'unlisted' or 'ambiguous' keep their reported values.
    """
    member_dfs = (
        df.select(F.lit(entity), ENTITIES[entity].natural, "country", "region")
        for entity, df in members.items()
    )
    reported = reduce(DataFrame.union, member_dfs).toDF(
        "entity", "entity_id", "reported_country", "reported_region"
    )
    country_lookup = spellings.groupBy(natural_key("spelling").alias("spelling")).agg(
        F.max("country").alias("standard_country"),
        F.max("region").alias("standard_region"),
        (F.min("country") != F.max("country")).alias("ambiguous"),
    )
    status = (
        F.when(
            F.col("spelling").isNull() | (F.col("spelling") == NOT_APPLICABLE),
            "missing",
        )
        .when(F.col("standard_country").isNull(), "unlisted")
        .when(F.col("ambiguous"), "ambiguous")
        .otherwise("mapped")
    )
    geography_cols = (
        F.when(status == "mapped", F.col(f"standard_{name}"))
        .otherwise(F.col(f"reported_{name}"))
        .alias(name)
        for name in ("country", "region")
    )
    joined = lookup_join(
        reported.withColumn("spelling", natural_key("reported_country")),
        country_lookup,
        ["spelling"],
        "left",
    )
    return joined.select(
        "entity",
        "entity_id",
        "reported_country",
        *geography_cols,
        status.alias("status"),
    )


def reconcile_register(funds: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each fund's size and sector with the register, deduplicating register names by lowest `fund_id`."""
    entry = F.struct(
        "fund_id", F.col("fund_size").cast(WHOLE_NUMBER_TYPE).alias("size"), "sector"
    )
    name_groups = register.groupBy(natural_key("fund_name").alias("fund_name"))
    deduped_register = name_groups.agg(
        F.count("*").alias("entries"), F.min(entry).alias("entry")
    ).dropna(subset=FUND_KEY)
    same_size = F.col("entry.size").eqNullSafe(F.col("fund_size_latest"))
    same_sector = F.col("entry.sector").eqNullSafe(F.col("sector"))
    status = (
        F.when(F.col("entries").isNull(), "extract_only")
        .when(F.col("fund_key").isNull(), "register_only")
        .when(same_size & same_sector, "same")
        .otherwise("differs")
    )
    return funds.join(deduped_register, FUND_KEY, "full").select(
        "fund_name",
        "entry.fund_id",
        F.coalesce("entries", F.lit(0)).alias("register_entries"),
        F.col("entry.size").alias("register_size"),
        F.col("fund_size_latest").alias("extract_size"),
        F.col("entry.sector").alias("register_sector"),
        F.col("sector").alias("extract_sector"),
        status.alias("status"),
    )


def dimension_listing(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """List the dimension members of each entity in `ENTITIES`, numbered in their published order."""
    member_dfs = (
        df.select(F.lit(entity), ENTITIES[entity].key, ENTITIES[entity].natural)
        for entity, df in dimensions.items()
    )
    members = reduce(DataFrame.union, member_dfs).toDF(
        "entity", "member_key", "natural_key"
    )
    return add_group_row_number(
        members,
        ["entity"],
        dimension_sort_order("member_key", "natural_key"),
        "line_number",
    )


def run_fund_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each fund's size."""
    return fund_size_history(Book.open(spark, data_dir).fund_events)


def run_ownership_at_historic_size(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare ownership at the point-in-time fund size with ownership at the latest size."""
    book = Book.open(spark, data_dir, settings)
    return ownership_at_historic_size(
        book.fund_days, book.ownership_periods, fund_size_history(book.fund_events)
    )


def run_dim_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated history of each company's name and sector."""
    return dim_company_history(Book.open(spark, data_dir).company_events)


def run_standardize_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the country spellings in both dimensions to standard countries and regions."""
    book = Book.open(spark, data_dir)
    return standardize_geography(
        {"fund": book.funds, "company": book.companies},
        book.source("country_spellings"),
    )


def run_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fund dimension with the fund register."""
    book = Book.open(spark, data_dir)
    return reconcile_register(book.funds, book.source("fund_register"))


def run_dimension_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fund and company dimensions in order, with the unknown member first."""
    book = Book.open(spark, data_dir)
    dimensions = {
        "fund": DIM_FUNDS.build(book.fund_events),
        "company": DIM_COMPANY.build(book.company_events),
    }
    return dimension_listing(dimensions)

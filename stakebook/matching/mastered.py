"""Company NAV after master data cleansing: fund names corrected, company ids merged, countries standardised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.money import TOTAL_TYPE
from stakebook.matching.duplicates import build_company_identity_groups
from stakebook.matching.orphans import match_orphan_funds
from stakebook.models.book import Book
from stakebook.models.company_nav import REPORT_KEY, scaled_holdings
from stakebook.models.fund_nav import FUND_KEY
from stakebook.models.valuations import (
    HOLDING_KEY,
    LOWEST_INDEX_POLICY,
    VALUATION_KEY,
    select_valuations_by_policy,
)
from stakebook.operators.joins import (
    lookup_join,
    lookup_join_by_date,
    repartition_by_keys,
)
from stakebook.reports.master_data import standardize_geography
from stakebook.session import run_concurrently
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.storage.files import materialize
from stakebook.storage.tables import COMPRESSION


def company_nav_mastered(
    selected_valuations: DataFrame,
    fund_nav: DataFrame,
    orphans: DataFrame,
    identity_groups: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Compute scaled NAV per fund, company identity group and date.

    `selected_valuations` is the uncorrected output of `select_valuations_by_policy`. A fund name is corrected if
    `orphans` has exactly one candidate for it, and its valuations are then deduplicated together with those that
    already had the correct name. A report is flagged `recovered` if it exists only because of a corrected name.
    """
    unique_matches = orphans.filter(F.col("candidate_count") == 1).select(
        "fund_name", "suggested_name"
    )
    corrected = lookup_join(
        selected_valuations, unique_matches, FUND_KEY, "left"
    ).withColumn("fund_name", F.coalesce("suggested_name", "fund_name"))
    by_valuation_key = repartition_by_keys(corrected, HOLDING_KEY).groupBy(
        *VALUATION_KEY
    )
    valuations = by_valuation_key.agg(
        F.max("winner")["valuation_amount"].alias("valuation_amount")
    )

    scaled = scaled_holdings(valuations, fund_nav)
    output_key = ["fund_name", "group_id", "nav_date"]
    group_geography = geography.selectExpr("entity_id AS group_id", "country", "region")
    members = lookup_join(
        identity_groups.select("company_id", "group_id"),
        group_geography,
        ["group_id"],
        "left",
    )
    enriched = lookup_join(scaled, members, ["company_id"], "left")
    grouped = repartition_by_keys(enriched, ["fund_name", "group_id"]).groupBy(
        *output_key, "country", "region"
    )
    merged = grouped.agg(
        F.count("*").alias("id_count"),
        F.sum("company_nav").cast(TOTAL_TYPE).alias("company_nav"),
    )
    original_reports = selected_valuations.selectExpr(
        "fund_name", "valuation_date AS nav_date", "true AS delivered"
    ).distinct()
    flagged = lookup_join_by_date(merged, original_reports, REPORT_KEY, "left")
    return flagged.selectExpr(
        *output_key,
        "country",
        "region",
        "id_count",
        "company_nav",
        "delivered IS NULL AS recovered"
    )


def run_company_nav_mastered(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report scaled company NAV with corrected fund names, deduplicated companies and standardised countries."""
    book = Book.open(spark, data_dir, settings)
    events, funds = book.company_events, book.funds
    selected_valuations, orphans, identity_groups = run_concurrently(
        spark,
        lambda: materialize(
            select_valuations_by_policy(events, winner=LOWEST_INDEX_POLICY), COMPRESSION
        ),
        lambda: materialize(match_orphan_funds(events, funds)),
        lambda: build_company_identity_groups(events),
    )
    geography = standardize_geography(
        {"company": book.companies}, book.source("country_spellings")
    )
    return company_nav_mastered(
        selected_valuations, book.fund_nav, orphans, identity_groups, geography
    )

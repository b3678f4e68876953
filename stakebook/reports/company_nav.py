"""Company NAV reports that supplement the fact tables: alternative policies, other dates and cent-exact allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.dates import MONTHS_PER_MONTH
from stakebook.functions.money import TOTAL_TYPE, share
from stakebook.models.book import Book
from stakebook.models.company_nav import (
    REPORT_KEY,
    is_current_company,
    join_effective_ownership,
)
from stakebook.models.fund_nav import FUND_KEY
from stakebook.models.ownership import capped_ownership, owned_amount
from stakebook.models.valuations import (
    HIGHEST_AMOUNT_POLICY,
    HOLDING_KEY,
    LOWEST_INDEX_POLICY,
    select_valuations_by_policy,
)
from stakebook.operators.allocation import apply_largest_remainder_rounding
from stakebook.operators.joins import salted_join
from stakebook.operators.ranking import add_global_row_number
from stakebook.operators.timelines import asof_join
from stakebook.reports.fund_nav import nav_at_period_ends
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.storage.targets import GOLD
from stakebook.storage.warehouse import Warehouse


def company_valuations_highest(events: DataFrame) -> DataFrame:
    """Return company valuations under the highest-amount policy, with the lowest-index amount for comparison."""
    highest_amount = F.col("highest.valuation_amount")
    amount_by_index = F.col("lowest_index.valuation_amount")
    return select_valuations_by_policy(
        events, highest=HIGHEST_AMOUNT_POLICY, lowest_index=LOWEST_INDEX_POLICY
    ).select(
        *HOLDING_KEY,
        "highest.company_name",
        "valuation_date",
        highest_amount,
        amount_by_index.alias("amount_by_index"),
        (~highest_amount.eqNullSafe(amount_by_index)).alias("policy_differs"),
    )


def company_nav_asof(
    valuations: DataFrame,
    ownership_periods: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one company NAV row per valuation, using the ownership share effective on the valuation date."""
    nav_valuations = valuations.withColumnRenamed("valuation_date", "nav_date")
    return join_effective_ownership(nav_valuations, ownership_periods, settings).select(
        *HOLDING_KEY,
        "company_name",
        "nav_date",
        F.least("nav_date", "last_day").alias("asof_date"),
        capped_ownership().alias("ownership_pct"),
        "valuation_amount",
        owned_amount(F.col("valuation_amount")).alias("company_nav"),
        is_current_company(),
    )


def company_nav_to_the_cent(scaled_holdings: DataFrame) -> DataFrame:
    """Round scaled company NAV by the largest remainder method so that each report sums exactly to the fund NAV."""
    holdings = scaled_holdings.select(
        *HOLDING_KEY,
        "nav_date",
        "valuation_amount",
        "fund_nav",
        "total_weight",
        F.col("scale_to_fund").alias("scale"),
    )
    rounded = apply_largest_remainder_rounding(
        holdings,
        REPORT_KEY,
        "valuation_amount",
        "fund_nav",
        [F.asc_nulls_last("company_id")],
    )
    company_nav = F.col("allocated").alias("company_nav")
    return rounded.select(
        *HOLDING_KEY, "nav_date", "valuation_amount", company_nav, "got_extra_cent"
    )


def company_nav_month_end(
    valuations: DataFrame, days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each month-end fund NAV across the companies in the latest report as of that date, regardless of age."""
    report_key = ["fund_name", "report_date"]
    report_lines = valuations.withColumnRenamed("valuation_date", "report_date").drop(
        "company_name"
    )
    report_totals = report_lines.groupBy(*report_key).agg(
        F.sum("valuation_amount").alias("report_total"), F.count("*").alias("lines")
    )
    fund_navs = nav_at_period_ends(days, MONTHS_PER_MONTH, settings).select(
        "fund_name", "nav_date", "nav"
    )
    month_ends = asof_join(
        fund_navs, report_totals, FUND_KEY, "nav_date", "report_date"
    )
    expected_row_counts = month_ends.groupBy(*report_key).agg(
        F.sum("lines").alias("output_rows")
    )
    company_nav = share(F.col("valuation_amount"), F.col("nav"), F.col("report_total"))
    return salted_join(
        report_lines,
        month_ends.filter(F.col("report_date").isNotNull()),
        report_key,
        expected_row_counts,
    ).select(
        *HOLDING_KEY,
        "nav_date",
        "report_date",
        "valuation_amount",
        company_nav.alias("company_nav"),
    )


def method_gap(
    scaled_holdings: DataFrame,
    ownership_periods: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each report's residual NAV under the ownership method and the largest company gap to scaled NAV."""
    with_ownership = join_effective_ownership(
        scaled_holdings, ownership_periods, settings, "left"
    )
    owned_nav = F.col("owned_nav")
    by_report = with_ownership.withColumn(
        "owned_nav", owned_amount(F.col("valuation_amount"))
    ).groupBy(*REPORT_KEY)
    return by_report.agg(
        F.count("*").alias("company_count"),
        F.max("fund_nav").alias("fund_nav"),
        F.sum("company_nav").cast(TOTAL_TYPE).alias("scaled_nav"),
        F.sum(owned_nav).cast(TOTAL_TYPE).alias("owned_nav"),
        (F.max("fund_nav") - F.sum(owned_nav)).alias("residual"),
        F.max(F.abs(F.col("company_nav") - owned_nav))
        .cast(TOTAL_TYPE)
        .alias("largest_company_gap"),
    )


def company_nav_statement(scaled_holdings: DataFrame) -> DataFrame:
    """Return scaled company NAVs with line numbers assigned in fund, company name and date order."""
    sort_columns = ["fund_name", "company_name", "nav_date", "company_id"]
    lines = scaled_holdings.select(*sort_columns, "valuation_amount", "company_nav")
    numbered = add_global_row_number(
        lines, [F.asc_nulls_last(column) for column in sort_columns], "line_number"
    )
    return numbered.select("line_number", *lines.columns)


def run_company_valuations_highest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the highest-amount policy would change a company valuation."""
    return company_valuations_highest(Book.open(spark, data_dir).company_events)


def run_company_nav_asof(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute one company NAV per valuation, using the ownership share effective on its date."""
    book = Book.open(spark, data_dir, settings)
    return company_nav_asof(book.valuations, book.ownership_periods, settings)


def run_company_nav_to_the_cent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate fund NAV across companies so that the allocations reconcile to the cent."""
    return company_nav_to_the_cent(Book.open(spark, data_dir, settings).scaled_holdings)


def run_company_nav_month_end(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate fund NAV across companies at every month end."""
    book = Book.open(spark, data_dir)
    return company_nav_month_end(book.valuations, book.fund_days, settings)


def run_method_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare company NAV under the ownership and scaling methods for each fund and date."""
    book = Book.open(spark, data_dir, settings)
    return method_gap(book.scaled_holdings, book.ownership_periods, settings)


def run_company_nav_statement(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the scaled company NAVs as a single statement and return it sorted by line number."""
    statement = company_nav_statement(
        Book.open(spark, data_dir, settings).scaled_holdings
    )
    published = (warehouse or Warehouse.sandbox(spark)).publish_table(
        GOLD, "company_nav_statement", statement
    )
    return published.orderBy("line_number")

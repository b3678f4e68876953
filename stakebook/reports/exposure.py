"""Look-through exposure by geography, sector and company, and portfolio overlap between funds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.dates import (
    MONTHS_PER_QUARTER,
    period_end,
    period_number,
    quarter_end,
)
from stakebook.functions.money import TOTAL_TYPE, ratio
from stakebook.models.book import Book
from stakebook.models.company_nav import REPORT_KEY, filter_allocated_holdings
from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.valuations import (
    HOLDING_KEY,
    RESIDUAL_COMPANY_ID,
    filter_valid_holdings,
)
from stakebook.operators.joins import lookup_join
from stakebook.operators.pairs import generate_within_group_pairs
from stakebook.operators.ranking import top_n_per_group, rank_descending
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.sources.tables import CLASSIFICATION_COLUMNS
from stakebook.storage.files import materialize

# Grouping columns for each rollup level of the exposure report.
ROLLUP_LEVELS = {
    "total": (),
    "region": ("region",),
    "country": ("region", "country"),
    "sector": ("sector",),
}

_QUARTERS_PER_ROW = 64


def exposure_rollup(scaled_holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate quarter-end exposure at all `ROLLUP_LEVELS`, with fund and company counts and share of the total."""
    group_keys = ["nav_date", "level", "region", "country", "sector"]
    holdings = filter_allocated_holdings(
        scaled_holdings, F.col("nav_date") == quarter_end("nav_date")
    )
    holdings = lookup_join(
        holdings,
        companies.select("company_id", *CLASSIFICATION_COLUMNS),
        ["company_id"],
        "left",
    )

    # Each company has one classification, so company metrics are additive. Funds span classifications,
    # so they are deduplicated and counted per rollup group.
    base_totals = holdings.groupBy("nav_date", *CLASSIFICATION_COLUMNS).agg(
        F.sum("company_nav").alias("exposure"),
        F.count_distinct(F.struct("company_id")).alias("company_count"),
    )
    distinct_funds = _distinct_by_quarter(
        holdings.select("nav_date", _explode_rollup_levels(), "fund_name")
    )
    exploded_totals = base_totals.select(
        "nav_date", _explode_rollup_levels(), "exposure", "company_count"
    )
    grouped = exploded_totals.unionByName(
        distinct_funds, allowMissingColumns=True
    ).groupBy(*group_keys)
    report = grouped.agg(
        F.sum("exposure").cast(TOTAL_TYPE).alias("exposure"),
        F.count("fund_name").alias("fund_count"),
        F.sum("company_count").alias("company_count"),
    )
    total_exposure = F.max(F.when(F.col("level") == "total", F.col("exposure"))).over(
        Window.partitionBy("nav_date")
    )
    return report.withColumn("share", ratio(F.col("exposure"), total_exposure))


def company_exposure(scaled_holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Sum the exposure to each company across funds and rank the companies within each NAV date."""
    holdings = filter_allocated_holdings(
        scaled_holdings, F.col("company_id").isNotNull()
    )
    exposures = holdings.groupBy("company_id", "nav_date").agg(
        F.count("*").alias("fund_count"),
        F.sum("company_nav").cast(TOTAL_TYPE).alias("exposure"),
        F.min(F.struct(-F.col("company_nav"), "fund_name"))["fund_name"].alias(
            "largest_fund"
        ),
    )
    ranked = rank_descending(
        exposures, ["nav_date"], "exposure", "company_id", "exposure_rank"
    )
    return ranked.join(
        companies.select("company_id", "company_name"), "company_id"
    ).select(
        "company_id",
        "company_name",
        "nav_date",
        "fund_count",
        "exposure",
        "largest_fund",
        "exposure_rank",
    )


def top_holdings(scaled_holdings: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` largest holdings in each report, with their weights in the fund's NAV."""
    sort_order = [F.desc("company_nav"), F.asc("company_id")]
    holdings = filter_allocated_holdings(
        scaled_holdings, F.col("company_id") != RESIDUAL_COMPANY_ID
    )
    running_window = (
        Window.partitionBy(*REPORT_KEY)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return top_n_per_group(
        holdings, REPORT_KEY, sort_order, count, "holding_rank"
    ).select(
        *REPORT_KEY,
        "holding_rank",
        "company_id",
        "company_name",
        "company_nav",
        ratio(F.col("company_nav"), F.col("fund_nav")).alias("weight"),
        ratio(F.sum("company_nav").over(running_window), F.col("fund_nav")).alias(
            "cumulative_weight"
        ),
    )


def fund_overlap(valuations: DataFrame) -> DataFrame:
    """Return pairs of funds that have held companies in common, with the Jaccard similarity of their portfolios."""
    holdings = materialize(
        filter_valid_holdings(valuations).select(*HOLDING_KEY).distinct()
    )
    company_counts = holdings.groupBy("fund_name").count()
    fund_pairs = generate_within_group_pairs(holdings, "company_id", "fund_name")
    overlaps = (
        fund_pairs.groupBy("left_member", "right_member")
        .count()
        .toDF("fund_a", "fund_b", "shared_companies")
    )
    for side in "ab":
        overlaps = lookup_join(
            overlaps,
            company_counts.toDF(f"fund_{side}", f"companies_{side}"),
            [f"fund_{side}"],
        )
    union_size = F.col("companies_a") + F.col("companies_b") - F.col("shared_companies")
    return overlaps.withColumn("overlap", F.col("shared_companies") / union_size)


def fund_concentration(valuations: DataFrame) -> DataFrame:
    """Compute concentration metrics from the positive company valuations in each report.

    `effective_companies` is the inverse Herfindahl index: the number of equally weighted holdings that would
    give the same concentration.
    """
    amount = F.col("valuation_amount")
    holdings = filter_valid_holdings(valuations).filter(
        F.col("valuation_date").isNotNull() & (amount > 0)
    )
    return holdings.groupBy("fund_name", "valuation_date").agg(
        F.count("*").alias("company_count"),
        F.sum(amount).cast(TOTAL_TYPE).alias("total_valuation"),
        ratio(F.max(amount), F.sum(amount)).alias("largest_weight"),
        (F.pow(F.sum(amount), 2) / F.sum(F.pow(amount, 2))).alias(
            "effective_companies"
        ),
    )


def holding_lifecycles(
    valuations: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each holding's first, last and peak valuation as of the run date, and whether it is still reported.

    Any dated row establishes that a holding or report exists, including rows with a null amount and the residual row.
    """
    valuation_date = F.col("valuation_date")
    amount = F.col("valuation_amount")
    date_if_valued = F.when(amount.isNotNull(), valuation_date)
    by_holding = (
        filter_named_funds(valuations)
        .filter(valuation_date <= settings.run_date)
        .groupBy(*HOLDING_KEY)
    )
    holdings = materialize(
        by_holding.agg(
            F.min(date_if_valued).alias("first_valued"),
            F.max(date_if_valued).alias("last_valued"),
            F.count(amount).alias("valuation_count"),
            F.min_by(amount, date_if_valued).alias("first_amount"),
            F.max_by(amount, date_if_valued).alias("last_amount"),
            F.max(amount).alias("peak_amount"),
            F.max(valuation_date).alias("last_reported"),
        )
    )
    last_reports = holdings.groupBy(*FUND_KEY).agg(
        F.max("last_reported").alias("last_report")
    )
    still_held = F.col("last_reported") == F.col("last_report")
    return (
        lookup_join(filter_valid_holdings(holdings), last_reports, FUND_KEY)
        .withColumn("still_held", still_held)
        .drop("last_report")
    )


def _distinct_by_quarter(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, packing quarters into bitmasks to reduce shuffle size. `nav_date` must be a quarter end."""
    key_columns = rows.drop("nav_date").columns
    quarter = period_number("nav_date", MONTHS_PER_QUARTER)
    bit_position = F.pmod(quarter, F.lit(_QUARTERS_PER_ROW)).cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    ).alias("bits")
    packed = rows.groupBy(
        *key_columns, (quarter - bit_position).alias("first_quarter")
    ).agg(bitmask)
    exploded = packed.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_QUARTERS_PER_ROW - 1)))
    )
    nav_date = period_end(
        F.col("first_quarter") + F.col("place"), MONTHS_PER_QUARTER
    ).alias("nav_date")
    return exploded.filter(F.bit_get("bits", "place") == 1).select(
        nav_date, *key_columns
    )


def _explode_rollup_levels() -> Column:
    """Return a generator column that emits one row per rollup level, with unused classification columns set to null."""

    def build_level_struct(level: str, group_keys: tuple[str, ...]) -> Column:
        attributes = (
            F.when(F.lit(name in group_keys), F.col(name)).alias(name)
            for name in CLASSIFICATION_COLUMNS
        )
        return F.struct(F.lit(level).alias("level"), *attributes)

    return F.inline(
        F.array(
            *(
                build_level_struct(level, group_keys)
                for level, group_keys in ROLLUP_LEVELS.items()
            )
        )
    )


def run_exposure_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report quarter-end exposure by region, country and sector, with subtotals."""
    book = Book.open(spark, data_dir, settings)
    return exposure_rollup(book.scaled_holdings, book.companies)


def run_company_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate and rank the exposure to each company."""
    book = Book.open(spark, data_dir, settings)
    return company_exposure(book.scaled_holdings, book.companies)


def run_top_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each fund's five largest holdings on every NAV date."""
    return top_holdings(Book.open(spark, data_dir, settings).scaled_holdings)


def run_fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fund's portfolio concentration on each report date."""
    return fund_concentration(Book.open(spark, data_dir).valuations)


def run_holding_lifecycles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each holding from its first valuation to its exit or the run date."""
    return holding_lifecycles(Book.open(spark, data_dir).valuations, settings)


def run_fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the funds whose portfolios overlap."""
    return fund_overlap(Book.open(spark, data_dir).valuations)

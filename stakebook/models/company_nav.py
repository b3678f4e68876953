"""Gold: the investor's NAV in each company, computed by two methods.

The ownership method multiplies a holding's valuation by the investor's share of the fund. The scaling method
allocates the fund's NAV across its companies pro rata by valuation, so that they sum to the fund NAV.

The dimensions are built from the same events and keyed by a hash of the natural key. The facts therefore
compute their surrogate keys directly, and no dimension is joined or broadcast.

If the valuations have a `SALT_BUCKET` column, so do the owned and scaled facts. A holding's rows share one bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.keys import date_key, coalesce_unknown_key, surrogate_key
from stakebook.functions.money import share
from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.ownership import capped_ownership, owned_amount
from stakebook.models.valuations import HOLDING_KEY
from stakebook.operators.allocation import allocate_pro_rata
from stakebook.operators.joins import (
    SALT_BUCKET,
    join_periods,
    salted_join,
    get_salt_bucket_columns,
)
from stakebook.operators.timelines import is_latest
from stakebook.settings import DEFAULT_SETTINGS, Settings
from stakebook.storage.files import materialize
from stakebook.storage.tables import COPIES_COLUMN

# A report is the set of a fund's valuations for one day.
REPORT_KEY = ["fund_name", "nav_date"]

_NATURAL_KEYS = ["fund_name", "company_id", "company_name", "nav_date"]


def scaled_holdings(
    valuations: DataFrame, fund_nav: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the valuations dated on a NAV change point of their fund, each with its pro rata share of that NAV.

    Adds `fund_nav`, the report's `total_weight`, `scale_to_fund`, `company_nav` and any `extra_columns`.
    """
    holdings = _scale_to_fund_nav(
        _rename_to_nav_date(valuations), _select_nav_points(fund_nav)
    ).select("*", *extra_columns)
    return holdings if SALT_BUCKET in valuations.columns else holdings.drop(SALT_BUCKET)


def filter_allocated_holdings(holdings: DataFrame, condition: Column) -> DataFrame:
    """Filter `scaled_holdings` output to the rows that have a non-null `company_nav` and meet `condition`.

    Both checks form one predicate to prevent pushdown below the allocation. If pushed down, the filter would make
    the valuations differ from those behind the totals, and Spark would parse the extract twice instead of reusing it.
    """
    return holdings.filter(F.when(condition, F.col("company_nav")).isNotNull())


def join_effective_ownership(
    rows: DataFrame,
    periods: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the single ownership period of its fund that is effective on its `nav_date`."""
    # The period effective on the calendar's last day also applies to all later dates.
    as_of_date = F.when(
        F.col("nav_date") > settings.calendar_end, settings.calendar_end
    ).otherwise(F.col("nav_date"))
    return join_periods(
        rows, periods, FUND_KEY, as_of_date, "first_day", "in_force_through", how
    )


def is_current_company(*partition_columns: str) -> Column:
    """Flag rows on their holding's latest `nav_date`. Pass any existing `partition_columns` that co-locate each holding."""
    return is_latest([*partition_columns, *HOLDING_KEY], "nav_date").alias(
        "is_current_company"
    )


def fact_company_nav_owned(
    valuations: DataFrame,
    periods: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute company NAV by ownership, repeating each valuation for every ownership day of its fund up to its date.

    Days in the same ownership period produce identical rows, so each is computed once and exploded after the last
    shuffle. The join is salted by each fund's valuation count; `sized_by` can supply the staged company events,
    which are cheaper to count. For one row per valuation, use `reports.company_nav.company_nav_asof`.
    """
    copies = F.explode(F.array_repeat(F.lit(True), F.col(COPIES_COLUMN)))
    return (
        nav_owned_with_counts(valuations, periods, settings, sized_by)
        .withColumn("_copy", copies)
        .drop(COPIES_COLUMN, "_copy")
    )


def nav_owned_with_counts(
    valuations: DataFrame,
    periods: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return `fact_company_nav_owned` with each ownership period's identical rows collapsed and counted in `COPIES_COLUMN`."""
    by_fund = (valuations if sized_by is None else sized_by).groupBy(
        F.upper("fund_name").alias("fund_name")
    )
    ownership_days = periods.groupBy(*FUND_KEY).agg(
        (F.datediff(F.max("last_day"), F.min("first_day")) + 1).alias("days")
    )
    size_estimates = (
        by_fund.count()
        .join(ownership_days, FUND_KEY)
        .withColumn("output_rows", F.col("count") * F.col("days"))
    )

    period_started = F.col("first_day") <= F.col("nav_date")
    rows = salted_join(
        _rename_to_nav_date(valuations),
        periods,
        FUND_KEY,
        size_estimates,
        period_started,
        together=HOLDING_KEY,
    ).select(
        *_NATURAL_KEYS,
        capped_ownership().alias("ownership_pct"),
        "valuation_amount",
        owned_amount(F.col("valuation_amount")).alias("company_nav"),
        is_current_company(SALT_BUCKET),
        (F.datediff(F.least("last_day", "nav_date"), "first_day") + 1).alias(
            COPIES_COLUMN
        ),
        *get_salt_bucket_columns(valuations),
    )
    return with_dimension_keys(rows, settings)


def fact_company_nav_scaled(
    valuations: DataFrame, fund_nav: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute company NAV by scaling, for days that have both a company report and a fund NAV change point."""
    rows = scaled_holdings(valuations, fund_nav, is_current_company(SALT_BUCKET))
    value_columns = [
        "scale_to_fund",
        "valuation_amount",
        "company_nav",
        "is_current_company",
    ]
    return with_dimension_keys(
        rows.select(*_NATURAL_KEYS, *value_columns, *get_salt_bucket_columns(rows)),
        settings,
    )


def fact_company_nav_compared(
    valuations: DataFrame,
    periods: DataFrame,
    fund_nav: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute company NAV by both methods side by side, for days covered by the daily ownership series.

    This fact is for diagnosing data quality issues: ownership is not capped, and keys with no dimension member stay null.
    """
    holdings = _rename_to_nav_date(valuations)
    if SALT_BUCKET in holdings.columns:
        holdings = _filter_to_ownership_range(holdings, periods)
    # A report is entirely inside or outside a period, so only the few that match are materialized and aggregated.
    covered = join_periods(
        holdings, periods, FUND_KEY, F.col("nav_date"), "first_day", "last_day"
    )
    rows = _scale_to_fund_nav(
        materialize(covered), _select_nav_points(fund_nav), keep_unmatched=True
    ).select(
        *_NATURAL_KEYS,
        "ownership_pct",
        "valuation_amount",
        share(F.col("valuation_amount"), F.col("committed"), F.col("fund_size")).alias(
            "company_nav_m1"
        ),
        "scale_to_fund",
        F.col("company_nav").alias("company_nav_m2"),
        is_current_company(SALT_BUCKET),
    )
    return with_dimension_keys(rows, settings, unknown_member=False)


def _rename_to_nav_date(valuations: DataFrame) -> DataFrame:
    return valuations.withColumnRenamed("valuation_date", "nav_date")


def _filter_to_ownership_range(holdings: DataFrame, periods: DataFrame) -> DataFrame:
    """Keep rows from their fund's first ownership day through its last. The rest are dropped without being shuffled."""
    ownership_ranges = periods.groupBy(*FUND_KEY).agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")
    )
    size_estimates = holdings.groupBy(*FUND_KEY).agg(F.count("*").alias("output_rows"))
    in_range = F.col("nav_date").between(F.col("first_day"), F.col("last_day"))
    return salted_join(
        holdings,
        ownership_ranges,
        FUND_KEY,
        size_estimates,
        in_range,
        together=HOLDING_KEY,
    ).drop(SALT_BUCKET, "first_day", "last_day")


def _select_nav_points(fund_nav: DataFrame) -> DataFrame:
    return filter_named_funds(fund_nav).select(
        *REPORT_KEY, F.col("nav").alias("fund_nav")
    )


def _scale_to_fund_nav(
    holdings: DataFrame, nav_points: DataFrame, keep_unmatched: bool = False
) -> DataFrame:
    allocations = allocate_pro_rata(
        holdings,
        nav_points,
        REPORT_KEY,
        "valuation_amount",
        "fund_nav",
        keep_unmatched,
        HOLDING_KEY,
    )
    return allocations.withColumnsRenamed(
        {"scale": "scale_to_fund", "allocated": "company_nav"}
    )


def with_dimension_keys(
    rows: DataFrame, settings: Settings, unknown_member: bool = True
) -> DataFrame:
    """Prepend the three dimension keys. They are wide, so add them after the last shuffle."""
    keys = {
        "fund_key": surrogate_key("fund_name"),
        "company_key": surrogate_key("company_id"),
        "nav_date_key": date_key("nav_date", settings),
    }
    return rows.select(
        *(
            (coalesce_unknown_key(key) if unknown_member else key).alias(name)
            for name, key in keys.items()
        ),
        "*",
    )

"""Anomaly scoring that flags company valuations for review.

Each valuation's log return is compared with four baselines: its sector in that quarter, the holding's other returns,
the other funds that hold the company, and its own fund's return. Each yields a standardized deviation, estimated
from inlier returns only and excluding the return being scored. The score is their geometric mean, so a return
consistent with one baseline ranks far below one that deviates from all of them.

A holding with a single valuation has no return, so its size is compared with its sector and the other holders instead.
"""

from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.dates import MONTHS_PER_QUARTER, period_number
from stakebook.functions.statistics import deterministic_sum
from stakebook.models.book import Book
from stakebook.models.valuations import HOLDING_KEY, RESIDUAL_COMPANY_ID, VALUATION_KEY
from stakebook.operators.joins import (
    lookup_join,
    lookup_join_by_date,
    repartition_by_keys,
)
from stakebook.operators.timelines import timeline_window, full_timeline_window
from stakebook.reports.performance import fund_period_returns
from stakebook.storage.files import materialize
from stakebook.storage.tables import COMPRESSION

# Absolute log returns above this are treated as jumps and excluded from the baseline statistics.
JUMP_THRESHOLD = 0.5
# Prior standard deviations for a sector's log returns and for the differences between holders of a company.
PRIOR_SPREAD, PRIOR_DISAGREEMENT = 0.1, 0.03
# Prior standard deviation of log holding size, which varies far more than returns do.
PRIOR_SIZE_STDDEV = 1.0
# Weight of each prior, in pseudo-observations.
PRIOR_WEIGHT = 3
ANOMALY_SCORE_THRESHOLD = 4.0

BASELINES = ("sector", "history", "other_holders", "fund")

_DAYS_PER_QUARTER = 91.3
_MOVE_KEY = ["company_id", "valuation_date", "compared_date"]


def valuation_anomaly_scores(
    valuations: DataFrame, companies: DataFrame, period_returns: DataFrame
) -> DataFrame:
    """Return each valuation with its log return (`move`), its deviation from each of `BASELINES`, and `anomaly_score`.

    Every valuation is retained. Incomplete valuations and residual lines get a reason in `unscored_because`.
    """
    null_checks = (
        F.when(F.col(column).isNull(), f"no_{column}")
        for column in [*VALUATION_KEY, "valuation_amount"]
    )
    reason = F.coalesce(
        *null_checks,
        F.when(F.col("company_id") == RESIDUAL_COMPANY_ID, "residual_line"),
    ).alias("unscored_because")
    validated = materialize(
        valuations.select(*VALUATION_KEY, "valuation_amount", reason), COMPRESSION
    )
    returns = materialize(
        _compute_log_returns(
            validated.filter("unscored_because IS NULL").drop("unscored_because")
        ),
        COMPRESSION,
    )
    sectors = materialize(companies.select("company_id", "sector"))

    result_dfs = [
        _compute_return_deviations(
            returns.filter("move IS NOT NULL"), sectors, period_returns
        ),
        _compute_size_deviations(returns, sectors),
        validated.filter("unscored_because IS NOT NULL"),
    ]
    return _scored(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)
    )


def _compute_return_deviations(
    returns: DataFrame, companies: DataFrame, period_returns: DataFrame
) -> DataFrame:
    log_return = F.col("move")
    date_cols = ("valuation_date", "compared_date")
    period_key = ["fund_name", "start_date", "end_date"]
    fund_return = _scale_to_quarter(
        F.log1p("period_return"), "end_date", "start_date"
    ).alias("fund_move")
    df = returns.withColumns(
        {"start_date": F.least(*date_cols), "end_date": F.greatest(*date_cols)}
    )
    df = lookup_join_by_date(
        df, period_returns.select(*period_key, fund_return), period_key, "left"
    )
    company_stats, sector_stats = _compute_baseline_stats(returns, companies)
    # Join the small sector statistics table after the shuffle that partitions by holding.
    df = repartition_by_keys(
        lookup_join_by_date(df, company_stats, _MOVE_KEY), HOLDING_KEY
    )
    df = lookup_join(
        df.withColumn("quarter", _valuation_quarter()),
        sector_stats,
        ["sector", "quarter"],
    )

    excess = log_return - F.col("sector_mean")
    sector_stddev = F.col("sector_spread")
    is_inlier = F.when(F.abs(log_return) <= JUMP_THRESHOLD, 1).otherwise(0)
    other_holders_mean = F.try_divide(
        F.col("sum") - is_inlier * log_return, F.col("count") - is_inlier
    )

    def leave_one_out_sum(value: Column) -> Column:
        return (
            F.sum(is_inlier * value).over(
                full_timeline_window(HOLDING_KEY, "valuation_date")
            )
            - is_inlier * value
        )

    smoothed_count = leave_one_out_sum(F.lit(1)) + PRIOR_WEIGHT
    holding_stddev = F.sqrt(
        (
            leave_one_out_sum(excess * excess)
            + PRIOR_WEIGHT * sector_stddev * sector_stddev
        )
        / smoothed_count
    )
    return df.select(
        *VALUATION_KEY,
        "valuation_amount",
        "compared_date",
        log_return,
        (excess / sector_stddev).alias("sector_deviation"),
        ((excess - leave_one_out_sum(excess) / smoothed_count) / holding_stddev).alias(
            "history_deviation"
        ),
        ((log_return - other_holders_mean) / F.col("disagreement")).alias(
            "other_holders_deviation"
        ),
        ((log_return - F.col("fund_move")) / sector_stddev).alias("fund_deviation"),
    )


def _compute_size_deviations(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """For valuations with no return, compute size deviations from sector and company peers in the same quarter."""
    log_amount = F.col("level")
    sizes = repartition_by_keys(returns, ["company_id"]).join(
        companies, "company_id", "left"
    )
    sizes = sizes.withColumns(
        {"quarter": _valuation_quarter(), "level": _signed_log_amount()}
    )
    singletons = sizes.filter("move IS NULL")
    company_peers = sizes.join(
        singletons.select("company_id").distinct(), "company_id", "semi"
    )
    for baseline, group_col, peers in (
        ("sector", "sector", sizes),
        ("other_holders", "company_id", company_peers),
    ):
        peer_key = [group_col, "quarter"]
        stats = peers.groupBy(*peer_key).agg(
            F.count("*").alias("count"),
            deterministic_sum(log_amount).alias("sum"),
            deterministic_sum(log_amount * log_amount).alias("squares"),
        )
        peer_count = F.col("count") - 1
        peer_sum = F.col("sum") - log_amount
        mean = F.try_divide(peer_sum, peer_count)
        stddev = _smoothed_stddev(
            F.col("squares") - log_amount * log_amount - peer_sum * mean,
            peer_count,
            PRIOR_SIZE_STDDEV,
        )
        singletons = lookup_join(singletons, stats, peer_key).withColumn(
            f"{baseline}_deviation", (log_amount - mean) / stddev
        )
        singletons = singletons.drop("count", "sum", "squares")
    return singletons.drop("sector", "quarter", "level")


def _valuation_quarter() -> Column:
    return period_number("valuation_date", MONTHS_PER_QUARTER)


def _signed_log_amount() -> Column:
    return F.signum("valuation_amount") * F.log1p(F.abs("valuation_amount"))


def _scale_to_quarter(change: Column, end: str, start: str) -> Column:
    """Scale a change between two dates to one quarter forward in time, assuming a random walk."""
    quarters = F.datediff(end, start) / _DAYS_PER_QUARTER
    return change * F.signum(quarters) / F.sqrt(F.greatest(F.abs(quarters), F.lit(1.0)))


def _compute_log_returns(valuations: DataFrame) -> DataFrame:
    """Compute each valuation's log return against the previous valuation, or the next one if there is no previous.

    An incorrect amount would also cause a jump for its neighbor. If the second-nearest valuation shows no jump,
    it is used as the reference instead, so only the incorrect amount is flagged.
    """
    window = timeline_window(HOLDING_KEY, "valuation_date")
    log_amount = _signed_log_amount()
    point = F.struct(F.col("valuation_date").alias("date"), log_amount.alias("level"))
    neighbors = F.array_compact(
        F.array(*(F.lag(point, offset).over(window) for offset in (1, 2, -1, -2)))
    )
    nearest = F.get("neighbours", 0)
    fallback = F.get("neighbours", 1)
    use_fallback = (F.abs(log_amount - nearest["level"]) > JUMP_THRESHOLD) & (
        F.abs(log_amount - fallback["level"]) <= JUMP_THRESHOLD
    )
    return (
        valuations.withColumn("neighbours", neighbors)
        .withColumn("base", F.when(use_fallback, fallback).otherwise(nearest))
        .withColumn("compared_date", F.col("base.date"))
        .withColumn(
            "move",
            _scale_to_quarter(
                log_amount - F.col("base.level"), "valuation_date", "compared_date"
            ),
        )
        .drop("neighbours", "base")
    )


def _compute_baseline_stats(
    returns: DataFrame, companies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the `count` and `sum` of inlier returns per company and date pair, and statistics per sector and quarter."""
    inlier_return = F.when(F.abs("move") <= JUMP_THRESHOLD, F.col("move"))
    company_stats = (
        repartition_by_keys(returns, ["company_id"])
        .groupBy(*_MOVE_KEY)
        .agg(
            F.count(inlier_return).alias("count"),
            F.coalesce(deterministic_sum(inlier_return), F.lit(0.0)).alias("sum"),
            F.coalesce(
                deterministic_sum(inlier_return * inlier_return), F.lit(0.0)
            ).alias("squares"),
        )
    )
    company_stats = company_stats.join(
        companies.select("company_id", "sector"), "company_id", "left"
    )

    count = F.sum("count")
    sum_returns = deterministic_sum(F.col("sum"), 6)
    sum_squares = deterministic_sum(F.col("squares"), 6)
    mean = sum_returns / F.greatest(count, F.lit(1))
    within_sum_squares = F.col("squares") - F.col("sum") * F.col("sum") / F.greatest(
        "count", F.lit(1)
    )
    degrees_of_freedom = F.sum(F.greatest(F.col("count") - 1, F.lit(0)))
    sector_stats = company_stats.groupBy(
        "sector", _valuation_quarter().alias("quarter")
    ).agg(
        mean.alias("sector_mean"),
        _smoothed_stddev(sum_squares - sum_returns * mean, count, PRIOR_SPREAD).alias(
            "sector_spread"
        ),
        _smoothed_stddev(
            2 * deterministic_sum(within_sum_squares, 6),
            degrees_of_freedom,
            PRIOR_DISAGREEMENT,
        ).alias("disagreement"),
    )
    return company_stats, materialize(sector_stats)


def _smoothed_stddev(
    squared_deviations: Column, num_observations: Column, prior_stddev: float
) -> Column:
    pooled_sum_squares = (
        F.greatest(squared_deviations, F.lit(0.0)) + PRIOR_WEIGHT * prior_stddev**2
    )
    return F.sqrt(pooled_sum_squares / (num_observations + PRIOR_WEIGHT))


def _scored(deviations: DataFrame) -> DataFrame:
    abs_deviations = {
        baseline: F.abs(f"{baseline}_deviation") for baseline in BASELINES
    }
    baseline_count = reduce(
        add, (value.isNotNull().cast("int") for value in abs_deviations.values())
    )
    log_sum = reduce(
        add,
        (F.coalesce(F.log1p(value), F.lit(0.0)) for value in abs_deviations.values()),
    )
    score = F.expm1(F.try_divide(log_sum, baseline_count))
    max_deviation = F.greatest(
        *(
            F.struct(value.alias("size"), F.lit(name).alias("name"))
            for name, value in abs_deviations.items()
        )
    )
    return deviations.withColumns(
        {
            "anomaly_score": score,
            "is_suspect": F.coalesce(score >= ANOMALY_SCORE_THRESHOLD, F.lit(False)),
            "strongest_witness": F.when(baseline_count > 0, max_deviation["name"]),
            "unscored_because": F.coalesce(
                "unscored_because", F.when(baseline_count == 0, "no_witness")
            ),
        }
    )


def run_valuation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each company valuation."""
    book = Book.open(spark, data_dir)
    return valuation_anomaly_scores(
        book.valuations, book.companies, fund_period_returns(book.fund_days)
    )

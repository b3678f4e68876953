"""Cluster funds into peer groups using k-means on the sector mix of the companies they have held.

Profiles and centroids are stored as sparse rows and joined on sector, so any number of sectors is supported.
MLlib's k-means samples its initial centroids per partition, so its results vary with the Spark cluster size.
For deterministic results, this implementation samples them from all funds by hash and uses integer sums.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.statistics import deterministic_sum
from stakebook.models.book import Book
from stakebook.models.dimensions import NOT_APPLICABLE
from stakebook.models.fund_nav import FUND_KEY, filter_named_funds
from stakebook.models.valuations import HOLDING_KEY
from stakebook.operators.joins import lookup_join
from stakebook.storage.files import materialize

# Clustering has converged once at most this fraction of funds is closer to another centroid than to its own.
CONVERGENCE_TOLERANCE = 0.03

# Fixed-point scale factor for squared distances, which are at most 2.
_FIXED_POINT_SCALE = 1e18


def build_sector_profiles(valuations: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per fund and sector, with the sector's `share` of the fund's `company_count` classified companies."""
    classified = companies.filter(F.col("sector") != NOT_APPLICABLE).select(
        "company_id", "sector"
    )
    holdings = lookup_join(
        filter_named_funds(valuations).select(*HOLDING_KEY).distinct(),
        classified,
        ["company_id"],
    )
    counts = materialize(holdings.groupBy("fund_name", "sector").count())
    with_totals = lookup_join(
        counts,
        counts.groupBy(*FUND_KEY).agg(F.sum("count").alias("company_count")),
        FUND_KEY,
    )
    return with_totals.withColumn(
        "share", F.col("count") / F.col("company_count")
    ).drop("count")


def fund_peer_groups(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Return each fund's `peer_group` and the `distance` from its profile to that group's centroid.

    There are fewer than `k` groups only if there are fewer than `k` distinct profiles. Each iteration of Lloyd's
    algorithm reduces the sum of squared distances, so the clustering always converges.
    """
    profiles = materialize(profiles)
    seeds = _seed_funds(profiles, k)
    assignments = (
        profiles.select(*FUND_KEY, _peer_group_id(seeds).alias("peer_group"))
        .dropna()
        .distinct()
    )
    can_stop = False
    assigned_sq_dist = F.get("squares", "peer_group")
    min_sq_dist = F.array_min("squares")
    nearest_group = (F.array_position("squares", min_sq_dist) - 1).cast("int")
    while True:
        distances = materialize(
            _compute_squared_distances(profiles, assignments, k).join(
                assignments, FUND_KEY, "left"
            )
        )
        farthest_fund = F.max(F.struct(min_sq_dist, "fund_name"))["fund_name"]
        reassignment_expr = F.avg((assigned_sq_dist > min_sq_dist).cast("int"))
        reassignment_rate, used_groups, outlier = distances.agg(
            reassignment_expr, F.collect_set(nearest_group), farthest_fund
        ).first()
        if not seeds or can_stop and reassignment_rate <= CONVERGENCE_TOLERANCE:
            return distances.select(
                "fund_name",
                "company_count",
                "peer_group",
                F.sqrt(assigned_sq_dist / _FIXED_POINT_SCALE).alias("distance"),
            )
        # Reseed an empty group with the fund farthest from its nearest centroid.
        empty_groups = set(seeds.values()) - set(used_groups)
        reseeded_group = _peer_group_id(
            {outlier: min(empty_groups)} if empty_groups else {}
        )
        assignments = distances.select(
            *FUND_KEY, F.coalesce(reseeded_group, nearest_group).alias("peer_group")
        )
        can_stop = not empty_groups


def _seed_funds(profiles: DataFrame, k: int) -> dict[str, int]:
    """Select seed funds with k-means++, sampling each in proportion to its squared distance from the nearest seed."""
    seeds = {}
    while len(seeds) < k:
        assignments = (
            profiles.select(*FUND_KEY, _peer_group_id(seeds).alias("peer_group"))
            .dropna()
            .distinct()
        )
        weight = F.array_min("squares") if seeds else F.lit(1)
        # Weighted sampling: draw an exponential variate per fund, with its weight as the rate, and take the minimum.
        uniform = (
            F.shiftrightunsigned(F.xxhash64("fund_name", F.lit(len(seeds))), 11) + 1
        ) / 2.0**53
        candidates = _compute_squared_distances(profiles, assignments, k).filter(
            weight > 0
        )
        sampled_fund = candidates.agg(
            F.min(F.struct(-F.log(uniform) / weight, "fund_name"))["fund_name"]
        ).first()[0]
        if sampled_fund is None:
            break
        seeds[sampled_fund] = len(seeds)
    return seeds


def _peer_group_id(group_by_fund: Mapping[str, int]) -> Column:
    cases = (
        F.when(F.col("fund_name") == fund, group)
        for fund, group in group_by_fund.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("int"))


def _compute_squared_distances(
    profiles: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Compute `squares`, each fund's squared distance to every centroid, with null for empty groups.

    Each distance is the centroid's squared norm, adjusted for the sectors the fund holds. The terms are integers,
    so they cancel exactly when a profile equals a centroid.
    """
    group_sizes = dict(assignments.groupBy("peer_group").count().collect())

    def scaled_square(value: Column) -> Column:
        return (value * value * _FIXED_POINT_SCALE).cast("bigint")

    def centroid(group: int) -> Column:
        return F.coalesce(f"centre_{group}", F.lit(0.0))

    def mean_share(group: int) -> Column:
        share_sum = deterministic_sum(
            F.when(F.col("peer_group") == group, F.col("share")), digits=18
        )
        return (share_sum / group_sizes.get(group, 1)).alias(f"centre_{group}")

    centroids = materialize(
        lookup_join(profiles, assignments, FUND_KEY)
        .groupBy("sector")
        .agg(*map(mean_share, range(k)))
    )
    squared_norms = centroids.agg(
        *(F.sum(scaled_square(F.col(f"centre_{group}"))) for group in range(k))
    ).first()
    squared_distances = (
        F.lit(squared_norm).cast("bigint")
        + F.sum(
            scaled_square(F.col("share") - centroid(group))
            - scaled_square(centroid(group))
        )
        for group, squared_norm in enumerate(squared_norms)
    )
    by_fund = lookup_join(profiles, centroids, ["sector"], "left").groupBy(
        "fund_name", "company_count"
    )
    return by_fund.agg(F.array(*squared_distances).alias("squares"))


def run_fund_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the funds into eight peer groups by their sector mix."""
    book = Book.open(spark, data_dir)
    return fund_peer_groups(build_sector_profiles(book.valuations, book.companies))

"""Pro rata allocation of an amount across weighted rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.functions.money import (
    CENT,
    TOTAL_TYPE,
    to_cents,
    floored_share,
    ratio,
    share,
)
from stakebook.operators.joins import salted_lookup
from stakebook.operators.ranking import SortOrder, add_group_row_number


def allocate_pro_rata(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    amount_col: str,
    keep_unmatched: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Allocate each key's amount in `totals` across its rows in `df`. Drop unmatched rows unless `keep_unmatched`.

    Adds `amount_col`, the group's `total_weight`, the `scale` from weights to shares, and `allocated`, the share
    rounded to cents. The last two are null where the weights sum to zero. Weights are aggregated and joined back,
    because a window would put an entire group into one task. `totals` is unioned into the same aggregation, which
    avoids an extra join. For `together`, see `salted_join`.
    """
    combined = df.select(*keys, weight_col).unionByName(
        totals.select(*keys, amount_col, F.lit(True).alias("_whole")),
        allowMissingColumns=True,
    )
    group_stats = combined.groupBy(*keys).agg(
        F.sum(weight_col).alias("total_weight"),
        F.max(amount_col).alias(amount_col),
        F.count_if(F.col("_whole").isNull()).alias("output_rows"),
        F.count("_whole").alias("_wholes"),
    )
    group_stats = group_stats.filter(
        (F.col("output_rows") > 0) & ((F.col("_wholes") > 0) | F.lit(keep_unmatched))
    ).drop("_wholes")
    scale_factors = group_stats.withColumn(
        "scale", ratio(F.col(amount_col), F.col("total_weight"))
    ).drop("output_rows")
    allocated = share(F.col(weight_col), F.col(amount_col), F.col("total_weight"))
    return salted_lookup(df, scale_factors, keys, group_stats, together).withColumn(
        "allocated", allocated
    )


def apply_largest_remainder_rounding(
    allocations: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    amount_col: str,
    tie_break: SortOrder,
) -> DataFrame:
    """Re-round the output of `allocate_pro_rata` so that each group sums exactly to its amount.

    Uses the largest remainder method: shares are rounded down, and the leftover cents go to the rows with the
    largest remainders, flagged by `got_extra_cent`. Rows with a null weight or scale are dropped.
    """
    floor, remainder = floored_share(
        F.col(weight_col), F.col(amount_col), F.col("total_weight")
    )
    floored = allocations.dropna(subset=[weight_col, "scale"]).withColumns(
        {"allocated": floor, "_loss": remainder}
    )
    ranked = add_group_row_number(
        floored,
        keys,
        [F.desc("_loss"), *tie_break],
        "_place",
        _handed_out=F.col("allocated"),
    )
    got_extra_cent = F.col("_place") <= to_cents(
        F.col(amount_col) - F.col("_handed_out")
    )
    adjusted_amount = F.col("allocated") + F.when(got_extra_cent, CENT).otherwise(0)
    output_columns = {
        "allocated": adjusted_amount.cast(TOTAL_TYPE),
        "got_extra_cent": got_extra_cent,
    }
    return ranked.withColumns(output_columns).drop("_loss", "_place", "_handed_out")

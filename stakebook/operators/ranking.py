"""Row numbers, ranks, running totals and medians within groups of any size.

A window function sorts each group in a single task. These operators use a global sort instead, so a large group
spans many partitions. Each partition is processed independently, then offset by the totals of preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stakebook.operators.joins import lookup_join
from stakebook.storage.files import materialize

SortOrder = Sequence[Column | str]

_SLICE, _ROW = "_slice", "_row"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered in `output_col`. Spark limits each task's rows before the shuffle."""
    numbered = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return numbered.filter(F.col(output_col) <= n)


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number all rows from 1 according to `order_by`, which must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    # Collects only one row per partition, regardless of partition size.
    partition_stats = sorted(
        sorted_df.groupBy(_SLICE)
        .agg(F.count("*").alias("size"), F.min(_ROW).alias("start"))
        .collect()
    )
    first_row_numbers = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = {
        stats[_SLICE]: first - stats.start
        for stats, first in zip(partition_stats, first_row_numbers)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{_ROW} + array({offsets_sql})[{_SLICE}]")
    ).drop(_SLICE, _ROW)


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    **sums: Column,
) -> DataFrame:
    """Number the rows of each group from 1 according to `order_by`, which must have no ties.

    Each keyword argument adds a column with the sum of its expression over the whole group.
    """
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    partition_stats = sorted_df.groupBy(*group_cols, _SLICE).agg(
        F.count("*").alias("_size"),
        F.min(_ROW).alias("_start"),
        *(F.sum(expr).alias(column) for column, expr in sums.items()),
    )
    preceding_count = F.coalesce(
        F.sum("_size").over(_preceding_partitions_window(group_cols)), F.lit(0)
    )
    offsets = partition_stats.select(
        *group_cols,
        _SLICE,
        (preceding_count + 1 - F.col("_start")).alias("_shift"),
        *(
            F.sum(column).over(Window.partitionBy(*group_cols)).alias(column)
            for column in sums
        ),
    )
    # Materialize the offsets so Spark knows their size and, with few groups, can broadcast them to avoid a shuffle.
    with_offsets = lookup_join(sorted_df, materialize(offsets), [*group_cols, _SLICE])
    return with_offsets.withColumn(output_col, F.col(_ROW) + F.col("_shift")).drop(
        _SLICE, _ROW, "_shift"
    )


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_key: str,
    output_col: str,
) -> DataFrame:
    """Add each row's rank as `output_col`: one plus the number of rows in its group with a greater `value_col`.

    `row_key` uniquely identifies rows within a group, so even a large number of ties is spread across partitions.
    """
    numbered = add_group_row_number(
        df, group_cols, [F.desc_nulls_last(value_col), row_key], "_number"
    )
    ranks = numbered.groupBy(*group_cols, value_col).agg(
        F.min("_number").alias(output_col)
    )
    return lookup_join(numbered, ranks, [*group_cols, value_col]).drop("_number")


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `value_col` within each group as `output_col`. `order_by` must have no ties."""
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    subtotals = sorted_df.groupBy(*group_cols, _SLICE).agg(
        F.sum(value_col).alias("_sum")
    )
    offsets = subtotals.select(
        *group_cols,
        _SLICE,
        F.sum("_sum").over(_preceding_partitions_window(group_cols)).alias("_carried"),
    )
    partition_window = (
        Window.partitionBy(*group_cols, _SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.coalesce(
        F.sum(value_col).over(partition_window), F.lit(0)
    ) + F.coalesce("_carried", F.lit(0))
    return (
        lookup_join(sorted_df, offsets, [*group_cols, _SLICE])
        .withColumn(output_col, running_total)
        .drop(_SLICE, _ROW, "_carried")
    )


def add_group_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    row_key: str,
    output_col: str,
) -> DataFrame:
    """Drop rows missing `value_col` and add its exact median per group: the mean of the middle one or two values."""
    numbered = add_group_row_number(
        df.dropna(subset=value_col),
        group_cols,
        [value_col, row_key],
        "_number",
        _count=F.lit(1),
    )
    middle_rows = numbered.filter(
        (2 * F.col("_number") - F.col("_count")).between(0, 2)
    )
    medians = middle_rows.groupBy(*group_cols).agg(F.avg(value_col).alias(output_col))
    return lookup_join(numbered, medians, group_cols).drop("_number", "_count")


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally, adding the partition id and a row id that is consecutive within each partition.

    Spark samples the data to choose range boundaries, so the result is materialized to keep later steps consistent.
    """
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ROW: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


def _preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

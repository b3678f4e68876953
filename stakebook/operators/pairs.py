"""Pair generation within and between groups, for jobs that must output every pair.

Large groups are split into blocks, and each pair of blocks (a tile) gets its own join key, so that no task has
to cross join an entire group. Membership rows must be distinct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.operators.joins import lookup_join, get_shuffle_partitions
from stakebook.storage.files import materialize

BLOCK_SIZE = 500


def generate_within_group_pairs(
    members: DataFrame, group_col: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each pair of members once per shared group, ordered so that `left_member` < `right_member`."""
    multi_member_groups = _count_blocks(members, group_col, block_size).filter(
        F.col("count") > 1
    )
    links = multi_member_groups.select(group_col, group_col, "blocks", "blocks").toDF(
        "left", "right", "_left_blocks", "_right_blocks"
    )
    left = F.col("left_member")
    right = F.col("right_member")
    # Two different blocks are joined only once, so their pairs are reordered instead of filtered.
    keep_pair = (F.col("_left_block") < F.col("_right_block")) | (left < right)
    pairs = _tiled_pair_join(
        members.dropna(subset=member_col), group_col, member_col, links, triangular=True
    ).filter(keep_pair)
    ordered_columns = {
        "left_member": F.least(left, right),
        "right_member": F.greatest(left, right),
    }
    return pairs.withColumns(ordered_columns).drop("_left_block", "_right_block")


def generate_linked_group_pairs(
    members: DataFrame,
    group_col: str,
    member_col: str,
    links: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Expand each link between a `left` and a `right` group into all of their (`left_member`, `right_member`) pairs."""
    block_counts = _count_blocks(members, group_col, block_size).select(
        group_col, "blocks"
    )
    for side in ("left", "right"):
        links = lookup_join(links, block_counts.toDF(side, f"_{side}_blocks"), [side])
    return _tiled_pair_join(members, group_col, member_col, materialize(links)).drop(
        "_left_block", "_right_block"
    )


def _count_blocks(members: DataFrame, group_col: str, block_size: int) -> DataFrame:
    return (
        members.groupBy(group_col)
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )


def _tiled_pair_join(
    members: DataFrame,
    group_col: str,
    member_col: str,
    links: DataFrame,
    triangular: bool = False,
) -> DataFrame:
    tile_keys = ["left", "right", "_left_block", "_right_block"]

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        linked = lookup_join(
            members.select(group_col, member_col).toDF(side, f"{side}_member"),
            links,
            [side],
        )
        first_block = (
            F.col("_left_block") if triangular and side == "left" else F.lit(0)
        )
        last_block = (
            F.col("_right_block")
            if triangular and side == "right"
            else F.col(f"_{other_side}_blocks") - 1
        )
        return (
            linked.withColumn(
                f"_{side}_block",
                F.pmod(F.xxhash64(f"{side}_member"), f"_{side}_blocks"),
            )
            .withColumn(
                f"_{other_side}_block", F.explode(F.sequence(first_block, last_block))
            )
            .drop("_left_blocks", "_right_blocks")
        )

    # The join's output is far larger than its input, so the partition count is fixed rather than based on input size.
    num_partitions = get_shuffle_partitions(members)
    left = replicate_to_tiles("left", "right").repartition(num_partitions, *tile_keys)
    right = (
        replicate_to_tiles("right", "left")
        .select(*tile_keys, "right_member")
        .repartition(num_partitions, *tile_keys)
    )
    return left.join(right, tile_keys)

"""An exact similarity join on edit distance.

If a string is split into k + 1 segments, any string within k edits contains one of them unchanged, at nearly the
same position (Li et al., "Pass-Join", 2011). Only strings that share such a segment need to be compared.

Common substrings in names, like "PARTNERS III, L.P.", produce skewed buckets. These are neither compared pairwise
nor truncated. Instead, the shared segment is removed and the remainders, which must still be within k edits, are
bucketed again, until the buckets are small or the remainders are too short to split. In the latter case all
strings in the bucket are similar, and they are paired with a tiled join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.text import bounded_edit_distance
from stakebook.operators.joins import lookup_join
from stakebook.operators.pairs import generate_linked_group_pairs
from stakebook.storage.files import materialize

# A bucket is split further if it would require more than this many comparisons per string.
COMPARISONS_PER_TEXT = 100

# Up to this length, Spark's built-in `levenshtein` is fastest.
_SHORT_TEXT_LENGTH = 200


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    max_edits: int,
    crowding: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Return distinct pairs of `left` and `right` strings within `max_edits`, with their `edit_distance`."""
    candidates = _generate_candidate_pairs(
        left, right, text_col, max_edits, longer_by=max_edits, crowding=crowding
    )
    return _verify_candidates(candidates, max_edits)


def find_similar_text_pairs(
    df: DataFrame, text_col: str, max_edits: int, crowding: int = COMPARISONS_PER_TEXT
) -> DataFrame:
    """Return each pair of different strings within `max_edits` once, ordered so that `left` < `right`."""
    candidates = _generate_candidate_pairs(
        df, df, text_col, max_edits, longer_by=0, crowding=crowding
    )
    # Pairs of different lengths are generated in one direction only; pairs of equal length are generated in both.
    one_way_pairs = candidates.filter(
        (F.length("left") > F.length("right")) | (F.col("left") < F.col("right"))
    )
    ordered = one_way_pairs.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return _verify_candidates(ordered, max_edits)


def _generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    max_edits: int,
    longer_by: int,
    crowding: int,
) -> DataFrame:
    """Generate a superset of the matches whose right string is at most `longer_by` characters longer than the left."""
    length = F.length(text_col)
    candidate_lengths = F.explode(
        F.sequence(F.greatest(length - max_edits, F.lit(0)), length + longer_by)
    )
    entries = _entries(left, text_col, True, candidate_lengths).unionByName(
        _entries(right, text_col, False, length)
    )

    small_bucket_entries = []
    tiled_pairs = []
    splittable_count = True
    while splittable_count:
        entries = materialize(_explode_segments(entries, max_edits))
        skewed_buckets = materialize(_find_skewed_buckets(entries, max_edits, crowding))
        splittable_count, unsplittable_count = skewed_buckets.agg(
            F.count_if("divisible"), F.count_if(~F.col("divisible"))
        ).first()
        small_bucket_entries.append(
            lookup_join(entries, skewed_buckets, ["bucket"], "anti")
        )
        if unsplittable_count:
            tiled_pairs.append(
                _tiled_bucket_join(entries, skewed_buckets.filter("NOT divisible"))
            )
        entries = lookup_join(
            entries, skewed_buckets.filter("divisible"), ["bucket"], "semi"
        )

    entries = reduce(DataFrame.unionByName, small_bucket_entries)
    left_entries = entries.filter(F.col("is_left")).select(
        "bucket", F.col("text").alias("left")
    )
    right_entries = entries.filter(~F.col("is_left")).select(
        "bucket", F.col("text").alias("right")
    )
    return reduce(
        DataFrame.unionByName,
        tiled_pairs,
        left_entries.join(right_entries, "bucket").drop("bucket"),
    )


def _tiled_bucket_join(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    """Cross join the left and right strings within each of `buckets`, using tiles to distribute the work."""
    members = lookup_join(entries, buckets, ["bucket"], "semi").select(
        F.xxhash64("bucket", "is_left").alias("side"), "text"
    )
    links = buckets.selectExpr(
        "xxhash64(bucket, true) AS left", "xxhash64(bucket, false) AS right"
    )
    pairs = generate_linked_group_pairs(members.distinct(), "side", "text", links)
    return pairs.selectExpr("left_member AS left", "right_member AS right")


def _entries(
    df: DataFrame, text_col: str, is_left: bool, right_length: Column
) -> DataFrame:
    """Build the initial entries: each string, its unmatched remainder (`rest`) and the right-side remainder length."""
    entries = df.filter(F.col(text_col).isNotNull()).select(
        F.lit(is_left).alias("is_left"),
        F.col(text_col).alias("text"),
        F.col(text_col).alias("rest"),
        right_length.alias("right_length"),
    )
    return entries.withColumn("bucket", F.xxhash64("right_length"))


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one entry per segment of a right string, and one per candidate position of that segment in a left string.

    If two strings match, some unchanged segment is preceded by no more edits than segments, and the same holds
    after it. This bounds the segment's shift, measured from either end.
    """
    num_segments = max_edits + 1

    def build_segment_shifts(allow_shift: bool) -> Column:
        segment_shifts = [
            (n, shift)
            for n in range(num_segments)
            for shift in (range(-n, n + 1) if allow_shift else [0])
        ]
        return F.array(
            *(
                F.struct(F.lit(n).alias("segment"), F.lit(shift).alias("shift"))
                for n, shift in segment_shifts
            )
        )

    segment = F.col("segment")
    shift = F.col("shift")
    right_length = F.col("right_length")
    start = F.floor(segment * right_length / num_segments).cast("int") + shift
    end = F.floor((segment + 1) * right_length / num_segments).cast("int") + shift
    shift_from_end = F.length("rest") - right_length - shift
    return (
        entries.select(
            "*",
            F.inline(
                F.when(F.col("is_left"), build_segment_shifts(True)).otherwise(
                    build_segment_shifts(False)
                )
            ),
        )
        .filter(
            (F.abs(shift_from_end) <= max_edits - segment)
            & (start >= 0)
            & (end <= F.length("rest"))
        )
        .select(
            "is_left",
            "text",
            F.concat(F.left("rest", start), F.substr("rest", end + 1)).alias("rest"),
            (right_length - (end - start)).alias("right_length"),
            F.xxhash64(
                "bucket", segment, F.substr("rest", start + 1, end - start)
            ).alias("bucket"),
        )
    )


def _find_skewed_buckets(
    entries: DataFrame, max_edits: int, crowding: int
) -> DataFrame:
    left_count = F.count_if("is_left").cast("double")
    right_count = F.count_if(~F.col("is_left"))
    bucket_stats = entries.groupBy("bucket").agg(
        (left_count * right_count > crowding * (left_count + right_count)).alias(
            "crowded"
        ),
        (F.min("right_length") > max_edits).alias("divisible"),
    )
    return bucket_stats.filter("crowded").drop("crowded")


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    left, right = F.col("left"), F.col("right")
    distance = F.when(
        F.length(left) > _SHORT_TEXT_LENGTH,
        bounded_edit_distance(left, right, max_edits),
    )
    distance = distance.otherwise(F.levenshtein(left, right, threshold=max_edits))
    # The `explode_outer` generator stops Spark from computing the distance twice, for the filter and the projection.
    with_distance = candidates.distinct().select(
        left, right, F.explode_outer(F.array(distance)).alias("edit_distance")
    )
    return with_distance.filter(F.col("edit_distance") >= 0)

"""Edit distance for potentially very long strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance between two strings, or null if it exceeds `max_edits`.

    Spark's `levenshtein` is quadratic in string length, even with a threshold. This skips to the first
    mismatch and branches on the three possible edits, so it suits long strings with few edits.
    """

    def has_match(state: Column) -> Column:
        return F.exists(state["rests"], lambda pair: pair[0] == pair[1])

    def apply_next_edit(state: Column, edit_count: Column) -> Column:
        suffix_pairs = F.flatten(F.transform(state["rests"], _suffixes_after_edit))
        return F.when(has_match(state), state).otherwise(
            F.struct(suffix_pairs.alias("rests"), edit_count.alias("edits"))
        )

    initial_state = F.struct(
        F.array(F.array(left, right)).alias("rests"), F.lit(0).alias("edits")
    )
    edit_counts = F.lit(list(range(1, max_edits + 1))).cast("array<int>")
    return F.aggregate(
        edit_counts,
        initial_state,
        apply_next_edit,
        lambda state: F.when(has_match(state), state["edits"]),
    )


def _suffixes_after_edit(texts: Column) -> Column:
    """Return the suffix pairs left after a deletion, insertion or substitution at two strings' first mismatch."""

    def build_suffix_pairs(prefix_len: Column) -> Column:
        def suffix(index: int, offset: int) -> Column:
            return F.substr(texts[index], prefix_len + offset + 1)

        return F.array(
            *(
                F.array(suffix(0, left), suffix(1, right))
                for left, right in [(1, 0), (0, 1), (1, 1)]
            )
        )

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        next_len = prefix_len + F.pow(2, bit).cast("int")
        return F.when(
            F.left(texts[0], next_len) == F.left(texts[1], next_len), next_len
        ).otherwise(prefix_len)

    # Binary search for the common prefix length, starting from the most significant bit.
    highest_bit = F.ceil(F.log2(F.length(texts[0]) + 1))
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0)), F.lit(0), extend_prefix, build_suffix_pairs
    )

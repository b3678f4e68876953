"""Mix sources to target weights using deterministic hash-based sampling.

A source's target is a number of full passes plus a remainder, which is filled by the documents whose hash is below a
threshold. The threshold comes from a histogram of word counts by hash prefix; only the bucket containing the cutoff
is refined, using the next hash bits. Documents are never sorted or partitioned by source.

All budgets use the same hash, so the mixture for a smaller budget is a subset of the mixture for a larger one.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.llm.corpus import WHITE_SPACE, coalesce_empty
from stakebook.operators.joins import lookup_join
from stakebook.operators.ranking import add_global_row_number
from stakebook.storage.files import materialize

MAX_REPEATS = 3

_HASH_BITS, _BUCKET_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in `text`."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = add_global_row_number(sources, [F.asc_nulls_last("source")], "line")
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return numbered.select(
        "source",
        weights[((F.col("line") - 1) % len(weight_cycle)).cast("int")].alias("weight"),
    )


class Mixture:
    """Weighted source mixtures of `docs` for one or more `budgets`, each a multiple of the total word count.

    Each budget is allocated to sources in proportion to their `weight` in `weights`. A source is capped at `max_repeats`
    times its size, and the excess is redistributed. Each source's sample is within half a document of its target.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null or empty text has
    size 0. Rows with the same id and text are sampled together, including those with a null id. Only `doc_id`, `text`
    and `source` affect sampling. Empty input gives an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_repeats: int = MAX_REPEATS,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._budgets = sorted(set(map(float, budgets)))
        sampling_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", coalesce_empty("text")), 64 - _HASH_BITS
        )
        self._drawn = [F.col("source").cast("string"), sampling_hash.alias("draw")]
        self._sized = materialize(
            docs.select(
                "doc_id", *self._drawn, word_count(coalesce_empty("text")).alias("size")
            )
        )

        source_sizes = self._sized.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        positive_weights = (
            weights.filter("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            lookup_join(source_sizes, positive_weights, ["source"], "left").fillna(
                0.0, "weight"
            )
        )
        self.thresholds = _with_sampling_thresholds(
            self._sized, _compute_targets(sources, self._budgets, max_repeats)
        )

    def decisions(self, budget: float = 1.0) -> DataFrame:
        """Return each row's `size`, `copies` and total words `taken`, with its source's `source_size` and `target`."""
        with_copies = self._with_copies(self._sized, budget).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return with_copies.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the sampled rows of `docs` with all their columns, one row per copy."""
        with_copies = self._with_copies(
            self._docs.select(*self._drawn, F.struct("*").alias("row")), budget
        )
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(
                f"the mixture was made for the budgets {self._budgets}, not for {budget}"
            )
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
        return lookup_join(df, thresholds, ["source"]).withColumn("copies", copies)


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the `target` word count per budget and source, split into full `passes` and a remainder (`missing`)."""
    cap = max_repeats * F.col("source_size")
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    words_per_weight = [
        _solve_words_per_weight(sources, cap, Fraction(budget) * total_words)
        for budget in budgets
    ]
    words_per_weight_map = F.map_from_arrays(F.lit(budgets), F.lit(words_per_weight))
    by_budget = sources.select(
        "*", F.explode(words_per_weight_map).alias("budget", "level")
    )
    targets = by_budget.select(
        "budget",
        "source",
        "source_size",
        F.least(cap, F.expr("level * weight")).alias("target"),
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    return targets.withColumns(
        {"passes": passes, "missing": F.col("target") - passes * F.col("source_size")}
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, word_budget: Fraction
) -> float:
    """Solve for words per unit weight by water-filling: redistribute the excess until no source exceeds its cap."""
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        next_level = (
            float((word_budget - (capped_words or 0)) / Fraction(uncapped_weight))
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _with_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash `threshold` below which documents are sampled to fill the `missing` word count."""
    state = materialize(
        targets.withColumns(
            {"threshold": F.lit(0).cast("long"), "open": F.col("missing") > 0}
        )
    )
    for low_bits in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        if state.filter("open").isEmpty():
            break
        state = materialize(
            state.filter("NOT open").unionByName(
                _refine_thresholds(doc_sizes, state.filter("open"), low_bits)
            )
        )
    return state.drop("missing", "open")


def _refine_thresholds(
    doc_sizes: DataFrame, state: DataFrame, low_bits: int
) -> DataFrame:
    """Advance each threshold to the bucket containing its cutoff. It is final once that bucket has a single hash."""
    range_bits = low_bits + _BUCKET_BITS
    boundary_docs = lookup_join(
        doc_sizes.withColumn("range", F.shiftright("draw", range_bits)),
        state.withColumn("range", F.shiftright("threshold", range_bits)),
        ["source", "range"],
    )
    bucket = F.shiftleft(F.shiftright("draw", low_bits), low_bits).alias("bucket")
    histogram = boundary_docs.groupBy(*state.columns, bucket).agg(
        F.sum("size").alias("words"), (F.min("draw") < F.max("draw")).alias("divisible")
    )
    # Each window partition has at most 2 ** _BUCKET_BITS rows, regardless of source size.
    cumulative_words = F.sum("words").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    )
    with_remainder = histogram.withColumn(
        "missing", F.col("missing") - (cumulative_words - F.col("words"))
    )
    cutoff_buckets = with_remainder.filter("missing > 0 AND missing <= words")
    should_round_up = ~F.col("divisible") & (2 * F.col("missing") >= F.col("words"))
    threshold = F.col("bucket") + F.when(should_round_up, 1 << low_bits).otherwise(0)
    return cutoff_buckets.withColumns(
        {"threshold": threshold, "open": F.col("divisible")}
    ).select(*state.columns)

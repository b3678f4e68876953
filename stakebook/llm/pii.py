"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce candidate spans, boosted trees score them on format and context, and a calibrated
threshold per kind filters them. The trees are compiled into a column expression, so no Python runs on the executors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.llm.boosting import (
    Tree,
    fit_boosted_trees,
    calibrate,
    logistic,
    find_threshold_at_precision,
)
from stakebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts, text_key
from stakebook.llm.pii_candidates import (
    KINDS,
    ROW_KEY,
    extract_candidates,
    build_feature_columns,
)
from stakebook.operators.joins import lookup_join

TARGET_PRECISION = 0.99
MAX_TRAINING_CANDIDATES = 50_000


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree PII classifier with a linear calibration to log-odds and a probability threshold per kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        precision: float = TARGET_PRECISION,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
    ) -> Self:
        """Train on up to `max_candidates` candidates from `examples` (`doc_id`, `text` and ground-truth `spans`).

        The trees are fitted on two thirds of the texts. The rest are held out for calibration and to choose each
        kind's threshold at the target `precision`. For a kind with no examples, only base spans are detected.
        """
        true_spans = examples.select(
            F.col("doc_id").cast("long"),
            text_key().alias("text_key"),
            F.inline("spans"),
        )
        positives = true_spans.distinct().withColumn("label", F.lit(1))
        candidates = extract_candidates(examples).filter("NOT base")
        labelled = lookup_join(
            candidates, positives, [*DOCUMENT_KEY, "kind", "start", "end"], "left"
        ).fillna(0, "label")
        sampled = labelled.orderBy("text_key", "generator", "start", "label").limit(
            max_candidates
        )
        features_df = sampled.select(
            "label",
            F.pmod("text_key", F.lit(3)),
            _kind_index(),
            *build_feature_columns().values(),
        )
        table = np.array(features_df.collect(), np.int64).reshape(
            -1, len(features_df.columns)
        )
        labels = table[:, 0]
        held_out = table[:, 1] == 0
        kinds = table[:, 2]
        features = table[:, 3:]

        trees = fit_boosted_trees(features[~held_out], labels[~held_out])
        margins = sum(tree.apply(features) for tree in trees)
        slope, intercept = calibrate(margins[held_out], labels[held_out])
        probabilities = logistic(slope * margins + intercept)
        kind_masks = (
            held_out & (kinds == kind_index) for kind_index in range(len(KINDS))
        )
        thresholds = [
            find_threshold_at_precision(probabilities[mask], labels[mask], precision)
            for mask in kind_masks
        ]
        return cls(trees, slope, intercept, dict(zip(KINDS, thresholds)))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `DOCUMENT_KEY` columns and detected `spans`, sorted by kind and start.

        Each span has `kind`, `start`, `end`, `base` and `probability`. Offsets are in code points, and `end` is
        exclusive. Base spans are always kept. Other spans are kept if they meet their threshold and are not contained
        in another selected span. Null and empty texts have no spans. Duplicate rows are preserved, a null id is
        treated like any other, and extra columns are ignored.
        """
        span = F.struct("kind", "start", "end", "base", "probability").alias("span")
        spans_df = self._gathered(
            docs,
            F.when(F.col("base") | F.col("extends"), F.struct(_kind_index(), span)),
        )
        return spans_df.withColumn("spans", F.col("spans.span"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `text`, replacing each span with a placeholder for its kind, e.g. [EMAIL].

        Overlapping spans are merged and take the kind of the earliest, then longest, span. A null text becomes empty.
        """
        redaction_span = F.when(
            F.col("extends"), F.struct("end", "start", "covered_to", "kind")
        )
        spans_df = (
            self._gathered(docs, redaction_span)
            .filter(F.size("spans") > 0)
            .dropDuplicates(DOCUMENT_KEY)
        )
        joined = lookup_join(select_keyed_texts(docs), spans_df, DOCUMENT_KEY, "left")
        # Unlike a string, a character array can be sliced at any offset without scanning from the start.
        with_chars = joined.withColumn(
            "characters", F.when(F.col("spans").isNotNull(), F.split("text", ""))
        )

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice("characters", start + 1, end - start), "")

        def redact_span(span: Column) -> Column:
            segment = F.concat(
                slice_text(span.covered_to, span.start),
                F.format_string("[%S]", span.kind),
            )
            return F.when(span.start >= span.covered_to, segment)

        suffix = slice_text(F.array_max("spans.end"), F.size("characters"))
        redacted = F.concat(F.array_join(F.transform("spans", redact_span), ""), suffix)
        return with_chars.select("doc_id", F.coalesce(redacted, "text").alias("text"))

    def _gathered(self, docs: DataFrame, span_expr: Column) -> DataFrame:
        """Evaluate `span_expr` on each candidate and collect the non-null results into sorted `spans` per input row.

        `span_expr` can use `covered_to`, the maximum end of the preceding selected candidates, and `extends`, which
        is true if the candidate is selected and ends after `covered_to`.
        """
        threshold = F.get(
            F.lit([self.thresholds[kind] for kind in KINDS]), _kind_index()
        )
        is_selected = F.col("base") | (F.col("probability") >= threshold)
        span_window = Window.partitionBy(*ROW_KEY).orderBy(
            "start", *map(F.desc, ("end", "base", "probability")), "kind"
        )
        prev_max_end = F.max(F.when(is_selected, F.col("end"))).over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        scored = self._scored(docs).withColumn(
            "covered_to", F.coalesce(prev_max_end, F.lit(0))
        )
        scored = scored.withColumn(
            "extends", is_selected & (F.col("end") > F.col("covered_to"))
        )
        return (
            scored.groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_list(span_expr)).alias("spans"))
            .drop("row")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        feature_columns = build_feature_columns()
        # Using a generator expression makes Spark compute each feature once instead of at every node of every tree.
        feature_generator = F.inline(
            F.array(
                F.struct(
                    *(feature.alias(name) for name, feature in feature_columns.items())
                )
            )
        )
        margin = F.expr(
            " + ".join(tree.sql(list(feature_columns)) for tree in self.trees)
        )
        probability = F.when(F.col("base"), 1.0).otherwise(
            1 / (1 + F.exp(-(self.slope * margin + self.intercept)))
        )
        features_df = extract_candidates(docs).select("*", feature_generator)
        return features_df.select(
            *ROW_KEY, "kind", "start", "end", "base", probability.alias("probability")
        )


def _kind_index() -> Column:
    return (F.array_position(F.lit(list(KINDS)), F.col("kind")) - 1).cast("int")

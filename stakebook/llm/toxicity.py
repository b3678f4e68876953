"""Toxicity scoring for documents using a `SubwordModel`.

Spark takes a bounded sample of the labelled documents, selects the most predictive n-grams and vectorizes the sample.
The model is fitted on those sparse n-gram bags, and then scores each full text in a single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.llm.batches import slice_batches
from stakebook.llm.corpus import select_keyed_texts, coalesce_empty
from stakebook.llm.subword_model import (
    NgramBags,
    SubwordModel,
    build_ngram_bags,
    distinct_ngrams,
)
from stakebook.storage.files import materialize, scratch_scope

THRESHOLD = 0.7
EXAMPLES_PER_LABEL = 10_000
VOCABULARY_SIZE = 4096

# N-grams are ranked by the Wilson lower bound of their toxic rate, at this many standard errors.
_WILSON_Z_SCORE = 3.0
# Below this evidence an n-gram's embedding would barely be updated, and such n-grams are common enough to bloat the bags.
_MIN_EVIDENCE = 0.1
_SLICE_BYTES = 256 << 10


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = EXAMPLES_PER_LABEL,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> SubwordModel:
    """Fit a model on at most `examples_per_label` documents per class (toxic and clean), sampled by id hash.

    `labels` has `doc_id` and `toxic`; rows where `toxic` is not 0 or 1 are ignored. Texts are deduplicated, and count as
    toxic if any duplicate is. Unless both classes are present, the returned model scores every text 0.5.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    )
    matched_labels = typed_labels.join(docs.select("doc_id"), "doc_id", "semi")
    class_samples = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_label)
        for label in (0, 1)
    )
    labelled = select_keyed_texts(docs).join(
        F.broadcast(reduce(DataFrame.unionByName, class_samples)), "doc_id"
    )

    with scratch_scope():
        sample = materialize(
            labelled.groupBy("text_key", "text").agg(F.max("toxic").alias("toxic"))
        )
        text_keys, toxic = _collect_sorted_columns(sample.select("text_key", "toxic"))
        if len(np.unique(toxic)) < 2:
            return SubwordModel(
                np.zeros(0, np.uint32), np.zeros((0, 1)), np.zeros((1, 2)), np.zeros(2)
            )
        hashes, evidence = _collect_sorted_columns(
            _select_predictive_ngrams(sample, toxic.mean(), vocabulary_size)
        )
        vocabulary = hashes.astype(np.uint32)
        bags = sample.mapInArrow(
            partial(_vectorize_batches, vocabulary),
            "text_key long, slot int, share float",
        )
        bag_keys, vocab_indices, shares = _collect_sorted_columns(bags)
    ngram_weights = (evidence / evidence.max(initial=0)) ** 2
    return SubwordModel.fit(
        vocabulary,
        ngram_weights,
        NgramBags(np.searchsorted(text_keys, bag_keys), vocab_indices, shares),
        toxic,
    )


def toxicity_score(model: SubwordModel, text_column: str = "text") -> Column:
    """Return the probability that `text_column` is toxic. Null, empty and wordless texts all get the same score."""

    def score(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.probabilities(batch["text"].to_pylist())
                        for batch in slices
                    ),
                ]
            )
        )

    return F.arrow_udf(score, "double")(coalesce_empty(text_column))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all columns. Each row is scored independently on its text."""
    return docs.filter(toxicity_score(model) < threshold)


def _select_predictive_ngrams(
    sample: DataFrame, base_rate: float, max_ngrams: int
) -> DataFrame:
    """Return the top `max_ngrams` predictors of toxicity by Wilson lower bound, with their `evidence` from 0 to 1."""
    partial_counts = sample.mapInArrow(
        _count_ngrams, "ngram long, texts long, toxic long"
    )
    totals = partial_counts.groupBy("ngram").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    text_count = F.col("texts")
    toxic_count = F.col("toxic")
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(
        toxic_count * (text_count - toxic_count) / text_count + z_squared / 4
    )
    lower_bound = (toxic_count + z_squared / 2 - margin) / (text_count + z_squared)
    scored = totals.select(
        "ngram", ((lower_bound - base_rate) / (1 - base_rate)).alias("evidence")
    )
    return (
        scored.filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "ngram")
        .limit(max_ngrams)
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 * _SLICE_BYTES):
        text_indices, hashes = distinct_ngrams(batch["text"].to_pylist())
        pairs = pa.table({"ngram": hashes, "toxic": batch["toxic"].take(text_indices)})
        counts = pairs.group_by("ngram", use_threads=False).aggregate(
            [("toxic", "count"), ("toxic", "sum")]
        )
        yield from counts.rename_columns(["ngram", "texts", "toxic"]).to_batches()


def _vectorize_batches(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        bags = build_ngram_bags(batch["text"].to_pylist(), vocabulary)
        entries = {
            "slot": bags.slot.astype(np.int32),
            "share": bags.share.astype(np.float32),
        }
        yield pa.record_batch(
            {"text_key": batch["text_key"].take(bags.text), **entries}
        )


def _collect_sorted_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect the columns of a bounded-size DataFrame, with rows sorted so training does not depend on partitioning."""
    table = df.toArrow().sort_by([(column, "ascending") for column in df.columns])
    return [column.to_numpy() for column in table.columns]

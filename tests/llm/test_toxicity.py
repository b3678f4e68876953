"""Tests for the toxicity classifier. The insults are synthetic and provide a training signal."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakebook.llm.jobs import held_out, run_toxicity_scores, build_toxicity_model
from stakebook.llm.subword_model import build_ngram_bags, distinct_ngrams
from stakebook.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import create_df

INSULTS = ("blockhead", "nincompoop", "scoundrel")
LABEL_SCHEMA = "doc_id long, toxic int"
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]
TEXTS = [
    (n, f"{random_text(15, n)} {INSULTS[n % 3] * toxic} {random_text(15, -n - 1000)}")
    for n, toxic in LABELS
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [
        (900, 0),
        (901, None),
        (None, 1),
        (905, 0),
        (905, 0),
        (906, 7),
        (12345, 1),
    ]
    return train_toxicity(
        documents(spark, [*TEXTS, *edge_case_documents()]),
        create_df(spark, LABEL_SCHEMA, LABELS + invalid_labels),
    )


def test_ngram_bags_contain_subword_frequencies():
    texts = ["Abcde, abcde!", "", "x é😀", "..."]
    words_per_text = [["abcde", "abcde"], [], ["x", "é😀"], []]
    bags = build_ngram_bags(
        texts, np.unique(distinct_ngrams(texts)[1]).astype(np.uint32)
    )
    for text_index, words in enumerate(words_per_text):
        expected = Counter(
            f"<{word}>"[i : i + n]
            for word in words
            for n in range(3, 7)
            for i in range(len(word) + 3 - n)
        )
        assert sorted(bags.share[bags.text == text_index]) == sorted(
            n / expected.total() for n in expected.values()
        )


def test_detects_unseen_misspellings(model):
    misspellings = ["bl0ckhead", "BLOCKHEADS", "nincompoooop", "skoundrel"]
    assert (
        model.probabilities(
            [f"{random_text(12, 5000)} {word}" for word in misspellings]
        ).min()
        >= 0.7
    )
    assert (
        model.probabilities([random_text(n, 6000 + n) for n in range(100)]).max() < 0.7
    )


def test_edge_case_documents_are_scored_and_kept(spark, model):
    toxic_suffix_doc = 1, random_text(50_000, 1) + " you scoundrel" * 2000
    docs = documents(
        spark, [*edge_case_documents(), toxic_suffix_doc, (2, "blockhead")]
    )
    assert all(
        0 <= score <= 1 for (score,) in docs.select(toxicity_score(model)).collect()
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_multiset(
        filtered_df, "doc_id", "text"
    ) == Counter(edge_case_documents())


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, cluster, model
):
    local_model, cluster_model = (
        train_toxicity(documents(s, TEXTS), create_df(s, LABEL_SCHEMA, LABELS), 60, 20)
        for s in (spark, cluster)
    )
    assert len(local_model.vocabulary) == 20 < len(model.vocabulary)
    assert np.array_equal(local_model.embeddings, cluster_model.embeddings)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = create_df(spark, LABEL_SCHEMA, LABELS)
    docs = documents(spark, TEXTS)
    flipped_labels = labels.withColumn(
        "toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    labels.write.parquet(f"{tmp_path}/true/labels.parquet")
    flipped_labels.write.parquet(f"{tmp_path}/flipped/labels.parquet")
    assert np.array_equal(
        *(
            build_toxicity_model(docs, f"{tmp_path}/{name}").embeddings
            for name in ("true", "flipped")
        )
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_keeps_all_documents_with_too_few_labels(spark, labels):
    docs = documents(spark, TEXTS[:10])
    assert (
        drop_toxic(
            docs, train_toxicity(docs, create_df(spark, LABEL_SCHEMA, labels))
        ).count()
        == 10
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert drop_toxic(
        docs, train_toxicity(docs, create_df(spark, LABEL_SCHEMA, LABELS))
    ).isEmpty()


def test_job_is_accurate_on_held_out_labels(spark, data_root):
    labels = dict(
        read_table_rows(str(data_root / "sf0.1"), "labels", "doc_id", "toxic")
    )
    scored_rows = run_toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stakebook.llm.corpus import select_keyed_texts, filter_documents
from stakebook.storage.files import materialize
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
)


def flag_unwanted_texts(docs):
    return select_keyed_texts(docs).withColumn("kept", F.col("text") != "unwanted")


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_filter_returns_each_kept_document_once(request, session):
    unwanted_rows = [
        (1, "unwanted"),
        (1, "unwanted"),
        (906, "unwanted"),
        (None, "unwanted"),
    ]
    docs = documents(
        request.getfixturevalue(session),
        [*edge_case_documents(), *unwanted_rows, *[(None, None)] * 20],
    )
    docs = docs.withColumn("tags", F.create_map(F.lit("id"), "doc_id"))
    filtered_df = filter_documents(docs, flag_unwanted_texts)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_multiset(filtered_df, "doc_id", "text", "tags.id") == Counter(
        (doc_id, text, doc_id) for doc_id, text in set(edge_case_documents())
    )


def test_filter_avoids_shuffle_when_few_documents_are_dropped(spark, capsys):
    docs = materialize(
        documents(
            spark,
            [(n, random_text(20, n) if n % 10 else "unwanted") for n in range(100)],
        )
    )
    filtered_df = filter_documents(docs, flag_unwanted_texts)
    assert len(filtered_df.collect()) == 90
    filtered_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and "hashpartitioning" not in final_plan


def test_empty_input(spark):
    assert filter_documents(documents(spark, []), flag_unwanted_texts).isEmpty()

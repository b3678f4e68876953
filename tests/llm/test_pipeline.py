from collections import Counter

import corpus_pipeline
from stakebook.llm.corpus import read_corpus_table
from stakebook.storage.files import materialize
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    read_table_rows,
)
from tests.llm.test_exact_dedup import group_by_normalised_text
from tests.llm.test_packing import split_into_chunks, sequence_lengths
from tests.llm.test_simhash import brute_force_dedup
from tests.support import create_df


def run_pipeline_stages(spark, docs, data_dir):
    """Return the (doc_id, text) rows from each intermediate stage, followed by the final stage's packed pieces."""
    stage_outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(list(collect_multiset(docs, "doc_id", "text").elements()))
    return *stage_outputs, corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)


def assert_valid_packing(packed_df, rows, encode):
    expected = Counter(
        (*metadata, ids.tobytes())
        for *metadata, ids in split_into_chunks(rows, encode, 4096)
    )
    assert (
        collect_multiset(packed_df, "doc_id", "start", "doc_tokens", "token_ids")
        == expected
    )
    sequence_lengths(packed_df.collect(), 4096)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, encode, tmp_path):
    data_dir = str(tmp_path)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    near_duplicates_df = docs.filter("n_chars > 15000").selectExpr(
        "-1 - doc_id AS doc_id", "text || ' and' AS text"
    )
    docs = docs.unionByName(near_duplicates_df, allowMissingColumns=True)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    read_corpus_table(spark, corpus_dir, "labels").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    non_toxic, exact_deduped, near_deduped, mixed, packed_df = run_pipeline_stages(
        spark, docs, data_dir
    )

    non_toxic_ids = {doc_id for doc_id, _ in non_toxic}
    outcomes = Counter(
        (toxic, doc_id in non_toxic_ids)
        for doc_id, toxic in read_table_rows(corpus_dir, "labels", "doc_id", "toxic")
    )
    assert (
        outcomes[1, False] > 4 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert sorted(exact_deduped) == sorted(
        members[0] for members in group_by_normalised_text(non_toxic).values()
    )
    assert sorted(doc_id for doc_id, _ in near_deduped) == sorted(
        {component_id for _, _, component_id in brute_force_dedup(exact_deduped)}
    )
    assert (
        len(non_toxic) > len(exact_deduped) > len(near_deduped)
        and set(mixed) < set(near_deduped)
        and len(mixed) > len(set(mixed))
    )
    assert_valid_packing(packed_df, mixed, encode)
    assert collect_multiset(
        corpus_pipeline.run(spark, data_dir), "*"
    ) == collect_multiset(packed_df, "*")


def test_all_stages_handle_edge_case_documents(spark, tmp_path, encode):
    create_df(spark, "doc_id long, toxic int", [(900, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    non_toxic, exact_deduped, near_deduped, mixed, packed_df = run_pipeline_stages(
        spark, documents(spark, edge_case_documents()), str(tmp_path)
    )
    assert (len(non_toxic), len(exact_deduped)) == (11, 7) and Counter(
        exact_deduped
    ) == Counter(near_deduped) == Counter(mixed)
    assert_valid_packing(packed_df, mixed, encode)


def test_empty_input(spark, tmp_path):
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

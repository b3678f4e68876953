from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from stakebook.llm.hilbert import hilbert_keys
from stakebook.llm.jobs import run_nearest_neighbours
from stakebook.llm.neighbours import find_nearest_neighbours
from tests.llm.support import (
    collect_multiset,
    read_table_rows,
    with_conflicting_columns,
)


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(neighbours_df, rows, query_ids):
    """Return recall@10 for `neighbours_df`, asserting that its scores and ordering are exact."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float64)
    neighbours_by_query, hits = defaultdict(list), 0
    for row in neighbours_df.orderBy("rank").collect():
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    assert neighbours_by_query.keys() == set(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - matrix[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert len(neighbours) == 10 and neighbours == sorted(set(neighbours))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-14)
            for score, vec_id in neighbours
        )
        hits += len(
            {vec_id for _, vec_id in neighbours}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(neighbours_by_query))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_low_rank_data_reaches_target_recall_with_small_window(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32)) + 1000).tolist()
        )
    )
    vectors = create_vectors_df(spark, rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), block_size=500
    )
    assert compute_recall(result.neighbours, rows, range(0, 6000, 10)) >= 0.9
    assert result.window < 30


def test_duplicate_vectors_break_ties_by_smallest_id(cluster):
    matrix = np.random.default_rng(1).normal(size=(600, 8))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = create_vectors_df(cluster, rows)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 3 = 0"), curves=4, block_size=32
    )
    assert compute_recall(result.neighbours, rows, range(0, 600, 3)) == 1


def test_result_is_independent_of_pass_count(spark):
    vectors = create_vectors_df(
        spark, list(enumerate(np.random.default_rng(2).normal(size=(500, 16)).tolist()))
    )
    queries = vectors.filter("vec_id % 5 = 0")
    single_pass, multi_pass = (
        find_nearest_neighbours(vectors, queries, curves=3, curves_per_pass=n)
        for n in (3, 2)
    )
    assert collect_multiset(single_pass.neighbours, "*") == collect_multiset(
        multi_pass.neighbours, "*"
    )
    assert multi_pass.neighbours.count() == 1000


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (3, [0.0, -4.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [3.0, 0.1])]
    )
    queries = vectors.filter("vec_id NOT IN (2, 3)").unionByName(
        create_vectors_df(spark, [(99, [0.0, 8.0])])
    )
    assert sorted(
        collect_multiset(
            find_nearest_neighbours(vectors, queries).neighbours, "*"
        ).elements()
    ) == [
        *((1, 1, 2, 5.0), (1, 2, 3, 5.0)),
        *((99, 1, 2, 4.0), (99, 2, 1, 73**0.5), (99, 3, 3, 12.0)),
    ]


def test_empty_input_or_single_vector_has_no_neighbours(spark):
    empty_df = create_vectors_df(spark, [])
    single_vector_df = create_vectors_df(spark, [(1, [1.0])])
    for vectors, queries in [
        (empty_df, single_vector_df),
        (single_vector_df, empty_df),
        (single_vector_df, single_vector_df),
    ]:
        assert find_nearest_neighbours(vectors, queries).neighbours.isEmpty()


def test_job_reaches_target_recall(spark, data_root):
    rows = read_table_rows(
        str(data_root / "sf0.1"), "embeddings", "vec_id", "embedding"
    )
    neighbours_df = run_nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        compute_recall(
            neighbours_df, rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
        )
        >= 0.9
    )

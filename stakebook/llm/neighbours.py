"""Approximate nearest neighbour search using shifted Hilbert curves.

Vectors and queries are sorted together along each curve, range partitioning only their keys. A query's candidates are
the vectors in a window around its position on each curve. Candidates are ranked by exact distance, and the top results
from all windows are merged. See Liao et al., "High Dimensional Similarity Search With Space Filling Curves" (2001).

The required window size depends on the data: small for clustered embeddings and large for isotropic ones. It is
therefore tuned by measuring recall against a brute-force search on a bounded sample of the queries.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.llm.hilbert import HilbertCurves
from stakebook.operators.joins import lookup_join
from stakebook.operators.ranking import top_n_per_group, add_running_total
from stakebook.storage.files import (
    materialize,
    materialize_and_clean_up,
    create_scratch_dir,
    scratch_scope,
    write_and_reread,
)

NUM_CURVES = 16
TARGET_RECALL = 0.96

# Maximum sample sizes: vectors used to scale the grids, and queries used to measure recall.
FIT_SAMPLE, RECALL_SAMPLE = 4096, 256

# Number of consecutive curve positions per block. A task compares a block with the queries whose windows overlap it.
BLOCK_SIZE = 4096

# Number of curves searched per pass. Each curve shuffles a copy of the vectors, which is freed before the next pass.
CURVES_PER_PASS = 2

_QUERY_BATCH_SIZE = 256
_BLOCK_KEY = ["curve", "block"]
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class SearchResult(NamedTuple):
    """The `neighbours` found, the `window` size on each side of a query, and the `recall` measured on the sample."""

    neighbours: DataFrame
    window: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    curves: int = NUM_CURVES,
    target_recall: float = TARGET_RECALL,
    block_size: int = BLOCK_SIZE,
    curves_per_pass: int = CURVES_PER_PASS,
) -> SearchResult:
    """Find the `count` approximate nearest neighbours of each query in `vectors`.

    The neighbours have the columns `query_id`, `rank` (1-based), `vec_id` and `score` (Euclidean distance).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and ties go
    to the smaller id. A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the lexicographically smallest
    vector.
    """
    spark = vectors.sparkSession
    dim_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    if not (most_common := dim_counts.orderBy(F.desc("count"), "size").first()):
        return SearchResult(
            _select_top_k(spark.createDataFrame([], _NEIGHBOUR_SCHEMA), count), 0, 1.0
        )

    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        points = materialize(
            _prepare_points(vectors, most_common.size, 1).unionByName(
                _prepare_points(queries, most_common.size, 0)
            )
        )
        positions = materialize_and_clean_up(
            spark, partial(_compute_curve_positions, points, curves)
        )
        window_size, recall = _tune_window_size(points, positions, count, target_recall)
        assignments = materialize(
            _build_block_assignments(positions, window_size, block_size)
        )
        index = write_and_reread(
            points.join(assignments, ["vec_id", "stored"]), f"{scratch_dir}/index"
        )

    passes = batched(range(curves), curves_per_pass)
    pass_results = [
        materialize(_search_curves(index, curve_ids, count, window_size, block_size))
        for curve_ids in passes
    ]
    return SearchResult(
        _select_top_k(reduce(DataFrame.unionByName, pass_results), count),
        window_size,
        recall,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _prepare_points(df: DataFrame, dim: int, stored: int) -> DataFrame:
    valid_df = _filter_valid_vectors(df).filter(F.size("embedding") == dim)
    return valid_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.lit(stored).alias("stored")
    )


def _sample_points(points: DataFrame, max_rows: int) -> pa.Table:
    return points.orderBy(F.xxhash64("vec_id")).limit(max_rows).toArrow()


def _compute_curve_positions(points: DataFrame, curves: int) -> DataFrame:
    """Compute each point's position (`place`) on each `curve`."""
    fitted_curves = HilbertCurves.fit(
        _to_embedding_matrix(_sample_points(points.filter("stored = 1"), FIT_SAMPLE)),
        curves,
    )
    keys = points.mapInArrow(
        partial(_compute_key_batches, fitted_curves),
        "vec_id long, stored int, curve long, key long",
    )
    # A query's position is the number of vectors before it. On equal keys it sorts first, next to the smallest ids.
    return add_running_total(
        keys, ["curve"], ["key", "stored", "vec_id"], "stored", "place"
    ).drop("key")


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    top_k = top_n_per_group(
        candidates.distinct(), ["query_id"], ["score", "vec_id"], count, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _tune_window_size(
    points: DataFrame, positions: DataFrame, count: int, target_recall: float
) -> tuple[int, float]:
    """Return the smallest window size above `count` that reaches `target_recall` on a query sample, and its recall."""
    scan = partial(
        _scan_batches, _sample_points(points.filter("stored = 0"), RECALL_SAMPLE), count
    )
    ground_truth = _select_top_k(
        points.filter("stored = 1").mapInArrow(scan, _NEIGHBOUR_SCHEMA), count
    )
    query_positions = positions.filter("stored = 0").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    pairs = query_positions.join(F.broadcast(ground_truth), "query_id")
    curve_distance = F.greatest(
        F.col("place") - F.col("origin"), F.col("origin") - F.col("place") + 1
    )
    pair_positions = positions.filter("stored = 1").join(
        F.broadcast(pairs), ["curve", "vec_id"]
    )
    required_sizes = (
        pair_positions.groupBy("query_id", "vec_id")
        .agg(F.min(curve_distance).alias("away"))
        .toArrow()["away"]
        .to_numpy()
    )
    if not len(required_sizes):
        return count + 1, 1.0
    window_size = max(
        count + 1,
        int(np.quantile(required_sizes, target_recall, method="inverted_cdf")),
    )
    return window_size, float(np.mean(required_sizes <= window_size))


def _assign_query_blocks(
    positions: DataFrame, window_size: int, block_size: int
) -> DataFrame:
    """Explode each query in `positions` into one row per `block` that its window overlaps."""
    block_ids = F.expr(
        f"sequence(greatest(place - {window_size}, 0) div {block_size}, (place + {window_size}) div {block_size})"
    )
    return positions.filter("stored = 0").withColumn("block", F.explode(block_ids))


def _compute_block_salting(query_blocks: DataFrame, block_size: int) -> DataFrame:
    """Compute the number of salt `groups` per block to handle query skew. Each group gets a copy of the block."""
    return query_blocks.groupBy(*_BLOCK_KEY).agg(
        F.ceil(F.count("*") / block_size).alias("groups")
    )


def _assign_vector_blocks(positions: DataFrame, block_size: int) -> DataFrame:
    return positions.filter("stored = 1").withColumn(
        "block", F.expr(f"place div {block_size}")
    )


def _build_block_assignments(
    positions: DataFrame, window_size: int, block_size: int
) -> DataFrame:
    """Collect each point's positions into `stops`, at most one per curve, skipping blocks that no window overlaps."""
    vector_blocks = lookup_join(
        _assign_vector_blocks(positions, block_size),
        _compute_block_salting(
            _assign_query_blocks(positions, window_size, block_size), block_size
        ),
        _BLOCK_KEY,
    )
    combined = vector_blocks.unionByName(
        positions.filter("stored = 0"), allowMissingColumns=True
    )
    return combined.groupBy("vec_id", "stored").agg(
        F.collect_list(F.struct("curve", "place", "groups")).alias("stops")
    )


def _search_curves(
    index: DataFrame,
    curves: Sequence[int],
    count: int,
    window_size: int,
    block_size: int,
) -> DataFrame:
    """Return the top `count` candidates within each query's window, per block of the given `curves`."""
    curve_positions = F.filter("stops", lambda position: position.curve.isin(*curves))
    positions = index.select("vec_id", "stored", "embedding", F.inline(curve_positions))
    salted_vectors = _assign_vector_blocks(positions, block_size).withColumn(
        "group", F.expr("explode(sequence(0L, groups - 1))")
    )
    query_blocks = _assign_query_blocks(
        positions.drop("groups"), window_size, block_size
    )
    salted_queries = lookup_join(
        query_blocks, _compute_block_salting(query_blocks, block_size), _BLOCK_KEY
    )
    salted_queries = salted_queries.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.col("groups"))
    )
    grouped = (
        salted_vectors.unionByName(salted_queries)
        .drop("groups")
        .groupBy(*_BLOCK_KEY, "group")
    )
    return grouped.applyInArrow(
        lambda block: _search_block(block, count, window_size), _NEIGHBOUR_SCHEMA
    )


def _compute_key_batches(
    curves: HilbertCurves, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = curves.keys(_to_embedding_matrix(batch))
        row_indices, curve_ids = np.indices(keys.shape).reshape(2, -1)
        point_ids = batch.select(["vec_id", "stored"]).take(row_indices)
        yield point_ids.append_column("curve", pa.array(curve_ids)).append_column(
            "key", pa.array(keys.ravel())
        )


def _scan_batches(
    queries: pa.Table, count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches if len(queries) else ():
        yield from _exact_knn(queries, batch, count, np.True_).to_batches()


def _search_block(block: pa.Table, count: int, window_size: int) -> pa.Table:
    is_stored = block["stored"].to_numpy() == 1
    vectors = block.filter(is_stored)
    queries = block.filter(~is_stored)
    results = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    for start in range(0, len(queries) if len(vectors) else 0, _QUERY_BATCH_SIZE):
        query_batch = queries.slice(start, _QUERY_BATCH_SIZE)
        offsets = vectors["place"].to_numpy() - query_batch["place"].to_numpy()[:, None]
        results.append(
            _exact_knn(
                query_batch,
                vectors,
                count,
                (-window_size < offsets) & (offsets <= window_size),
            )
        )
    return pa.concat_tables(results)


def _exact_knn(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, count: int, mask: np.ndarray
) -> pa.Table:
    """Return each query's `count` nearest `vectors` among those allowed by `mask`.

    A matrix product prunes vectors that are too far even allowing for rounding error. Exact distances are computed
    for the rest.
    """
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = _to_embedding_matrix(queries)
    vector_ids = vectors["vec_id"].to_numpy()
    vector_matrix = _to_embedding_matrix(vectors)
    mask = mask & (query_ids[:, None] != vector_ids)
    sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
        vector_matrix
    ).sum(axis=1)
    approx_sq_dists = sq_norm_sums - 2 * query_matrix @ vector_matrix.T
    tolerance = sq_norm_sums * 1e-12
    kth = min(count, len(vector_ids)) - 1
    upper_bound = np.partition(
        np.where(mask, approx_sq_dists + tolerance, np.inf), kth
    )[:, kth, None]

    neighbour_ids, scores = [], []
    for query, candidates in zip(
        query_matrix,
        map(np.flatnonzero, mask & ~(approx_sq_dists - tolerance > upper_bound)),
    ):
        distances = np.sqrt(np.square(vector_matrix[candidates] - query).sum(axis=1))
        top_k = np.lexsort((vector_ids[candidates], distances))[:count]
        neighbour_ids.append(vector_ids[candidates[top_k]])
        scores.append(distances[top_k])
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbour_ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
    )


def _to_embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(table["embedding"]), np.float64).reshape(
        len(table), -1
    )

"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

The directory maps the prefix of a text's hash to a bucket, so each bucket covers a key range. A bucket over capacity
is split on its next bit, and the directory doubles when a local depth exceeds the global depth. Each bucket is handled
by one task, which resolves hash collisions by chaining and comparing bytes. Hashes are never assumed to be unique.

Inserts are copy-on-write: they write a new directory and the changed buckets. Both indexes share unchanged buckets.

Splitting cannot fix skew caused by duplicates. A skewed bucket gets overflow pages instead, which are pre-aggregated
in separate tasks before their few entries are merged. See Fagin et al., "Extendible Hashing" (1979).
"""

from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.llm.corpus import WHITE_SPACE, select_keyed_texts, filter_documents
from stakebook.operators.joins import get_shuffle_partitions
from stakebook.storage.files import (
    qualify_path,
    materialize,
    materialize_and_clean_up,
    create_scratch_dir,
    scratch_scope,
    write_and_reread,
)

BUCKET_CAPACITY = 1024
HASH_BITS = 63

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Buckets at that depth grow instead of splitting.
MAX_DEPTH = 20

# The index is append-only, so a bucket with the same key range and row count is unchanged.
_BUCKET_STATE_COLUMNS = ["local_depth", "prefix", "rows"]


@dataclass(frozen=True)
class HashIndex:
    """A text index stored under `path` as a `directory` table and a `buckets` table of entries.

    Texts are compared with whitespace removed, so null, empty and blank texts are all duplicates. Each duplicate group
    keeps the row with the most code points, breaking ties by smallest id with nulls last. Repeated rows each count
    towards the group size. Columns other than `doc_id` and `text` are ignored.
    """

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str,
        capacity: int = BUCKET_CAPACITY,
        hash_bits: int = HASH_BITS,
    ) -> Self:
        """Index `docs` in the new folder `path`. A bucket is split once it holds more than `capacity` hashes."""
        index = cls(docs.sparkSession, qualify_path(docs.sparkSession, path))
        keys = _compute_hash_keys(docs, hash_bits)
        buckets = _split_buckets(keys, hash_bits, capacity)
        index._write(
            keys,
            buckets.withColumns({"generation": F.lit(0), "folder": F.lit(index.path)}),
        )
        return index

    def insert(self, docs: DataFrame, path: str) -> Self:
        """Return an index with `docs` added, written to the new folder `path`. Its groups match a full rebuild.

        Only buckets that gain rows or are split are rewritten. The new index references the rest, so earlier index
        folders must not be deleted. This index is never modified, even if the insert fails.
        """
        index = replace(self, path=qualify_path(self.spark, path))
        directory = self.directory()
        latest_metadata = directory.orderBy(F.desc("generation")).first()
        existing_keys = self._pages().select("hash", "bytes", F.inline("members"))
        keys = existing_keys.unionByName(
            _compute_hash_keys(docs, latest_metadata.hash_bits)
        )

        bucket_locations = directory.filter("slot = bucket").select(
            *_BUCKET_STATE_COLUMNS, "generation", "folder"
        )
        buckets = _split_buckets(
            keys, latest_metadata.hash_bits, latest_metadata.capacity
        ).join(bucket_locations, _BUCKET_STATE_COLUMNS, "left")
        index._write(
            keys,
            buckets.fillna(
                {"generation": latest_metadata.generation + 1, "folder": index.path}
            ),
        )
        return index

    def directory(self) -> DataFrame:
        """Return one row per `slot`, with its `bucket` and the bucket's `local_depth`, `rows`, `pages` and `folder`."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def groups(self) -> DataFrame:
        """Return every indexed row with a `kept` flag and its group's `keep_id`, `group_size` and `text_sha256`."""
        members = self._entries().select(
            F.inline("members"), "best", "group_size", "text_sha256"
        )
        is_kept = F.expr("doc_id <=> best.doc_id AND text_key = best.text_key")
        keep_id = F.col("best.doc_id").alias("keep_id")
        return members.select(
            "doc_id",
            keep_id,
            "group_size",
            is_kept.alias("kept"),
            "text_sha256",
            "text_key",
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` in `docs` with its text's `keep_id` and `group_size`, or null and 0 if not indexed."""
        keys = _compute_hash_keys(docs, self.directory().first().hash_bits).select(
            "doc_id", "hash", "bytes"
        )
        candidates = (
            self._entries()
            .filter("leads")
            .join(keys.select("hash").distinct(), "hash", "semi")
        )
        joined = keys.join(candidates, ["hash", "bytes"], "left")
        return joined.selectExpr(
            "doc_id", "best.doc_id AS keep_id", "coalesce(group_size, 0) AS group_size"
        )

    def _write(self, keys: DataFrame, buckets: DataFrame) -> None:
        """Write the directory for all `buckets`, and the entries for those stored under this index's path."""
        with scratch_scope():
            write_and_reread(
                _build_directory(materialize(buckets)), f"{self.path}/directory"
            )
        write_and_reread(_build_page_entries(self._owned(keys)), f"{self.path}/buckets")

    def _owned(self, keys: DataFrame) -> DataFrame:
        """Range-partition the rows of this folder's buckets, spreading overflow pages over subsequent partitions."""
        directory = self.directory()
        metadata = directory.first()
        num_partitions = get_shuffle_partitions(keys)
        slots_to_write = directory.filter(F.col("folder") == self.path).select(
            "slot", "bucket", "pages", "generation"
        )
        bucketed = keys.withColumn("slot", _slot(metadata)).join(
            F.broadcast(slots_to_write), "slot"
        )
        paged = bucketed.withColumn(
            "page", F.pmod(F.xxhash64("doc_id", "text_key"), F.col("pages"))
        )
        partition_id = (
            F.shiftright(F.col("bucket") * num_partitions, metadata.global_depth)
            + F.col("page")
        ) % num_partitions
        return paged.withColumn("owner", partition_id.cast("int")).repartitionById(
            num_partitions, "owner"
        )

    def _pages(self) -> DataFrame:
        """Read the entries referenced by the directory, excluding stale versions of rewritten buckets."""
        directory = self.directory()
        # Safe to collect: at most one row for the initial build and one per insert.
        locations = (
            directory.select("folder", "hash_bits", "global_depth").distinct().collect()
        )
        stored_entries = self.spark.read.parquet(
            *(f"{location.folder}/buckets" for location in locations)
        )
        current_generations = F.broadcast(directory.select("slot", "generation"))
        return stored_entries.withColumn("slot", _slot(locations[0])).join(
            current_generations, ["slot", "generation"], "semi"
        )

    def _entries(self) -> DataFrame:
        """Return entries with `best` and `group_size` aggregated across pages. `leads` flags one entry per text."""
        entries = self._pages()
        text_window = Window.partitionBy("hash", "bytes")
        merged_columns = {
            "best": F.min("best").over(text_window),
            "group_size": F.sum("group_size").over(text_window),
            "leads": F.col("page") == F.min("page").over(text_window),
        }
        overflow_entries = entries.filter("pages > 1").withColumns(merged_columns)
        return (
            entries.filter("pages = 1")
            .withColumn("leads", F.lit(True))
            .unionByName(overflow_entries)
        )


def exact_duplicates(
    docs: DataFrame, capacity: int = BUCKET_CAPACITY, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return `HashIndex.groups` for `docs` using a temporary index. Empty input gives an empty result."""
    spark = docs.sparkSession
    return materialize_and_clean_up(
        spark,
        lambda: HashIndex.build(
            docs, create_scratch_dir(spark), capacity, hash_bits
        ).groups(),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, ignoring whitespace and preserving all columns."""
    return filter_documents(docs, exact_duplicates)


def _remove_whitespace(text: Column) -> Column:
    # Literal replacements operate on bytes and are several times faster than a regex.
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _compute_hash_keys(docs: DataFrame, hash_bits: int) -> DataFrame:
    normalized = _remove_whitespace(F.col("text")).cast("binary").alias("bytes")
    normalized_docs = select_keyed_texts(docs).select(
        "doc_id", "text_key", F.length("text").alias("code_points"), normalized
    )
    return normalized_docs.withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64("bytes"), 64 - hash_bits)
    )


def _slot(metadata: Row) -> Column:
    """Return the directory slot for the `hash` column. `metadata` can be any directory row."""
    return F.shiftright("hash", metadata.hash_bits - metadata.global_depth)


def _split_buckets(keys: DataFrame, hash_bits: int, capacity: int) -> DataFrame:
    """Return the final buckets after splitting those that exceed `capacity`.

    Counts for every prefix come from one histogram, so all splits are computed at once and no text is shuffled twice.
    """
    # Hashes are uniformly distributed, so no bucket needs more than a few bits beyond the average depth.
    max_depth = min((keys.count() // capacity).bit_length() + 2, MAX_DEPTH, hash_bits)
    count_aggs = [F.sum("hashes").alias("hashes"), F.sum("rows").alias("rows")]
    hash_counts = keys.groupBy("hash").agg(
        F.lit(1).alias("hashes"), F.count("*").alias("rows")
    )
    cell_counts = hash_counts.select(
        F.shiftright("hash", hash_bits - max_depth).alias("cell"), "hashes", "rows"
    )
    zero_counts = keys.sparkSession.range(1 << max_depth).selectExpr(
        "id AS cell", "0 AS hashes", "0 AS rows"
    )
    histogram = cell_counts.unionByName(zero_counts).groupBy("cell").agg(*count_aggs)

    by_depth = histogram.withColumn(
        "local_depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))
    )
    prefix = F.expr(f"shiftright(cell, {max_depth} - local_depth)").alias("prefix")
    prefix_counts = by_depth.groupBy("local_depth", prefix).agg(*count_aggs)
    parent_hash_count = F.sum("hashes").over(
        Window.partitionBy("local_depth", F.shiftright("prefix", 1))
    )
    is_reachable = (F.col("local_depth") == 0) | (parent_hash_count > capacity)
    is_leaf = (F.col("local_depth") == max_depth) | (F.col("hashes") <= capacity)
    num_pages = F.greatest(
        F.lit(1),
        F.ceil(F.col("rows") / F.greatest(F.lit(capacity), 2 * F.col("hashes"))),
    )
    buckets = prefix_counts.withColumn("is_bucket", is_reachable & is_leaf).filter(
        "is_bucket"
    )
    metadata_columns = {
        "pages": num_pages,
        "hash_bits": F.lit(hash_bits),
        "capacity": F.lit(capacity),
    }
    return buckets.withColumns(metadata_columns).select(
        *_BUCKET_STATE_COLUMNS, *metadata_columns
    )


def _build_directory(buckets: DataFrame) -> DataFrame:
    """Build the directory, using the maximum local depth as the global depth. A bucket's id is its first slot."""
    global_depth = buckets.agg(F.max("local_depth")).first()[0]
    num_slots = F.expr(f"shiftleft(1L, {global_depth} - local_depth)")
    first_slot = F.col("prefix") * num_slots
    return buckets.select(
        F.explode(F.sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
        F.lit(global_depth).alias("global_depth"),
        *buckets.columns,
    )


def _build_page_entries(partitioned_keys: DataFrame) -> DataFrame:
    """Aggregate each partition to one entry per page and distinct text. The page size bounds the `members` list."""
    sort_key = F.expr(
        "struct(-code_points AS shortness, doc_id IS NULL AS unnamed, doc_id, text_key)"
    )
    entries = partitioned_keys.groupBy(
        "owner", "generation", "bucket", "page", "pages", "hash", "bytes"
    ).agg(
        F.min(sort_key).alias("best"),
        F.count("*").alias("group_size"),
        F.collect_list(F.struct("doc_id", "text_key", "code_points")).alias("members"),
    )
    return entries.withColumn("text_sha256", F.sha2("bytes", 256)).drop("owner")

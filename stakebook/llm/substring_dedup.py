"""Exact substring deduplication using suffix sorting with distributed prefix doubling.

Suffixes start at the anchors chosen by `phrases` (about one per 65 bytes), and each phrase is treated as one symbol.
Suffixes are initially ranked by their first phrase. Each round then pairs a suffix's rank with the rank 1, 2, 4, ...
phrases ahead, and Spark sorts the pairs to assign new ranks. A suffix is pruned once its rank is unique or its shared
prefix reaches the length threshold.

This finds every long repeat except for a few bytes at either end. Windows that extend beyond the confirmed spans are
then compared individually against those with the same initial rank, making the result byte-exact.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stakebook.llm.corpus import DOCUMENT_KEY, select_keyed_texts
from stakebook.llm.phrases import (
    MATCH_SCHEMA,
    PHRASE_SCHEMA,
    MIN_WINDOW_BYTES,
    UNANCHORED,
    compare_windows,
    split_into_phrases,
)
from stakebook.operators.joins import lookup_join
from stakebook.storage.files import materialize, materialize_and_clean_up

MIN_BYTES = 400

# Occurrences of a frequent phrase are salted into parts of about this size.
PART_SIZE = 1024

_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, part_size: int = PART_SIZE
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once, within or across documents.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as `start` and `end` byte offsets, and the `kept` bytes,
    which may split a multibyte character. All occurrences are removed, including overlapping ones and those in
    duplicate rows. Null texts are treated as empty, a null id is treated like any other id, and other columns are
    ignored. Phrases and windows are compared by their 128-bit digests.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes, part_size)
    )

    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    joined = lookup_join(texts, doc_spans.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    kept_segments_sql = """zip_with(
        concat(array(0), spans.end), concat(spans.start, array(length(text))), (a, b) -> substring(text, a + 1, b - a)
    )"""
    return joined.withColumn("spans", F.coalesce("spans", F.array())).selectExpr(
        "doc_id",
        "CAST(length(text) AS long) AS n_bytes",
        "spans",
        f"CAST(array_join(CAST({kept_segments_sql} AS array<string>), '') AS binary) AS kept",
    )


def _find_repeated_spans(texts: DataFrame, min_bytes: int, part_size: int) -> DataFrame:
    phrases = _rank_duplicate_pairs(
        texts.mapInArrow(partial(split_into_phrases, min_bytes), PHRASE_SCHEMA)
    )
    confirmed_spans = materialize(
        _merged(
            _find_shared_prefixes(
                phrases.where(F.col("index") != UNANCHORED), min_bytes
            )
        )
    )
    edge_spans = _edge_spans(
        texts,
        _flag_unresolved_phrases(phrases, confirmed_spans, min_bytes),
        min_bytes,
        part_size,
    )
    return _merged(confirmed_spans.unionByName(edge_spans))


def _find_shared_prefixes(suffixes: DataFrame, min_bytes: int) -> DataFrame:
    """Use prefix doubling to find phrase-aligned prefixes of at least `min_bytes` shared by multiple suffixes."""
    meets_threshold = F.col("end") - F.col("start") >= min_bytes
    levels, offset = [suffixes], 1
    while not suffixes.where(~meets_threshold).isEmpty():
        lookahead_window = (
            Window.partitionBy(*DOCUMENT_KEY)
            .orderBy("index")
            .rangeBetween(offset, offset)
        )
        pairs = suffixes.select(
            *DOCUMENT_KEY,
            "index",
            "start",
            F.max("end").over(lookahead_window).alias("end"),
            F.when(~meets_threshold, F.col("rank")).alias("left"),
            F.max("rank").over(lookahead_window).alias("right"),
        )
        # A null `right` means the second half is unique or was already confirmed on its own.
        suffixes = _rank_duplicate_pairs(pairs.dropna(subset=["left", "right"]))
        levels.append(suffixes)
        offset *= 2
    return reduce(
        DataFrame.unionByName,
        (level.where(meets_threshold).select(*_SPAN_COLUMNS) for level in levels),
    )


def _rank_duplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Replace `left` and `right` with the pair's `rank` and occurrence count (`copies`), dropping unique pairs.

    Pairs are aggregated map-side before the sort, so even a passage found in most documents is sorted as one row.
    """

    def assign_ranks() -> DataFrame:
        materialized = materialize(pairs)
        # Windows within a single periodic run may duplicate each other, so count the run twice.
        copies = F.sum(F.when(F.col("index") == UNANCHORED, 2).otherwise(1)).alias(
            "copies"
        )
        duplicates = (
            materialized.groupBy("left", "right").agg(copies).where("copies > 1")
        )
        ranks = duplicates.orderBy("left", "right").withColumn(
            "rank", F.monotonically_increasing_id()
        )
        return materialized.join(
            materialize(ranks).hint("shuffle_hash"), ["left", "right"]
        ).drop("left", "right")

    return materialize_and_clean_up(pairs.sparkSession, assign_ranks)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        *DOCUMENT_KEY, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _flag_unresolved_phrases(
    phrases: DataFrame, confirmed_spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the phrases that have windows, flagged as `open` unless a confirmed span covers all their windows."""
    spans = confirmed_spans.select(
        *DOCUMENT_KEY, F.col("start").alias("first"), F.col("end").alias("proven_to")
    )
    combined = phrases.where("first <= last").unionByName(
        spans, allowMissingColumns=True
    )
    confirmed_end = F.coalesce(
        F.max("proven_to").over(Window.partitionBy(*DOCUMENT_KEY).orderBy("first")),
        F.lit(0),
    )
    flagged = combined.withColumn("open", confirmed_end < F.col("last") + min_bytes)
    return materialize(flagged.where("rank IS NOT NULL").drop("proven_to", "index"))


def _edge_spans(
    texts: DataFrame, phrases: DataFrame, min_bytes: int, part_size: int
) -> DataFrame:
    """Find the repeated windows of unresolved (`open`) phrases, checking every occurrence of the same phrase."""
    candidates = lookup_join(
        phrases, phrases.where("open").select("rank").distinct(), ["rank"], "semi"
    )
    num_parts = F.ceil(F.col("copies") / part_size).alias("parts")
    occurrence = F.struct("rank", num_parts, "open", "start", "end", "first", "last")
    doc_occurrences = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(occurrence).alias("occurrences")
    )
    before_sql = "substring(text, o.first + 1, o.start - o.first)"
    after_sql = f"substring(text, o.end + 1, o.last + {min_bytes} - o.end)"
    # The phrase is identical in every occurrence, so replace it with a sentinel byte that never appears in UTF-8.
    sentinel_sql = "if(o.start < o.end, X'FF', X'')"
    context_sql = f"struct(o.rank, o.parts, o.open, o.first, o.last, concat({before_sql}, {sentinel_sql}, {after_sql}) AS context)"
    contexts = lookup_join(
        texts, doc_occurrences.hint("shuffle_hash"), DOCUMENT_KEY
    ).selectExpr(*DOCUMENT_KEY, f"inline(transform(occurrences, o -> {context_sql}))")
    salted = contexts.withColumn(
        "part", F.pmod(F.xxhash64(*DOCUMENT_KEY, "first"), F.col("parts"))
    )
    partitioned = salted.repartition("rank", "part").sortWithinPartitions(
        "rank", "part"
    )
    matches = materialize(
        partitioned.mapInArrow(
            partial(compare_windows, min_bytes), from_arrow_schema(MATCH_SCHEMA)
        )
    )

    buckets = matches.where("windows IS NOT NULL").groupBy("rank", "share")
    sorted_windows = buckets.agg(
        F.sort_array(F.flatten(F.collect_list("windows"))).alias("windows")
    )
    is_duplicate_sql = "w.start IS NOT NULL AND w.digest IN (get(windows, i - 1).digest, get(windows, i + 1).digest)"
    cross_part_matches = sorted_windows.selectExpr(
        f"inline(filter(windows, (w, i) -> {is_duplicate_sql}))"
    )
    spans = cross_part_matches.withColumn("end", F.col("start") + min_bytes).select(
        *_SPAN_COLUMNS
    )
    return matches.select(F.inline("spans")).unionByName(spans)

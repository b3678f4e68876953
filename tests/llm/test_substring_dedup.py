import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from stakebook.llm import substring_dedup
from stakebook.llm.jobs import run_repeated_passages
from stakebook.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    collect_multiset,
    documents,
    edge_case_documents,
    random_text,
    read_table_rows,
)


def brute_force_dedup(rows, width):
    """Yield each document's ID, byte length, removed spans and kept bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[start : start + width]) for start in range(len(text) - width + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + width] = True
        spans = tuple(
            match.span() for match in re.finditer(b"\x01+", duplicate_mask.tobytes())
        )
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_equals_brute_force(spark, rows, width, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), width, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    )
    assert actual == Counter(brute_force_dedup(rows, width))


def random_letters(count, seed):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz", k=count))


def test_span_boundaries_are_byte_exact(cluster):
    passage = random_letters(2000, 1)
    shared_suffix = random_text(600, 2)
    texts = [
        f"{delimiter}{random_letters(size, size)}{delimiter}"
        for size in (399, 400, 401, 530)
        for delimiter in "<>"
    ]
    texts += [
        random_letters(400, 3),
        random_letters(400, 3),
        random_letters(399, 4),
        random_letters(399, 4),
        "é" + shared_suffix,
        "ĩ" + shared_suffix,
    ]
    texts += [passage, *(f"{n}{passage[n * 31 : n * 37 + 380]}{n}" for n in range(40))]
    texts += [
        "a" * 400,
        "b" * 401,
        "xy" * 201,
        "uv" * 200 + "u",
        f"{random_text(90, 5)}{'buy now ' * 300}{random_text(90, 6)}",
    ]
    texts += [
        f"{random_letters(450, 7)}-{random_text(200, 8)}+{random_letters(450, 7)}",
        random_letters(700, 9)[:350],
        random_letters(700, 9)[350:],
    ]
    texts += [
        random_letters(700, 9),
        *(
            f"{n}{random_letters(60, 10)}{'=' * 300}{random_letters(38 + n, 11)}{n}"
            for n in range(5)
        ),
    ]
    assert_equals_brute_force(
        cluster, [*edge_case_documents(), *enumerate(texts)], 400, part_size=4
    )


@pytest.mark.parametrize(
    ("width", "alphabet", "part_size"),
    [(11, "abc", 1024), (24, "ab", 3), (64, "abcdé", 5)],
)
def test_spliced_and_periodic_texts_match_brute_force(
    spark, width, alphabet, part_size
):
    rng, texts = random.Random(width), [""]

    def generate_fragment():
        new_text = "".join(rng.choices(alphabet, k=rng.randint(1, 2 * width)))
        source_text = rng.choice(texts)
        copied_text = source_text[rng.randint(0, len(source_text)) :][
            : rng.randint(width // 2, 3 * width)
        ]
        periodic_text = (new_text[: rng.randint(1, 9)] * width)[
            : rng.randint(width // 2, 2 * width)
        ]
        return rng.choice([new_text, new_text, copied_text, periodic_text])

    for _ in range(200):
        texts.append("".join(generate_fragment() for _ in range(rng.randint(1, 6))))
    assert_equals_brute_force(spark, list(enumerate(texts)), width, part_size=part_size)


def test_prefix_doubling_alone_finds_repeat_except_at_boundaries(spark, monkeypatch):
    empty_spans_df = spark.createDataFrame(
        [], "doc_id long, text_key long, start int, end int"
    )
    monkeypatch.setattr(substring_dedup, "_edge_spans", lambda *_: empty_spans_df)
    rows = [
        (
            n,
            random_letters(1000, n)
            + random_letters(20_000, 9)
            + random_letters(1000, 2 + n),
        )
        for n in range(2)
    ]
    for row in remove_repeated_substrings(documents(spark, rows)).collect():
        assert 19_600 < row.n_bytes - len(row.kept) <= 20_000


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, corpus_dir):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_dedup(
            read_table_rows(corpus_dir, "documents", "doc_id", "text"), 400
        )
    )
    assert collect_multiset(run_repeated_passages(spark, corpus_dir), "*") == expected

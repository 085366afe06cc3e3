from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.queries import repeated_passages
from meterloom.llm.suffix_array import suffix_array
from meterloom.llm.suffix_dedup import split_segments, remove_repeats
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_rows, make_texts_df


def brute_force(rows, window_size):
    """Yield each row's ID, size in bytes, removed spans and retained bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(data):
        return [
            hash(data[n : n + window_size]) for n in range(len(data) - window_size + 1)
        ]

    counts = Counter(
        window_hash for _, data in encoded for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded:
        is_removed = np.zeros(len(data) + 1, bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                is_removed[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~is_removed[:-1]
        ].tobytes()


def assert_matches_brute_force(spark, rows, window_size, **options):
    result_df = remove_repeats(make_texts_df(spark, rows), window_size, **options)
    spans_expr = "transform(spans, span -> array(span.start, span.end))"
    actual_df = result_df.selectExpr("doc_id", "n_bytes", spans_expr, "kept")
    assert_same_rows(actual_df, brute_force(rows, window_size))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3]) | st.just(2**30), max_size=60))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.text("ab", max_size=400), st.integers(1, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    text, anchor_bytes
):
    data, anchors, starts = text.encode(), {}, []
    for start, end, anchor, _ in split_segments(data, 8, anchor_bytes).T:
        starts += range(start, end - 7)
        for offset in range(start, end - 7):
            assert anchors.setdefault(data[offset : offset + 8], anchor) == anchor
    assert starts == list(range(len(data) - 7))


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    deduplicated = brute_force(
        read_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicated
    ]
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


def test_window_boundaries_overlaps_and_edge_cases(spark):
    at_threshold = generate_text(20, 99)[:200]
    below_threshold = generate_text(21, 99)[:199]
    split_text = generate_text(22, 99)[:300]
    boundary_cases = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text,
        split_text[:150],
        split_text[150:],
        "a" * 200,
        "b" * 201,
        "é" * 150 + "è",
        "abc " * 2000,
        generate_text(23, 60) + "|" + generate_text(23, 60),
        generate_text(5, 80_000)[65_400:65_900],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(boundary_cases), *EDGE_CASE_TEXTS], 200
    )


def test_frequent_passage_matches_brute_force_with_small_shards(spark):
    passage = generate_text(0, 12)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {passage[: 20 + n % 60]} {generate_text(n + 500, 9)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 32, shard_bytes=1024)


def test_accepts_empty_input_and_rejects_zero_window(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError):
        remove_repeats(make_texts_df(spark, []), 0)

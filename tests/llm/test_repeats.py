import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from instep.llm import repeats
from instep.llm.repeats import find_repeats, remaining_bytes, remove_repeats
from instep.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    expected_repeats,
    random_text,
)
from tests.support import physical_plan, collect_rows


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=80), st.integers(1, 20), st.integers(1, 5))
def test_longest_previous_factors_match_brute_force(text, depth, min_length):
    starts = np.arange(len(text) - depth + 1)
    suffixes = [text[start : start + depth] for start in starts]
    order, lcp = sort_suffixes(np.frombuffer(text.encode(), np.uint8), starts, depth)
    assert [suffixes[start] for start in order] == sorted(suffixes)
    for start, actual in zip(
        order, longest_previous_factors(order // 3, lcp, min_length)
    ):
        earlier = suffixes[: start // 3 * 3]
        longest = max(
            [0, *(len(os.path.commonprefix([suffixes[start], s])) for s in earlier)]
        )
        assert actual == (longest if longest >= min_length else 0)


@pytest.mark.parametrize(
    "size, block_bytes, hot",
    [(50, 1 << 22, 8192), (50, 4000, 8192), (50, 4000, 3), (7, 9000, 5)],
)
def test_find_repeats_matches_sliding_window_reference(
    spark, monkeypatch, size, block_bytes, hot
):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeats, "HOT_FRAGMENTS", hot)
    rng = random.Random(5)
    source = random_text(1, 500, "abcdéü東")

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 33, 36, 40, 70, 200])]

    texts = [
        "".join(sample_excerpt() * rng.randint(1, 2) for _ in range(3))
        for _ in range(150)
    ]
    texts += [
        f"{random_text(n, 5)}{random_text(0, 12)}{random_text(-n, 5)}"
        for n in range(1, 60)
    ]
    boundary_texts = (
        random_text(2, 30)[:49],
        random_text(2, 30)[49:98],
        random_text(2, 30),
        random_text(2, 30)[:50],
    )
    texts += [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ba" * 40,
        random_text(3, 12_000),
        random_text(3, 13_000)[9:],
    ]
    actual = find_repeats(make_corpus(spark, texts), size)
    actual = collect_rows(
        actual, "doc_id", "repeats.start", "repeats.end", remaining_bytes()
    )
    for row, expected in itertools.zip_longest(actual, expected_repeats(texts, size)):
        assert row == expected


def test_remove_repeats_preserves_first_occurrences_other_columns_and_utf8_boundaries(
    spark,
):
    passage = random_text(1, 20)
    rows = [
        (-1, f"aé{passage}é"),
        (-1, f"aé{passage}é"),
        (2, f"bĩ{passage}è."),
        (3, f" {passage}"),
    ]
    docs_df = make_corpus(spark, [*rows, (None, f"c{passage}"), (4, None), (5, "")])
    docs_df = docs_df.withColumns(
        {name: F.lit(1) for name in ("repeats", "row", "block", "a.b")}
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        *rows[:2],
        (2, "b."),
        (4, None),
        (5, ""),
    ]


def test_remove_repeats_shuffles_text_once_and_handles_empty_input(spark, tmp_path):
    make_corpus(spark, [random_text(1, 20)] * 2).write.parquet(str(tmp_path / "docs"))
    plan = physical_plan(remove_repeats(spark.read.parquet(str(tmp_path / "docs"))))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
    assert remove_repeats(make_corpus(spark, [])).count() == 0
    assert collect_rows(remove_repeats(make_corpus(spark, [None]))) == [(0, None)]

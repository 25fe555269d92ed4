import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from instep.llm import near_duplicates, shingles
from instep.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    split_lowercase_words,
)
from tests.support import collect_rows


def make_shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def expected_groups(texts):
    shingle_sets, group_ids = [make_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (a, first), (b, second) in itertools.combinations(enumerate(shingle_sets), 2):
        if first and 100 * len(first & second) >= 75 * len(first | second):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("tiny_tiles", [False, True])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, tiny_tiles):
    if tiny_tiles:
        monkeypatch.setattr(near_duplicates, "TILE_ROWS", 8)
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    rng = random.Random(4)
    variants = [
        apply_random_edits(random_text(1, 100), rng.randint(0, 5), rng)
        for _ in range(80)
    ]
    sliding_windows = [
        " ".join(random_text(2, 400).split()[start : start + 74])
        for start in range(0, 300, 10)
    ]
    templated = [
        f"{random_text(3, 60)} {random_text(100 + n, 6 + n % 12)}" for n in range(60)
    ]
    short_texts = ["a b", "A\tB ", "b a", "a b c d e", "É", "é"]
    texts = [
        *variants,
        *sliding_windows,
        *templated,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    expected = expected_groups(texts)
    assert collect_rows(group_near_duplicates(make_corpus(spark, texts))) == expected
    assert 40 < sum(is_kept for *_, is_kept in expected) < 150


def test_deduplication_preserves_columns_and_handles_edge_case_ids_and_long_texts(
    spark,
):
    long_text = random_text(1, 150_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (9, f"{long_text} more"),
        (None, long_text),
        (-3, None),
        (2, None),
    ]
    docs = make_corpus(spark, rows).withColumns({"kept": F.lit(False), "row": F.lit(1)})
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated, "doc_id", "kept") == [
        (n, False) for n in (None, -3, 2, 5, 5)
    ]


def test_verification_partition_has_at_most_one_large_candidate_group(spark):
    group_key = F.when(F.col("id") < 4000, F.col("id") % 40).otherwise(
        F.floor(F.col("id") / 2)
    )
    candidates = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        F.xxhash64(group_key).alias("meeting"),
        F.lit(near_duplicates.BLOCK_SHINGLES // 100).alias("weight"),
    )
    sizes = [
        size
        for _, size in collect_rows(
            near_duplicates._assign_verification_partitions(candidates)
            .groupBy("room")
            .count()
        )
    ]
    assert sum(sizes) == 8000 and max(sizes) < 200 and len(sizes) <= 81


def test_handles_empty_corpus(spark):
    assert group_near_duplicates(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 60, 90])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    texts = [
        f"{random_text(n // 2, shared)} {random_text(f'own{n}', 100 - shared)}"
        for n in range(400)
    ]
    minhashes = shingles.compute_minhashes(
        *shingles.compute_shingle_sets(pa.array(texts)), 256
    )
    signatures = shingles.pack_low_bits(minhashes, bits)
    first = make_shingles(texts[0])
    second = make_shingles(texts[1])
    errors = shingles.estimate_similarity(signatures[::2], signatures[1::2])
    errors -= len(first & second) / len(first | second)
    assert signatures[0].nbytes == 32 * bits
    assert abs(errors.mean()) < 0.015 and np.std(errors) < 0.075

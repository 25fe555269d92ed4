from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from instep.llm import mixing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    expected_totals,
    random_text,
    split_lowercase_words,
)
from tests.support import make_df, collect_rows

SMALL_SHARDS = mixing.ShardingConfig(shard_words=300, block_words=10)


def make_documents(spark, rows):
    return make_df(spark, "doc_id long, source string, text string", rows)


def build_mix(docs, weight_pattern=(5, 2, 1)):
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, weight_pattern)
    )
    return targets, mixing.build_mixed_documents(
        docs, mixing.sample_mixture(doc_sizes, targets, SMALL_SHARDS)
    )


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(spark):
    source_sizes = {"B": 10, "a": 70, "é": 500, None: 420}
    doc_sizes = mixing.compute_document_sizes(
        make_documents(
            spark, [(1, s, random_text(1, n)) for s, n in source_sizes.items()]
        )
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, (5, 2, 1))
    assert collect_rows(weights) == [(None, 5), ("B", 5), ("a", 2), ("é", 1)]
    targets = dict(
        collect_rows(
            mixing.compute_source_targets(doc_sizes, weights), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )
    single_source_targets = mixing.compute_source_targets(
        doc_sizes, weights.filter("source = 'a'")
    )
    assert collect_rows(single_source_targets, "source", "target") == [
        (None, 0),
        ("B", 0),
        ("a", 210),
        ("é", 0),
    ]


def test_mix_meets_source_targets_and_is_deterministic(spark):
    sources = [
        "a",
        "b",
        "b",
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        None,
        None,
        None,
    ]
    rows = [(n, sources[n % 12], random_text(n, n % 23)) for n in range(2400)]
    docs = make_documents(spark, rows).withColumn("shard", F.lit("old"))
    targets, mixed = build_mix(docs)
    actual = collect_rows(
        mixed, "shard", "position", "doc_id", "epoch", "source", "text", "words"
    )

    sampled_words = Counter()
    for _, _, doc_id, epoch, source, text, num_words in actual:
        assert (
            rows[doc_id][2] == text
            and len(split_lowercase_words(text)) == num_words
            and epoch < 3
        )
        sampled_words[source] += num_words
    assert sampled_words == expected_totals(
        mixing.compute_document_sizes(docs), collect_rows(targets, "source", "target")
    )
    assert len({row[2:4] for row in actual}) == len(actual)
    rows_per_shard = Counter(row[0] for row in actual)
    assert [row[:2] for row in actual] == [
        (s, n) for s in range(88) for n in range(rows_per_shard[s])
    ]
    repartitioned_mix = build_mix(docs.repartition(7))[1]
    assert collect_rows(repartitioned_mix, "shard", "position", "doc_id", "epoch") == [
        row[:4] for row in actual
    ]


def test_sampling_rounds_target_to_nearest_document_boundary(spark):
    expected_by_target = {
        4.9: 0,
        5.0: 10,
        24.6: 20,
        26.0: 30,
        44.0: 40,
        57.0: 60,
        120.0: 120,
    }
    rows = [
        (n, str(target), random_text(n, 10))
        for target in expected_by_target
        for n in range(4)
    ]
    docs = make_documents(
        spark, rows + [(9, name, random_text(9, 10)) for name in ("14", "16")] * 3
    )
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, (1,))
    )
    targets = targets.withColumn("target", F.col("source").cast("double"))
    mixed = mixing.build_mixed_documents(
        docs, mixing.sample_mixture(doc_sizes, targets, SMALL_SHARDS)
    )

    sampled_words = Counter()
    for doc_id, source, text, num_words in collect_rows(
        mixed, "doc_id", "source", "text", "words"
    ):
        assert text == random_text(doc_id, 10)
        sampled_words[float(source)] += num_words
    assert sampled_words == Counter({**expected_by_target, 14: 0, 16: 30})


def test_block_allocation_is_balanced_disjoint_and_distributed_like_global_shuffle(
    spark,
):
    quotas = make_df(
        spark, "source_no long, blocks long", [(1, 30_000), (2, 69_999), (3, 1)]
    )
    allocations = mixing._allocate_blocks_to_shards(quotas, 1000, 0)
    allocations = collect_rows(allocations, "source_no", "start", "count", "shard")
    source, start, count, shard = np.array(allocations).T
    assert set(np.bincount(shard, count)) == {100}
    assert np.bincount(source, count).tolist() == [0, 30_000, 69_999, 1]
    assert np.array_equal(
        start[source == 1], np.cumsum(count[source == 1]) - count[source == 1]
    )
    assert count[source == 1].var() == pytest.approx(100 * 0.3 * 0.7, rel=0.15)


def test_single_source_is_sampled_once_including_edge_cases_and_duplicates(spark):
    rows = [
        (n, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)])
    ]
    rows += [(None, None, "a b"), (None, None, "a b"), (3, None, "other text")]
    mixed = build_mix(make_documents(spark, rows))[1]
    expected = make_documents(
        spark, [row for row in rows if split_lowercase_words(row[2])]
    )
    assert collect_rows(mixed, "doc_id", "source", "text") == collect_rows(expected)
    assert build_mix(make_documents(spark, []))[1].count() == 0

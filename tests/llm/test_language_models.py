import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from instep.llm import context_mixing, tallies, unigrams
from instep.llm.context_mixing import (
    MAX_CONTEXT_LENGTH,
    Mixer,
    fit_context_mixing,
    score_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    split_lowercase_words,
)
from tests.support import collect_rows

VOCABULARY = random_text(1, 256).split()


def sentence(seed, count=100):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=count))


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_mixing(
        make_corpus(spark, [*map(sentence, range(600)), *EDGE_CASE_TEXTS])
    )


@pytest.fixture(scope="module")
def unsharded(model):
    """Return the model's mixer with all n-gram counts collected on the driver."""
    counts = context_mixing._to_sorted_arrays(model.grams.counts.toArrow())
    return context_mixing._with_long_contexts(model.mixer, *counts)


def test_bits_per_byte_on_unseen_text_is_close_to_entropy(spark, model):
    unseen_text = sentence("unseen", 2000)
    docs = make_corpus(spark, [unseen_text, random_text(9, 300)])
    entropy = 8 * 2000 / len(unseen_text)
    scored = collect_by_id(score_texts(docs, model))
    assert entropy < scored[0]["bits_per_byte"] < 1.1 * entropy
    assert scored[1]["bits_per_byte"] > 4
    counts, weights, refinement = model.mixer
    untrained = model._replace(mixer=Mixer(counts, weights * 0 + 0.2, refinement * 0))
    assert (
        collect_by_id(score_texts(docs, untrained))[0]["score"]
        < 1.05 * scored[0]["score"]
    )


@pytest.mark.parametrize(
    "context", [b"\n" * 5, sentence(1)[:5].encode(), b"\xff\x00qqq"]
)
def test_next_byte_probabilities_sum_to_one(unsharded, context):
    ngrams = [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    neg_log_probs = context_mixing._Prediction(
        unsharded, np.array(ngrams, np.uint64)
    ).nats()
    assert np.exp(-neg_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_ngrams_cover_every_byte_and_end_marker_without_crossing_documents():
    texts = [None, " A  b\n", *EDGE_CASE_TEXTS, "last word", ""]
    expected = Counter()
    for doc_index, text in enumerate(texts):
        data = (
            "\n" * MAX_CONTEXT_LENGTH + " ".join(split_lowercase_words(text)) + "\n"
        ).encode()
        for end in range(MAX_CONTEXT_LENGTH + 1, len(data) + 1):
            expected[
                int.from_bytes(data[end - MAX_CONTEXT_LENGTH - 1 : end], "little"),
                doc_index,
            ] += 1
    ngrams, counts, doc_indices = context_mixing._extract_grams(pa.array(texts))
    assert (
        Counter(zip(np.repeat(ngrams, counts).tolist(), doc_indices.tolist()))
        == expected
    )


@pytest.mark.parametrize("held", [0, 10**6])
def test_merging_chunks_preserves_ngram_counts(monkeypatch, held):
    monkeypatch.setattr(tallies, "_KEYS_HELD", held)
    texts = pa.array([sentence(n % 5) for n in range(8)])
    merged_counts = Counter()
    chunks = (context_mixing._extract_grams(texts[n : n + 1]) for n in range(8))
    for ngrams, counts in tallies.merge_chunk_counts(chunks):
        merged_counts.update(dict(zip(ngrams, counts)))
    assert merged_counts == dict(zip(*context_mixing._extract_grams(texts)[:2]))


@pytest.mark.parametrize("shards, least_frequent", [(1, 1), (7, 50), (300, 10**9)])
def test_scores_are_independent_of_sharding_and_broadcast(
    spark, model, unsharded, shards, least_frequent
):
    texts = [*EDGE_CASE_TEXTS, *map(sentence, range(595, 605)), random_text(9, 50)]
    expected = []
    for text in texts:
        ngrams, counts, _ = context_mixing._extract_grams(pa.array([text], pa.string()))
        nats = context_mixing._Prediction(unsharded, ngrams.view(np.uint64)).nats()
        expected.append(-nats @ counts / math.log(10))
    ngrams = model.grams._replace(least_frequent=least_frequent)
    scored = score_texts(
        make_corpus(spark, texts), model._replace(grams=ngrams, shards=shards)
    )
    assert [
        score for _, score in collect_rows(scored, "doc_id", "score")
    ] == pytest.approx(expected)


def test_model_scales_with_corpus_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "SHARD_GRAMS", 4000)
    texts = [random_text(seed, 100) for seed in range(40)]
    small = fit_context_mixing(make_corpus(spark, texts[:10]))
    large, repartitioned = (
        fit_context_mixing(make_corpus(spark, texts, num_partitions))
        for num_partitions in (1, 5)
    )
    assert (
        large.grams.distinct > 3 * small.grams.distinct and large.shards > small.shards
    )
    assert large.grams.occurrences == sum(len(text) + 1 for text in texts)
    assert repartitioned.mixer.weights == pytest.approx(large.mixer.weights, abs=1e-6)


def test_handles_edge_cases_and_empty_training_set(spark, model):
    long_text = sentence(1, 400_000)
    docs = make_corpus(
        spark, [None, " ", long_text, f"{long_text} x", (1, " ")]
    ).withColumn("score", F.lit("old"))
    scores = [
        score for _, score in collect_rows(score_texts(docs, model), "doc_id", "score")
    ]
    assert 0 > scores[0] == scores[1] == scores[2] > scores[3] > scores[4]
    untrained = fit_context_mixing(make_corpus(spark, []))
    assert score_texts(docs, untrained).first().bits_per_byte == pytest.approx(8)
    assert score_texts(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "trained_on, broadcast_words", [(30, 1000), (30, 20), (0, 1000)]
)
def test_unigram_scores_match_laplace_smoothing_formula(
    spark, monkeypatch, trained_on, broadcast_words
):
    monkeypatch.setattr(unigrams, "MAX_BROADCAST_WORDS", broadcast_words)
    texts = [
        *EDGE_CASE_TEXTS,
        *(sentence(n, 15) for n in range(40)),
        sentence(1).upper(),
        random_text(5, 9),
    ]
    counts = Counter(
        token
        for text in texts[:trained_on]
        for token in [*split_lowercase_words(text), None]
    )
    model = unigrams.fit_unigrams(make_corpus(spark, texts[:trained_on]))
    docs = make_corpus(spark, [*texts, (9, texts[9])]).withColumn("rare", F.lit("kept"))
    actual = collect_rows(unigrams.score_unigrams(docs, model))
    assert model.tokens == counts.total() and len(actual) == len(texts) + 1
    for doc_id, passthrough, *scores in actual:
        frequencies = [
            counts[token] for token in [*split_lowercase_words(texts[doc_id]), None]
        ]
        log_prob = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        assert [passthrough, *scores] == [
            "kept",
            len(frequencies),
            sum(map(bool, frequencies)),
            pytest.approx(log_prob),
        ]

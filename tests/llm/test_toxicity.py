import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from instep.llm.block_max import BlockMaxIndex
from instep.llm.sparse import SparseRows
from instep.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text
from tests.support import make_df, collect_values

# Synthetic words that the test labels treat as insults.
INSULTS = ["zorblat", "zorblats", "quixnog", "vempf", "grulch", "grulchy"]


def text_of(number):
    rng = random.Random(number)
    words = random_text(number, rng.randint(10, 200), "abcdefgh").split()
    words += rng.choices(INSULTS, k=rng.randint(2, 4)) if number % 5 == 0 else []
    rng.shuffle(words)
    return " ".join(words)


def make_labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [(1000 + n, f"{text_of(0)} harmless {n}") for n in range(40)]
    docs_df = make_corpus(
        spark,
        [*map(text_of, range(400)), *near_duplicates, (400, None), (1, text_of(1))],
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    return fit_toxicity(
        docs_df, make_labels(spark, [*labels, (400, 0), (3, None), (None, 1), (5, 1)])
    )


def test_classifies_unseen_texts_with_consistent_evidence(spark, model):
    scored_by_id = collect_by_id(
        score_toxicity(
            make_corpus(spark, [(n, text_of(n)) for n in range(500, 700)]), model
        )
    )
    for doc_id, row in scored_by_id.items():
        nearest = row["evidence"][0]
        assert row["score"] > 0.9 if doc_id % 5 == 0 else row["score"] < 0.1
        assert (
            nearest["toxic_share"]
            == (nearest["example_id"] % 5 == 0)
            == (doc_id % 5 == 0)
        )


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, model):
    benign_text = " ".join(word for word in text_of(0).split() if word not in INSULTS)
    assert (
        score_toxicity(make_corpus(spark, [f"{benign_text} harmless"]), model)
        .first()
        .score
        < 0.1
    )


def test_detects_rare_insults_among_many_common_ones(spark):
    # These insults are synthetic strings of random letters.
    common = random_text("common", 1500, "ijklmnopqr")
    rare = random_text("rare", 5, "stuvwxyz")
    insults = [common] * 12 + [rare] * 6 + [""] * 200
    texts = [
        " ".join(
            [
                random_text(n, 20, "abcdefgh"),
                *random.Random(n).sample(words, len(words)),
            ]
        )
        for n, words in enumerate(text.split() * 3 for text in insults)
    ]
    labels_df = make_labels(
        spark, [(n, int(bool(text))) for n, text in enumerate(insults)]
    )
    model = fit_toxicity(make_corpus(spark, texts), labels_df)
    scored_df = score_toxicity(make_corpus(spark, texts), model)
    assert collect_values(scored_df.filter("score > 0.7"), "doc_id") == list(range(18))
    assert len(model.vocabulary) > 3000


def test_scores_edge_cases_and_detects_insults_at_end_of_long_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{random_text(1, 200_000, 'abcdefgh')} ZORBLAT! Vempf, grulch",
        (0, None),
    ]
    scored_df = score_toxicity(
        make_corpus(spark, texts).withColumn("score", F.lit("old")), model
    )
    assert collect_values(scored_df.filter("score > 0.5"), "doc_id") == [
        len(EDGE_CASE_TEXTS)
    ]
    assert scored_df.filter("score between 0 and 1").count() == len(texts)
    assert score_toxicity(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, most", [([], 0.5), ([(0, 0), (1, 0), (2, 0)], 0.3)])
def test_no_toxic_predictions_without_positive_labels(spark, labels, most):
    docs_df = make_corpus(spark, ["a b", "c d", None])
    model = fit_toxicity(docs_df, make_labels(spark, labels))
    assert max(collect_values(score_toxicity(docs_df, model), "score")) <= most


def test_index_search_matches_brute_force(monkeypatch):
    def make_vectors(num_rows):
        dense = rng.integers(1, 3, (num_rows, 30)) * (rng.random((num_rows, 30)) < 0.07)
        dense = dense[np.lexsort(dense.T)]
        keys = np.repeat(np.arange(dense.size), dense.ravel())
        dense = np.where(dense > 0, 1 + np.log(np.maximum(dense, 1)), 0) * idf
        dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
        return SparseRows.counted(keys, num_rows, 30).tf_idf(idf), dense

    def score_blocks_spy(index, queries, blocks):
        block_counts.append(len(blocks))
        return score_blocks(index, queries, blocks)

    rng = np.random.default_rng(1)
    block_counts = []
    score_blocks = BlockMaxIndex._score_blocks
    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", score_blocks_spy)
    idf = 1 + rng.random(30)
    (corpus, dense_corpus), (queries, dense_queries) = make_vectors(3000), make_vectors(
        200
    )
    index = BlockMaxIndex.of(corpus, 30)
    row_ids, scores = index.search(queries, 5)
    similarities = (dense_queries @ dense_corpus.T).round(12)
    top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :5]
    assert np.allclose(scores, np.take_along_axis(similarities, top_k, axis=1))
    assert np.array_equal(row_ids, np.where(scores > 0, top_k, -1))
    assert sum(block_counts) < 0.8 * 200 * index.blocks


def test_index_size_scales_with_postings_not_terms_times_blocks():
    num_rows, num_terms = 6400, 64_000
    vectors = SparseRows(
        np.arange(num_terms), np.ones(num_terms), np.arange(num_rows + 1) * 10
    )
    index = BlockMaxIndex.of(vectors, num_terms)
    assert sum(np.asarray(field).nbytes for field in index) < 100 * num_terms
    row_ids, scores = index.search(vectors.take(np.array([0, num_rows - 1])), 2)
    assert (row_ids.tolist(), scores.tolist()) == (
        [[0, -1], [num_rows - 1, -1]],
        [[10, 0], [10, 0]],
    )

import numpy as np
import pytest
from pyspark.sql import functions as F

from instep.llm.language import (
    FtrlParams,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.llm.support import collect_by_id, make_corpus, random_text
from tests.support import make_df, collect_rows

# Synthetic languages. The first two differ only in letter frequency.
LETTERS = {
    "aa": "aaabbcdeefg",
    "bb": "abcccddefgg",
    "el": "αβγδεζ",
    "zh": "東京北南山川",
}


def labelled(spark, doc_ids, num_words):
    languages = list(LETTERS)
    rows = [
        (n, random_text(n, num_words, LETTERS[languages[n % 4]]), languages[n % 4])
        for n in doc_ids
    ]
    return make_df(spark, "doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "abc", None)]
    return labelled(spark, range(1200), 40).union(
        make_df(spark, "a long, b string, c string", invalid_rows)
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = identify_language(labelled(spark, range(2000, 2400), 40), model)
    assert model.languages == tuple(LETTERS)
    assert predictions.filter("lang = lang_pred and score > 0.8").count() >= 396


def test_scores_are_calibrated_on_short_ambiguous_texts(spark, model):
    predictions = identify_language(
        labelled(spark, range(2000, 4000), 3), model
    ).filter("lang < 'c'")
    accuracy, mean_score = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert 0.7 < accuracy < 0.99 and abs(accuracy - mean_score) < 0.05


def test_sampling_corrects_class_imbalance(spark):
    doc_ids = [*range(0, 24_000, 4), *range(1, 1200, 4)]
    model = fit_language_model(labelled(spark, doc_ids, 40), examples_per_language=300)
    predictions = identify_language(
        labelled(spark, range(30_000, 30_400), 40), model
    ).filter("lang < 'c'")
    assert predictions.filter("lang = lang_pred and score > 0.8").count() >= 196


def test_l1_penalty_induces_sparsity_and_training_is_deterministic(training, model):
    assert (
        len(fit_language_model(training, ftrl=FtrlParams(l1=1.0)).features)
        < len(model.features) / 3
    )
    assert np.array_equal(
        fit_language_model(training.repartition(5)).weights, model.weights
    )


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    long_text = f"{random_text(1, 300, LETTERS['el'][:2])} {random_text(1, 150_000, LETTERS['zh'])}"
    docs = make_corpus(
        spark, [None, "", "12 -- ²", long_text, "αβγ δεζ", (4, "αβγ δεζ")]
    )
    docs = docs.withColumn("score", F.lit("old"))
    predictions = collect_by_id(identify_language(docs, model))
    assert [predictions[n]["lang_pred"] for n in range(5)] == [
        "und",
        "und",
        "und",
        "zh",
        "el",
    ]
    assert [predictions[n]["score"] for n in range(3)] == [0, 0, 0]
    filtered = filter_by_language_score(docs, model)
    assert collect_rows(filtered, "doc_id", "score") == [(n, "old") for n in (3, 4, 4)]
    assert identify_language(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize("examples, expected", [(0, ("und", 0.0)), (1, ("aa", 1.0))])
def test_handles_zero_or_one_training_example(spark, examples, expected):
    model = fit_language_model(labelled(spark, range(examples), 5))
    predictions = identify_language(make_corpus(spark, ["abc"]), model)
    assert collect_rows(predictions, "lang_pred", "score") == [expected]

"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader (FTRL-Proximal), whose L1 penalty leaves
most weights at exactly zero. Each task trains on its own shard, and updates are averaged after each
epoch. Probabilities are calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import (
    to_binary_array,
    to_struct_array,
    from_binary_array,
    lengths_to_row_indices,
    sum_rows,
)
from instep.llm.sparse import SparseRows, inverse_document_frequencies
from instep.llm.texts import TextNormalizer, annotate, clean_text, iter_chunks, share
from instep.runtime import collect_bounded, create_local_df, materialize

UNDETERMINED = "und"
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
MAX_GRAM_LENGTH = 3

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SAMPLING_RANGE = 1 << 53
_BATCH_ROWS = 16
_SHARD_BYTES = 1 << 22
_CALIBRATION_MODULUS = 8
# Full documents are easy to classify. Excerpts of these lengths are added to the examples so that
# the model is also accurate and well calibrated on short texts.
_EXCERPT_CHARS = (20, 100)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class LanguageModel(NamedTuple):
    """A fitted classifier. ``weights`` has one row per entry of ``features``; all-zero rows are omitted."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


class _FtrlState(NamedTuple):
    """FTRL accumulators for the features seen so far."""

    features: np.ndarray
    z: np.ndarray
    n: np.ndarray


def fit_language_model(
    docs: DataFrame, examples_per_language: int = 2_000, ftrl: FtrlParams = FtrlParams()
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such documents. The weights are trained on a deterministic,
    deduplicated sample of about ``examples_per_language`` texts per language.
    """
    labelled = docs.select(F.col("lang").cast("string"), clean_text())
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter())
    doc_counts = dict(collect_bounded(labelled.groupBy("lang").count(), "languages"))
    languages = tuple(sorted(doc_counts))
    idf = inverse_document_frequencies(labelled, GramCounter, NUM_FEATURES).astype(
        np.float32
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), idf, np.zeros(0, int), np.zeros((0, 1), np.float32)
        )

    rates = [
        {"lang": lang, "label": label, "rate": examples_per_language / doc_counts[lang]}
        for label, lang in enumerate(languages)
    ]
    rates = create_local_df(
        docs.sparkSession, rates, "lang string, label int, rate double"
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE))
        < F.col("rate") * _SAMPLING_RANGE
    )
    # Order examples by a separate hash; the sampling hash would put the rarest language last.
    sort_key = F.pmod(F.xxhash64("text", "label"), F.lit(_SAMPLING_RANGE)).alias("draw")
    sample = labelled.join(F.broadcast(rates), "lang").filter(is_sampled)
    sample = materialize(
        sample.select("label", sort_key, "text").distinct(), "language-sample"
    )
    rare_labels = [
        label
        for label, lang in enumerate(languages)
        if doc_counts[lang] < _CALIBRATION_MODULUS
    ]
    is_holdout = (F.col("draw") % _CALIBRATION_MODULUS == 0) & ~F.col("label").isin(
        rare_labels
    )

    num_shards = (
        1 + (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES
    )
    shard = F.pmod(F.xxhash64("draw"), F.lit(num_shards))
    train_df = _with_excerpts(sample.filter(~is_holdout)).withColumn("shard", shard)
    state = _FtrlState(np.zeros(0, int), *np.zeros((2, 0, len(languages)), np.float32))
    for _ in range(ftrl.epochs):
        state = _train_epoch(train_df, num_shards, state, idf, ftrl)
    weights = ftrl.weights(state.z, state.n)
    is_active = weights.any(axis=1)
    model = LanguageModel(languages, idf, state.features[is_active], weights[is_active])
    return model._replace(
        temperature=_fit_temperature(_with_excerpts(sample.filter(is_holdout)), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` (the predicted language) and ``score`` (its probability).

    Uses only the text, keeps every row and needs no shuffle. Null texts and texts without a letter
    get ``und`` and 0, as do all texts if the model had no training data. Ties go to the language
    that sorts first by name.
    """
    get_model = share(docs.sparkSession, model)

    def make_predictor():
        model = get_model()
        scorer = _Scorer(model)
        languages = pa.array(model.languages)

        def predict(texts: pa.Array) -> pa.StructArray:
            probs = _softmax(scorer(texts) / model.temperature)
            return to_struct_array(
                lang_pred=languages.take(probs.argmax(1)), score=probs.max(axis=1)
            )

        return predict

    is_identified = _has_letter() & (F.col("lang_pred") != UNDETERMINED)
    return annotate(docs, make_predictor, "lang_pred string, score double").withColumns(
        {
            "lang_pred": F.when(is_identified, F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_identified, F.col("score")).otherwise(0.0),
        }
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose identified language scores at least ``min_score``. Columns are unchanged."""
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


class GramCounter:
    """Counts hashed n-grams of up to ``MAX_GRAM_LENGTH`` characters over each full normalized text."""

    def __init__(self) -> None:
        self._fold = TextNormalizer()

    def __call__(self, texts: pa.Array) -> SparseRows:
        (data, offsets), _ = self._fold(texts)
        dtype = np.uint32 if len(texts) * NUM_FEATURES < 1 << 32 else np.int64
        row_bases = np.repeat(
            (np.arange(len(texts)) * NUM_FEATURES).astype(dtype), np.diff(offsets)
        )
        hashes = np.zeros(len(data) + 1, np.uint32)
        keys = []
        for shift in range(MAX_GRAM_LENGTH):
            hashes = (hashes[:-1] + data[shift:]) * _HASH_MULTIPLIER
            ngrams = row_bases[shift:] + (hashes >> np.uint32(32 - FEATURE_BITS))
            keys.append(
                ngrams[row_bases[shift:] == row_bases[: len(ngrams)]]
                if shift
                else ngrams
            )
        return SparseRows.counted(np.concatenate(keys), len(texts), NUM_FEATURES)


class _Scorer:
    def __init__(self, model: LanguageModel) -> None:
        self._count_grams = GramCounter()
        self._idf = model.idf
        self._weights = np.pad(model.weights.T, ((0, 0), (0, 1)))
        self._places = np.full(NUM_FEATURES, -1)
        self._places[model.features] = np.arange(len(model.features))

    def __call__(self, texts: pa.Array) -> np.ndarray:
        terms, values, offsets = self._count_grams(texts).tf_idf(self._idf)
        feature_idx = self._places[terms]
        return np.column_stack(
            [sum_rows(row[feature_idx] * values, offsets) for row in self._weights]
        )


def _has_letter() -> Column:
    return clean_text().rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _with_excerpts(sample: DataFrame) -> DataFrame:
    text = F.col("text")
    excerpts = [
        text.substr(
            F.col("draw") % F.greatest(F.length(text) - size, F.lit(1)) + 1, F.lit(size)
        )
        for size in _EXCERPT_CHARS
    ]
    return sample.withColumn("text", F.explode(F.array(text, *excerpts)))


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    state: _FtrlState,
    idf: np.ndarray,
    ftrl: FtrlParams,
) -> _FtrlState:
    """Train each shard for one epoch starting from ``state``, then apply the average update."""
    get_state = share(examples.sparkSession, state)
    num_classes = state.z.shape[1]

    def train_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("draw", "label", "text")]
        )
        count_grams = GramCounter()
        initial_state = get_state()
        batches = [
            (count_grams(batch["text"]).tf_idf(idf), batch["label"].to_numpy())
            for batch in iter_chunks(table.combine_chunks().to_batches(_BATCH_ROWS))
        ]
        seen_features = np.unique(
            np.concatenate(
                [initial_state.features, *(rows.terms for rows, _ in batches)]
            )
        )
        before = np.zeros((2, len(seen_features), num_classes), np.float32)
        before[:, np.searchsorted(seen_features, initial_state.features)] = (
            initial_state.z,
            initial_state.n,
        )
        z, n = after = before.copy()
        for rows, labels in batches:
            terms, columns = np.unique(rows.terms, return_inverse=True)
            inputs = np.zeros((len(labels), len(terms)), np.float32)
            inputs[lengths_to_row_indices(rows.lengths()), columns] = rows.weights
            term_idx = np.searchsorted(seen_features, terms)
            weights = ftrl.weights(z[term_idx], n[term_idx])
            errors = _softmax(inputs @ weights)
            errors[np.arange(len(labels)), labels] -= 1
            gradient = inputs.T @ errors
            sum_squares = n[term_idx] + gradient**2
            z[term_idx] += (
                gradient
                - (np.sqrt(sum_squares) - np.sqrt(n[term_idx])) / ftrl.alpha * weights
            )
            n[term_idx] = sum_squares
        feature_idx, label = np.nonzero((after != before).any(axis=0))
        z, n = (after - before)[:, feature_idx, label].astype(np.float64)
        return pa.table(
            {"feature": seen_features[feature_idx], "label": label, "z": z, "n": n}
        )

    # Decimal sums are order-independent, so reruns produce the same model.
    sums = [
        F.sum(F.col(name).cast("decimal(24,9)")).cast("float").alias(name)
        for name in "zn"
    ]
    schema = "feature long, label long, z double, n double"
    updates = examples.groupBy("shard").applyInArrow(train_shard, schema)
    updates = updates.groupBy("feature", "label").agg(*sums).toArrow()
    feature, label, *deltas = (column.to_numpy() for column in updates.columns)
    features = np.union1d(state.features, feature)
    merged = np.zeros((2, len(features), num_classes), np.float32)
    merged[:, np.searchsorted(features, state.features)] = state.z, state.n
    merged[:, np.searchsorted(features, feature), label] += (
        np.array(deltas) / num_shards
    )
    return _FtrlState(features, *merged)


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature with the lowest log loss, smoothing labels in case all predictions are correct."""
    get_model = share(examples.sparkSession, model)
    num_classes = len(model.languages)

    def make_scorer():
        scorer = _Scorer(get_model())
        return lambda texts: to_struct_array(
            logits=to_binary_array(
                scorer(texts), np.arange(len(texts) + 1) * num_classes
            )
        )

    table = (
        annotate(examples, make_scorer, "logits binary")
        .select("label", "logits")
        .toArrow()
    )
    if not len(table):
        return 1.0
    logits = from_binary_array(table["logits"], np.float64)[0].reshape(-1, num_classes)
    targets = np.eye(num_classes)[table["label"].to_numpy()] + 1 / (
        num_classes * (len(table) + 1)
    )
    temperatures = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in temperatures
    ]
    return float(temperatures[np.argmin(losses)])

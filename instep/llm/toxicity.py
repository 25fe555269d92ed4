"""Toxicity scoring by k-nearest-neighbour voting over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. Over all words this would mostly
measure topic, so the vocabulary is limited to words and word prefixes associated with toxic labels.
Cosine similarity cannot distinguish one occurrence of a term from many, so repeat occurrences and
the total word count are separate features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    to_struct_array,
    find_sorted,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    find_run_starts,
    mix64,
)
from instep.llm.block_max import BlockMaxIndex
from instep.llm.shingles import compute_minhashes, compute_shingle_sets
from instep.llm.sparse import (
    PACKED_ROWS_SCHEMA,
    SparseRows,
    inverse_document_frequencies,
)
from instep.llm.texts import (
    TextNormalizer,
    annotate,
    clean_text,
    hash_spans,
    iter_chunks,
    share,
)
from instep.runtime import materialize

# Word prefixes of these lengths approximate stems in any language.
STEM_LENGTHS = (3, 4, 5)
# Weight of the word count feature, used instead of its IDF.
_ANY_WORD_WEIGHT = 0.3
# The z-score for the Wilson lower bound on a term's toxic rate.
_STANDARD_ERRORS = 3.0
# Maximum occurrences of a term counted per example, and minimum toxic examples per term.
_MAX_TERM_OCCURRENCES = 3
_MIN_EXAMPLES = 3
# Added to each distance so that an identical example has a finite weight.
_MIN_DISTANCE = 0.05
_NUM_DEDUP_HASHES = 4
_EVIDENCE_SCHEMA = (
    "array<struct<example_id: long, similarity: double, toxic_share: double>>"
)
_SCORES_SCHEMA = f"score double, evidence {_EVIDENCE_SCHEMA}"


class NeighbourLabels(NamedTuple):
    """The first example id and the total and toxic example counts for each indexed vector."""

    example_ids: np.ndarray
    sizes: np.ndarray
    toxic: np.ndarray
    neighbours: int
    prior: float
    slope: float = 0.0
    intercept: float = 0.0

    def vote(
        self, similarity: np.ndarray, sizes: np.ndarray, toxic: np.ndarray
    ) -> np.ndarray:
        """Return the distance-weighted toxic rate of the k nearest examples.

        Examples with identical vectors at the cutoff split the remaining votes evenly.
        """
        n_votes = np.clip(
            self.neighbours - (np.cumsum(sizes, axis=1) - sizes), 0, sizes
        )
        weights = n_votes / (1 - similarity + _MIN_DISTANCE)
        total = weights.sum(axis=1)
        toxic_rates = toxic / np.maximum(sizes, 1)
        votes = np.full(len(total), self.prior)
        return np.divide(
            (weights * toxic_rates).sum(axis=1), total, out=votes, where=total > 0
        )

    def at(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and toxic example counts for each index row, or zeros for row -1."""
        return np.append(self.sizes, 0)[rows], np.append(self.toxic, 0)[rows]


class ToxicityModel(NamedTuple):
    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    voters: NeighbourLabels


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a k-NN model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Uses a deterministic sample of at most ``max_examples``, with near-duplicates removed; document
    frequencies cover all documents. Rows with a null id or label are not used as examples, and an
    id with several labels takes the maximum. Scores are calibrated on leave-one-out votes.
    """
    examples = _sample_deduplicated_examples(docs, labels, max_examples)
    vocabulary = _select_toxic_terms(examples)
    n_features = _width(vocabulary)
    idf = inverse_document_frequencies(
        docs, lambda: TermCounter(vocabulary), n_features
    )
    idf[-1] = _ANY_WORD_WEIGHT

    def make_vectorizer():
        count_terms = TermCounter(vocabulary)
        return lambda texts: count_terms(texts).packed()

    table = (
        annotate(examples, make_vectorizer, PACKED_ROWS_SCHEMA)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    counts = SparseRows.unpacked(table)
    toxic = table["toxic"].to_numpy()
    first_indices, inverse = _deduplicate_vectors(counts)
    vectors = counts.take(first_indices).tf_idf(idf)
    index = BlockMaxIndex.of(vectors, n_features)
    knn_labels = NeighbourLabels(
        example_ids=table["doc_id"].to_numpy()[first_indices],
        sizes=np.bincount(inverse),
        toxic=np.bincount(inverse, toxic),
        neighbours=neighbours,
        prior=(toxic.sum() + 1) / (len(toxic) + 2),
    )
    rows, similarity = (
        result[inverse] for result in index.search(vectors, neighbours + 1)
    )
    (sizes, toxic_sizes), is_self = knn_labels.at(rows), rows == inverse[:, None]
    votes = knn_labels.vote(
        similarity, sizes - is_self, toxic_sizes - is_self * toxic[:, None]
    )
    slope, intercept = _fit_platt_scaling(votes, toxic)
    return ToxicityModel(
        vocabulary, idf, index, knn_labels._replace(slope=slope, intercept=intercept)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or overwrite ``score`` (toxicity probability) and ``evidence`` (the nearest examples).

    Scoring uses only the text and needs no shuffle. Text that is null or has no words gets empty
    evidence and uses the prior as its vote. All rows are kept.
    """
    get_model = share(docs.sparkSession, model)

    def make_scorer():
        vocabulary, idf, index, knn_labels = get_model()
        count_terms = TermCounter(vocabulary)

        def score_batch(texts: pa.Array) -> pa.StructArray:
            rows, similarity = index.search(
                count_terms(texts).tf_idf(idf), knn_labels.neighbours
            )
            sizes, toxic = knn_labels.at(rows)
            votes = knn_labels.vote(similarity, sizes, toxic)
            in_top_k = (sizes > 0) & (
                np.cumsum(sizes, axis=1) - sizes < knn_labels.neighbours
            )
            evidence = to_struct_array(
                example_id=knn_labels.example_ids[rows[in_top_k]],
                similarity=similarity[in_top_k],
                toxic_share=toxic[in_top_k] / sizes[in_top_k],
            )
            return to_struct_array(
                score=1
                / (1 + np.exp(-(knn_labels.slope * votes + knn_labels.intercept))),
                evidence=to_list_array(
                    evidence, lengths_to_offsets(in_top_k.sum(axis=1))
                ),
            )

        return score_batch

    return annotate(docs, make_scorer, _SCORES_SCHEMA, 1 << 19)


class TermCounter:
    """Counts vocabulary terms, their repeat occurrences and total words over each full text."""

    def __init__(self, vocabulary: np.ndarray) -> None:
        self._vocabulary = vocabulary
        self._fold = TextNormalizer()

    def __call__(self, column: pa.Array) -> SparseRows:
        n_features, keys = _width(self._vocabulary), []
        for rows, hashes in _term_hashes(self._fold, column):
            found, terms = find_sorted(self._vocabulary, hashes)
            keys.append(rows[found] * n_features + terms)
        matches = np.sort(np.concatenate(keys))
        words = rows * n_features + n_features - 1
        repeats = np.delete(matches, find_run_starts(matches)) + len(self._vocabulary)
        return SparseRows.counted(
            np.concatenate([matches, repeats, words]), len(column), n_features
        )


def _width(vocabulary: np.ndarray) -> int:
    return 2 * len(vocabulary) + 1


def _term_hashes(
    normalize: TextNormalizer, column: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for word prefixes of each stem length, then for whole words."""
    texts, _ = normalize(column)
    starts, ends = texts.words()
    rows = lengths_to_row_indices(np.diff(np.searchsorted(starts, texts.offsets)))
    lengths = ends - starts
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, max(STEM_LENGTHS) + 1):
        hashes = (
            hashes + texts.data.take(starts + (length - 1), mode="clip")
        ) * GOLDEN_RATIO_64
        if length in STEM_LENGTHS:
            long_enough = np.flatnonzero(lengths >= length)
            yield rows[long_enough], mix64(hashes[long_enough])
    yield rows, hash_spans(
        texts.data, starts * texts.data.itemsize, lengths * texts.data.itemsize
    )


def _sample_deduplicated_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled texts, dropping any that share a label and a MinHash with an earlier one.

    Otherwise, many duplicates of one toxic text would make all its rare words look toxic.
    """

    def compute_sketches(texts: pa.Array) -> pa.StructArray:
        minhashes = compute_minhashes(*compute_shingle_sets(texts), _NUM_DEDUP_HASHES)
        return to_struct_array(
            sketch=to_binary_array(
                minhashes, np.arange(len(texts) + 1) * _NUM_DEDUP_HASHES
            )
        )

    doc_id = F.col("doc_id").cast("long")
    toxic = F.col("toxic").cast("boolean").cast("int")
    valid_labels = labels.select(doc_id, toxic).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    sample = docs.select(doc_id, "text").join(sampled_labels, "doc_id")
    sample = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    sample = materialize(
        annotate(sample, lambda: compute_sketches, "sketch binary"), "examples"
    )

    table = sample.drop("text").toArrow().sort_by("doc_id")
    minhashes = from_binary_array(table["sketch"], np.uint32)[0].reshape(
        -1, _NUM_DEDUP_HASHES
    )
    unique_rows = np.arange(len(table))
    for dedup_keys in minhashes.T.astype(np.int64) * 2 + table["toxic"].to_numpy():
        unique_rows = np.intersect1d(
            unique_rows, np.unique(dedup_keys, return_index=True)[1]
        )
    unique_ids = docs.sparkSession.createDataFrame(
        table.select(["doc_id"]).take(unique_rows)
    )
    return sample.drop("sketch").join(F.broadcast(unique_ids), "doc_id", "left_semi")


def _select_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms whose toxic rate is far above the examples' base rate.

    The Wilson lower bound on a term's toxic rate must exceed the square root of the base rate,
    which is halfway between the base rate and 1 on a log scale.
    """

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalize = TextNormalizer()
        for chunk in iter_chunks(batches, 1 << 20):
            rows, hashes = map(
                np.concatenate, zip(*_term_hashes(normalize, chunk["text"]))
            )
            terms, term_ids = np.unique(hashes.view(np.int64), return_inverse=True)
            counts = SparseRows.counted(
                rows * len(terms) + term_ids, len(chunk), len(terms)
            )
            toxic = np.repeat(chunk["toxic"].to_numpy(), counts.lengths())
            capped = np.minimum(counts.weights, _MAX_TERM_OCCURRENCES)
            sums = [
                np.bincount(counts.terms, weights)
                for weights in (capped, capped * toxic, toxic)
            ]
            sums = [column.astype(np.int64) for column in sums]
            yield pa.record_batch(
                [terms, *sums], names=["term", "size", "toxic", "examples"]
            )

    base_rate = examples.agg(F.avg("toxic")).first()[0] or 0.0
    size = F.sum("size")
    toxic = F.sum("toxic")
    z = _STANDARD_ERRORS
    margin = z * F.sqrt(toxic * (size - toxic) / size + z * z / 4)
    lower_bound = (toxic + z * z / 2 - margin) / (size + z * z)
    toxic_terms = (
        examples.select("toxic", clean_text())
        .mapInArrow(
            compute_term_stats, "term long, size long, toxic long, examples long"
        )
        .groupBy("term")
        .agg(F.when(F.sum("examples") >= _MIN_EXAMPLES, lower_bound).alias("share"))
        .filter(F.col("share") > max(base_rate**0.5, 1e-9))
    )
    return np.sort(toxic_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _deduplicate_vectors(counts: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct vector's first occurrence, and the inverse indices.

    Distinct vectors are sorted by their terms so that similar ones share an index block.
    """
    terms, weights = (np.split(part, counts.offsets[1:])[:-1] for part in counts[:2])
    keys = np.empty(len(terms), object)
    keys[:] = [t.astype(">u4").tobytes() + w.tobytes() for t, w in zip(terms, weights)]
    return np.unique(keys, return_index=True, return_inverse=True)[1:]


def _fit_platt_scaling(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on votes and return (slope, intercept).

    Each step uses an upper bound on the Hessian, so it cannot overshoot. A non-positive slope falls
    back to a constant, because a higher vote must never give a lower score.
    """
    positives = toxic.sum()
    negatives = len(toxic) - toxic.sum()
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + 1e-3 * np.eye(2))
    coef = np.zeros(2)
    for _ in range(1000):
        coef += inv_hessian @ (inputs.T @ (targets - 1 / (1 + np.exp(-inputs @ coef))))
    return (
        tuple(coef) if coef[0] > 0 else (0.0, np.log((positives + 1) / (negatives + 1)))
    )

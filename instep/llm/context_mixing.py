"""A bit-level language model based on logistic mixing of hashed contexts.

Text is normalized by lowercasing ASCII letters, joining words with spaces and appending a newline.
Each bit is predicted from the preceding bits of its byte and the previous 1, 2, ... bytes:

1. A hash table stores the counts of zeros and ones for each context, which give its log odds.
2. A mixer computes their weighted sum. A gate selects the weights based on the frequency of the
   longest contexts and the number of deterministic contexts (those with only one observed bit).
3. An adaptive probability map (APM), one per bit prefix of a byte, refines the sum.

The mixer and APM are trained online. Each distinct *gram* (a byte plus its longest context) is
evaluated once for the whole corpus and weighted by its frequency.

The counts grow with the corpus, so no task holds them all. Grams are hash-partitioned into *shards*
by the last three bytes of their context, so each shard has complete counts for its longer contexts.
Skew is bounded: a three-byte suffix has at most 2 ** 24 distinct grams regardless of its frequency.
The same bound applies to the shorter contexts, which are broadcast.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from instep.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, find_run_starts, mix64
from instep.llm.tallies import (
    Occurrences,
    KeyCounts,
    locate_keys,
    sum_over_keys,
    count_keys,
)
from instep.llm.texts import SPACE, PackedTexts, share

MAX_CONTEXT_LENGTH = 5
MAX_BROADCAST_GRAMS = 2_000_000
SHARD_GRAMS = 1 << 16

_END_OF_TEXT = ord("\n")
_SHORT_CONTEXT_LENGTH = 2
# Text indices within a chunk must fit in the bits of a 64-bit key not used by the gram.
_TEXT_BITS = np.uint64(64 - 8 * (MAX_CONTEXT_LENGTH + 1))
_GRAMS_PER_BATCH = 1 << 12
_MIN_UPDATES = 96
_LEARNING_RATE = 0.08
_PRIOR_COUNT = 0.3
_CONFIDENCE_LEVELS = 6
# The last weight set is shared and added to all others, so rare gates benefit from every update.
_NUM_GATES = (MAX_CONTEXT_LENGTH + 1) * _CONFIDENCE_LEVELS**2 + 1
_KNOTS, _MAX_LOGIT = 25, 11.99

# Lookup tables per byte value: its eight bits, and each bit's prefix with a leading sentinel 1.
_BITS = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_BIT_PREFIXES = (np.arange(256)[:, None] | 256) >> np.arange(8, 0, -1)
# Store a context's counts for one nibble in a single bucket to reduce cache misses.
_LINE_CELLS = 32
_CELLS_IN_LINE = (2 * _BIT_PREFIXES + _BITS)[::16, :4]


class _ContextCounts(NamedTuple):
    """Counts for one context length: sorted hashes, a bucket for each and a final empty bucket."""

    hashes: np.ndarray
    cells: np.ndarray


class Mixer(NamedTuple):
    """Count tables for each context length starting at 1, plus the mixing weights and APM."""

    counts: tuple[_ContextCounts, ...]
    weights: np.ndarray
    refinement: np.ndarray


class MixingModel(NamedTuple):
    """A fitted model. ``mixer`` holds short-context counts; the rest are derived from ``grams``."""

    grams: KeyCounts
    shards: int
    mixer: Mixer


def fit_context_mixing(docs: DataFrame) -> MixingModel:
    """Fit a model in one scan of the texts. Empty input gives every bit a probability of 0.5.

    Counts are exact. Each shard trains a mixer and APM on its own grams using leave-one-out counts,
    and the parameters are then averaged across shards. The model does not depend on how the input
    is partitioned.
    """
    grams = count_keys(docs, _extract_grams, MAX_BROADCAST_GRAMS)
    shards = 1 + grams.distinct // SHARD_GRAMS
    short_key = F.col("key").bitwiseAND(
        -1 << 8 * (MAX_CONTEXT_LENGTH - _SHORT_CONTEXT_LENGTH)
    )
    short_grams = grams.counts.groupBy(short_key.alias("key")).agg(
        F.sum("count").alias("count")
    )
    counts = _count_bits(
        *_to_sorted_arrays(short_grams.toArrow()), range(1, _SHORT_CONTEXT_LENGTH + 1)
    )
    weights = np.full(
        (MAX_CONTEXT_LENGTH, _NUM_GATES), 0.5 / MAX_CONTEXT_LENGTH, np.float32
    )
    initial_mixer = Mixer(counts, weights, np.zeros(256 * _KNOTS, np.float32))
    get_mixer = share(docs.sparkSession, initial_mixer)

    def train_shard(shard: pa.Table) -> pa.Table:
        keys, freqs = _to_sorted_arrays(shard)
        trainer = _OnlineTrainer(_with_long_contexts(get_mixer(), keys, freqs))
        trainer.learn(keys, freqs)
        param_idx = np.arange(len(trainer.parameters))
        columns = [param_idx, trainer.parameters, np.full_like(param_idx, freqs.sum())]
        return pa.table(columns, names=["place", "value", "seen"])

    schema = "place long, value float, seen long"
    grouped_params = (
        _group_by_shard(grams.counts, shards)
        .applyInArrow(train_shard, schema)
        .groupBy("place")
    )
    weighted_mean = (
        F.sum(F.col("value").cast("double") * F.col("seen")) / F.sum("seen")
    ).cast("float")
    parameters = (
        grouped_params.agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    mixer = (
        _with_parameters(initial_mixer, parameters)
        if len(parameters)
        else initial_mixer
    )
    return MixingModel(grams, shards, mixer)


def score_texts(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Replace ``text`` with its log10 probability (``score``) and ``bits_per_byte``.

    Existing columns with these names are overwritten. All rows are kept and no text is shuffled.
    The model is not updated, so rows are scored independently. A null or blank text is scored as
    just the end-of-text marker.
    """
    get_mixer = share(docs.sparkSession, model.mixer)

    def score_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        mixer = _with_long_contexts(get_mixer(), *_to_sorted_arrays(shard))
        grams = np.sort(queries["key"].to_numpy())
        batches = np.array_split(
            grams.view(np.uint64), 1 + len(grams) // _GRAMS_PER_BATCH
        )
        nats = np.concatenate([_Prediction(mixer, batch).nats() for batch in batches])
        return pa.table({"key": grams, "value": nats})

    def score_grams(grams: DataFrame) -> DataFrame:
        query_groups, model_groups = (
            _group_by_shard(df, model.shards) for df in (grams, model.grams.counts)
        )
        return query_groups.cogroup(model_groups).applyInArrow(
            score_shard, "key long, value double"
        )

    return sum_over_keys(
        docs.drop("score", "bits_per_byte"), model.grams, score_grams
    ).select(
        "row.*",
        (-F.col("total") / math.log(10)).alias("score"),
        (F.col("total") / math.log(2) / F.col("keys")).alias("bits_per_byte"),
    )


def _group_by_shard(grams: DataFrame, shards: int) -> GroupedData:
    length = _SHORT_CONTEXT_LENGTH + 1
    suffix = F.shiftright("key", 8 * (MAX_CONTEXT_LENGTH - length)) % (1 << 8 * length)
    # Alias the columns to avoid ambiguity when both sides of a cogroup come from one DataFrame.
    aliased_cols = [F.col(name).alias(name) for name in grams.columns]
    shard = F.pmod(F.xxhash64(suffix), F.lit(shards)).alias("shard")
    return grams.select(shard, *aliased_cols).groupBy("shard")


def _to_sorted_arrays(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts = counts.sort_by("key")
    return counts["key"].to_numpy().view(np.uint64), counts["count"].to_numpy()


def _extract_grams(column: pa.Array) -> Occurrences:
    """Extract grams as integers, with the predicted byte highest and older context bytes lower."""
    texts = PackedTexts.utf8(pc.ascii_lower(column))
    is_whitespace, (starts, ends) = texts.blanks(), texts.words()
    word_offsets = np.searchsorted(starts, texts.offsets)
    keep_mask = ~is_whitespace
    keep_mask[np.delete(ends, word_offsets[word_offsets > 0] - 1)] = True
    lengths = np.diff(np.append(0, np.cumsum(ends - starts + 1))[word_offsets]).clip(1)
    pad_idx = np.repeat(np.append(0, np.cumsum(lengths - 1)), MAX_CONTEXT_LENGTH)
    stream = np.insert(
        np.where(is_whitespace, SPACE, texts.data)[keep_mask], pad_idx, _END_OF_TEXT
    )

    run_lengths = np.column_stack(
        [lengths, np.full_like(lengths, MAX_CONTEXT_LENGTH - 1)]
    ).ravel()
    gram_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keys = sliding_uint64(stream)[: len(gram_mask)][gram_mask]
    keys <<= _TEXT_BITS
    keys |= np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
    keys.sort()
    text_idx = keys.astype(np.uint16)
    keys >>= _TEXT_BITS
    run_starts = find_run_starts(keys)
    return Occurrences(
        keys[run_starts].view(np.int64), np.diff(run_starts, append=len(keys)), text_idx
    )


def _hash_contexts(
    grams: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each run of grams that share a predicted byte and ``length`` bytes of context.

    Returns the run starts and, for each nibble of the predicted byte, a bucket hash and four cell
    offsets. Each cell counts the observed bit; the adjacent cell counts the opposite bit.
    """
    truncated = grams >> np.uint64(8 * (MAX_CONTEXT_LENGTH - length))
    run_starts = find_run_starts(truncated)
    byte, context = np.divmod(truncated[run_starts], np.uint64(1 << 8 * length))
    high_nibble, low_nibble = np.divmod(byte, np.uint64(16))
    base_hash = mix64((context << np.uint64(8) | np.uint64(length)) * GOLDEN_RATIO_64)
    cell_offsets = _CELLS_IN_LINE[
        np.column_stack([high_nibble, low_nibble]).view(np.int64)
    ]
    return (
        run_starts,
        np.column_stack([base_hash, mix64(base_hash + high_nibble)]),
        cell_offsets,
    )


def _lookup_cells(
    known_hashes: np.ndarray, hashes: np.ndarray, cell_offsets: np.ndarray
) -> np.ndarray:
    buckets, unseen = locate_keys(known_hashes, hashes)
    buckets[unseen] = len(known_hashes)
    return (buckets[:, :, None] * _LINE_CELLS + cell_offsets).reshape(-1, 8)


def _count_bits(
    grams: np.ndarray, freqs: np.ndarray, lengths: range
) -> tuple[_ContextCounts, ...]:
    """Build bit count tables from sorted grams, sized so that every context has its own bucket."""
    tables = []
    for length in lengths:
        run_starts, hashes, cell_offsets = _hash_contexts(grams, length)
        known_hashes = np.sort(hashes, axis=None)
        known_hashes = known_hashes[find_run_starts(known_hashes)]
        cells = np.zeros((len(known_hashes) + 1) * _LINE_CELLS, np.float32)
        run_totals = np.add.reduceat(freqs, run_starts).astype(np.float32)
        np.add.at(
            cells,
            _lookup_cells(known_hashes, hashes, cell_offsets).ravel(),
            np.repeat(run_totals, 8),
        )
        tables.append(_ContextCounts(known_hashes, cells))
    return tuple(tables)


def _with_long_contexts(mixer: Mixer, grams: np.ndarray, freqs: np.ndarray) -> Mixer:
    long_counts = _count_bits(
        grams, freqs, range(_SHORT_CONTEXT_LENGTH + 1, MAX_CONTEXT_LENGTH + 1)
    )
    return mixer._replace(counts=mixer.counts + long_counts)


def _with_parameters(mixer: Mixer, parameters: np.ndarray) -> Mixer:
    weights, refinement = np.split(parameters, [mixer.weights.size])
    return Mixer(mixer.counts, weights.reshape(mixer.weights.shape), refinement)


class _Prediction:
    """A forward pass that computes ``logits`` for the eight observed bits of each sorted gram."""

    def __init__(self, model: Mixer, grams: np.ndarray, left_out: int = 0) -> None:
        self.inputs, gates = [], 0
        for length, (known_hashes, counts) in enumerate(model.counts, 1):
            run_starts, hashes, cell_offsets = _hash_contexts(grams, length)
            cells = _lookup_cells(known_hashes, hashes, cell_offsets)
            n_observed = np.maximum(counts[cells] - left_out, 0)
            n_opposite = counts[cells ^ 1]
            log_odds = np.log((n_observed + _PRIOR_COUNT) / (n_opposite + _PRIOR_COUNT))
            run_lengths = np.diff(run_starts, append=len(grams))
            self.inputs.append(np.repeat(log_odds, run_lengths, axis=0).ravel())
            gate = ((n_observed == 0) != (n_opposite == 0)) * np.int32(
                _CONFIDENCE_LEVELS**2
            )
            if (shorter_by := MAX_CONTEXT_LENGTH - length) < 2:
                confidence = np.minimum(
                    np.frexp(n_observed + n_opposite)[1] + 1 >> 1,
                    _CONFIDENCE_LEVELS - 1,
                )
                gate += confidence * _CONFIDENCE_LEVELS**shorter_by
            gates += np.repeat(gate, run_lengths, axis=0).ravel()
        self.gates = gates.astype(np.int64)
        weights = model.weights + model.weights[:, -1:]
        self.mixed = sum(
            row[self.gates] * log_odds for row, log_odds in zip(weights, self.inputs)
        )

        # Index the APM by the log odds of a 1 bit to avoid leaking the observed bit.
        byte = (grams >> np.uint64(8 * MAX_CONTEXT_LENGTH)).view(np.int64)
        self.signs = (2 * _BITS - 1).astype(np.float32)[byte].ravel()
        knot_pos = (self.signs * self.mixed).clip(-_MAX_LOGIT, _MAX_LOGIT) + _KNOTS // 2
        self.knots = (_BIT_PREFIXES * _KNOTS)[byte].ravel() + knot_pos.astype(np.int64)
        self.beyond = knot_pos - np.floor(knot_pos)
        lower = model.refinement[self.knots]
        upper = model.refinement[1:][self.knots]
        self.logits = self.mixed + self.signs * (lower + self.beyond * (upper - lower))

    def nats(self) -> np.ndarray:
        losses = np.log1p(np.exp(-np.abs(self.logits))) - np.minimum(self.logits, 0)
        return losses.reshape(-1, 8).sum(axis=1, dtype=np.float64)


class _OnlineTrainer:
    """Online gradient descent on log loss.

    Each parameter's step size is scaled by its recent squared gradients. These decay at a
    decreasing rate; without decay, large initial gradients would suppress all later updates.
    """

    def __init__(self, start: Mixer) -> None:
        self.parameters = np.append(start.weights, start.refinement)
        self._model = _with_parameters(start, self.parameters)
        self._squares = np.zeros(len(self.parameters))
        self._updates = 0

    def learn(self, grams: np.ndarray, freqs: np.ndarray) -> None:
        num_batches = min(len(grams), max(_MIN_UPDATES, len(grams) // _GRAMS_PER_BATCH))
        for batch_idx in range(num_batches):
            self._update(
                grams[batch_idx::num_batches],
                np.repeat(freqs[batch_idx::num_batches], 8),
            )

    def _update(self, grams: np.ndarray, freqs: np.ndarray) -> None:
        refinement = self._model.refinement
        pred = _Prediction(self._model, grams, left_out=1)
        errors = freqs * (1 - np.tanh(pred.mixed / 2)) / 2
        grads = [
            np.bincount(pred.gates, errors * log_odds, _NUM_GATES - 1)
            for log_odds in pred.inputs
        ]
        grads = [np.append(gate_grads, gate_grads.sum()) for gate_grads in grads]
        errors = freqs * pred.signs * (1 - np.tanh(pred.logits / 2)) / 2
        upper_grad = np.bincount(pred.knots, errors * pred.beyond, len(refinement))
        grads.append(
            np.bincount(pred.knots, errors, len(refinement))
            - upper_grad
            + np.roll(upper_grad, 1)
        )
        gradient = np.concatenate(grads)
        self._updates += 1
        self._squares = self._squares * (1 - 1 / self._updates) ** 2 + gradient**2
        self.parameters += _LEARNING_RATE * gradient / np.sqrt(self._squares + 1)

"""Detect benchmark passages in documents using approximate string matching.

By the q-gram lemma, a passage of n characters that occurs with at most k edits shares at least
n - q + 1 - k * q of its q-grams with the document, and they lie on k + 1 adjacent diagonals.
Only diagonal bands that reach this threshold are aligned. The filter has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    iter_batch_slices,
    ranges,
    find_run_starts,
)
from instep.llm.texts import (
    SPACE,
    TextNormalizer,
    PackedTexts,
    annotate,
    clean_text,
    share,
)
from instep.runtime import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, edits: int, start: long, end: long>>"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_PER_BATCH = 1 << 19
_POSITIONS_PER_BATCH = 1 << 18
_ALIGNMENTS_PER_BATCH = 1 << 14
_SHORT_GRAM_LENGTH = 4


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a document.

    Texts are normalized to lowercase letters and digits with single spaces between words. A passage
    is any substring of an item with ``passage_chars`` characters, or the whole item if it is
    shorter. Items shorter than ``min_chars`` are too short to indicate contamination and never
    match. A passage may have up to ``error_rate`` edits per character, but always fewer than 1 / q.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    min_chars: int = 30
    q: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 0 < q <= min_chars <= passage_chars")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("with an edit in every q-gram, no q-gram would be shared")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        max_edits = np.floor(length * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, length // self.q - 1)

    def shared_grams(self, length: np.ndarray, q: int) -> np.ndarray:
        return length - q + 1 - self.edits(length) * q


class _GramIndex(NamedTuple):
    """Normalized item texts and an inverted index from q-gram hash slot to item and position."""

    item_ids: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    occupied: np.ndarray
    slots: np.ndarray
    items: np.ndarray
    places: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    chars_per_shard: int = 1_000_000,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, overwriting them if they exist.

    Each match has the benchmark ``item_id``, the minimum edit distance (``edits``) over the item's
    passages, and the zero-based character span ``[start, end)`` covering the matched passages. The
    benchmark is broadcast in shards of about ``chars_per_shard`` characters. Each shard takes one
    pass over the documents, with no shuffle.

    Null and empty texts never match. Items with a null id are reported as -1, and duplicate items
    are reported once. All documents are kept, including duplicates.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("item_id"),
        clean_text(),
    ).distinct()
    num_shards = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0) / chars_per_shard
        ),
    )
    result = docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_shards)) == shard
        )
        result = _add_matches(
            materialize(result, "matches") if shard else result, shard_items, rule
        )
    return result


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that contain a benchmark passage, leaving all columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), "text")
    return (
        find_contamination(wrapped, benchmark, rule)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def _add_matches(docs: DataFrame, items: DataFrame, rule: MatchRule) -> DataFrame:
    get_index = share(docs.sparkSession, _build_index(items.toArrow(), rule))
    # Stage new matches in the "contaminated" column to avoid overwriting another input column.
    result = annotate(
        docs, lambda: _Matcher(get_index(), rule), f"contaminated {_MATCHES_SCHEMA}"
    )
    result = result.withColumn(
        "matches", F.sort_array(F.concat("matches", "contaminated"))
    )
    return result.withColumn("contaminated", F.size("matches") > 0)


def _gram_hashes(data: np.ndarray, q: int) -> np.ndarray:
    count = max(len(data) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += data[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _gram_slots(data: np.ndarray, q: int, slot_count: int) -> np.ndarray:
    return (_gram_hashes(data, q) >> np.uint32(33 - slot_count.bit_length())).astype(
        np.int64
    )


def _build_index(table: pa.Table, rule: MatchRule) -> _GramIndex:
    (data, offsets), _ = TextNormalizer()(table["text"].combine_chunks())
    lengths = np.diff(offsets) - (np.append(data, 0)[offsets[1:] - 1] == SPACE)
    gram_counts = np.where(lengths >= rule.min_chars, lengths - rule.q + 1, 0)
    slot_count = 1 << min(23, int(32 * gram_counts.sum() + 1).bit_length())
    slots = _gram_slots(data, rule.q, slot_count)[ranges(offsets[:-1], gram_counts)]
    order = np.argsort(slots)
    slot_sizes = np.bincount(slots, minlength=slot_count)
    return _GramIndex(
        item_ids=table["item_id"].to_numpy(),
        data=data,
        starts=offsets[:-1],
        lengths=lengths,
        occupied=slot_sizes > 0,
        slots=lengths_to_offsets(slot_sizes).astype(np.int32),
        items=lengths_to_row_indices(gram_counts)[order],
        places=ranges(0, gram_counts)[order],
    )


class _Matcher:
    def __init__(self, index: _GramIndex, rule: MatchRule) -> None:
        self._index = index
        self._rule = rule
        self._fold = TextNormalizer()
        self._passage_chars = np.minimum(index.lengths, rule.passage_chars)
        self._needed = rule.shared_grams(self._passage_chars, rule.q)
        self._width = max(1, int(rule.edits(rule.passage_chars)))

    def __call__(self, column: pa.Array) -> pa.StructArray:
        texts, source_positions = self._fold(column)
        verified = [
            batch
            for bands in self._filter(texts)
            for batch in self._verify(texts, *bands)
        ]
        doc, item, edits, start, end = np.concatenate(
            [np.zeros((5, 0), np.int64), *verified], axis=1
        )
        item_id = self._index.item_ids[item]
        order = np.lexsort((item_id, doc))
        run_starts = find_run_starts(doc[order], item_id[order])
        doc = doc[order][run_starts]
        doc_starts = lengths_to_offsets(pc.utf8_length(column).to_numpy())[doc]
        matches = to_struct_array(
            item_id=item_id[order][run_starts],
            edits=np.minimum.reduceat(edits[order], run_starts).astype(np.int32),
            start=source_positions[np.minimum.reduceat(start[order], run_starts)]
            - doc_starts,
            end=source_positions[np.maximum.reduceat(end[order], run_starts) - 1]
            + 1
            - doc_starts,
        )
        match_offsets = lengths_to_offsets(np.bincount(doc, minlength=len(column)))
        return to_struct_array(contaminated=to_list_array(matches, match_offsets))

    def _filter(
        self, texts: PackedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the document, item and first diagonal of each band that meets the q-gram threshold.

        Diagonals are grouped into bins as wide as the edit budget; a band is two adjacent bins.
        """
        index, width = self._index, self._width
        slots = _gram_slots(texts.data, self._rule.q, len(index.occupied))
        positions = np.flatnonzero(index.occupied[slots])
        posting_starts = index.slots[slots[positions]]
        hit_counts = index.slots[slots[positions] + 1] - posting_starts
        # Pad between documents so that each diagonal maps to a single document.
        shifts = np.arange(1, len(texts.offsets)) * (
            index.lengths.max(initial=0) + 2 * width
        )
        shifted_positions = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.offsets))
        )
        doc_ends = texts.offsets[1:] + shifts
        bins_per_item = doc_ends[-1] // width + 2
        for batch in iter_batch_slices(hit_counts, _HITS_PER_BATCH):
            batch = slice(batch.start, batch.stop + self._rule.passage_chars + width)
            postings = ranges(posting_starts[batch], hit_counts[batch])
            diagonals = (
                np.repeat(shifted_positions[batch], hit_counts[batch])
                - index.places[postings]
            )
            bins, counts = np.unique(
                index.items[postings] * bins_per_item + diagonals // width,
                return_counts=True,
            )
            counts[:-1] += counts[1:] * (np.diff(bins) == 1)
            item, bin_idx = np.divmod(
                bins[counts >= self._needed[bins // bins_per_item]], bins_per_item
            )
            doc = np.searchsorted(doc_ends, bin_idx * width, "right")
            yield doc, item, bin_idx * width - shifts[doc]

    def _passages(
        self, data: np.ndarray, items: np.ndarray, diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the band and item offset of each passage that may be within the edit budget.

        The q-gram lemma also holds for shorter grams and requires most of them to match. A sliding
        window count over a band's diagonals prunes passages that share only a phrase with the text.
        """
        index = self._index
        num_diagonals = 3 * self._width
        q = min(self._rule.q, _SHORT_GRAM_LENGTH)
        for batch in iter_batch_slices(
            index.lengths[items] + num_diagonals, _POSITIONS_PER_BATCH
        ):
            item = items[batch]
            span_lengths = index.lengths[item] + num_diagonals
            length = self._passage_chars[item]
            item_seq = index.data.take(
                ranges(index.starts[item], span_lengths), mode="clip"
            )
            doc_seq = data.take(
                ranges(diagonals[batch] - self._width, span_lengths), mode="clip"
            )
            item_seq = _gram_hashes(item_seq, q)[:-num_diagonals]
            doc_seq = _gram_hashes(doc_seq, q)
            is_shared = np.zeros(len(item_seq), bool)
            for shift in range(num_diagonals):
                is_shared |= item_seq == doc_seq[shift : shift + len(item_seq)]

            prefix_sums = lengths_to_offsets(is_shared)
            span_starts = lengths_to_offsets(span_lengths)[:-1]
            passage_counts = index.lengths[item] - length + 1
            band = lengths_to_row_indices(passage_counts)
            passage_starts = ranges(span_starts, passage_counts)
            shared_counts = (
                prefix_sums[passage_starts + (length - q + 1)[band]]
                - prefix_sums[passage_starts]
            )
            candidates = np.flatnonzero(
                shared_counts >= self._rule.shared_grams(length, q)[band]
            )
            for start in range(0, len(candidates), _ALIGNMENTS_PER_BATCH):
                selected = candidates[start : start + _ALIGNMENTS_PER_BATCH]
                yield band[selected] + batch.start, passage_starts[
                    selected
                ] - span_starts[band[selected]]

    def _verify(
        self,
        texts: PackedTexts,
        docs: np.ndarray,
        items: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Align candidate passages and yield matches as stacked (doc, item, edits, start, end)."""
        index = self._index
        for band, offset in self._passages(texts.data, items, diagonals):
            doc, item = docs[band], items[band]
            doc_start = texts.offsets[doc]
            doc_end = texts.offsets[doc + 1]
            passage_start = index.starts[item] + offset
            length = self._passage_chars[item]
            band_start = diagonals[band] + offset - self._width
            edits, shift = self._align(
                texts.data, band_start, doc_start, doc_end, passage_start, length
            )
            start = np.clip(band_start + shift, doc_start, doc_end - 1)
            end = np.clip(band_start + shift + length, start + 1, doc_end)
            yield np.stack([doc, item, edits, start, end])[
                :, edits <= self._rule.edits(length)
            ]

    def _align(
        self,
        data: np.ndarray,
        band_start: np.ndarray,
        doc_start: np.ndarray,
        doc_end: np.ndarray,
        passage_start: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance and best diagonal relative to ``band_start``.

        The alignment is semi-global: it may start and end anywhere in ``[doc_start, doc_end)``. It
        terminates early once every cell in the current row exceeds the edit budget.
        """

        def read_chars(pos: np.ndarray, active: np.ndarray) -> np.ndarray:
            return np.where(
                (pos >= doc_start[active]) & (pos < doc_end[active]),
                data.take(pos, mode="clip"),
                0,
            )

        band_offsets = np.arange(3 * self._width, dtype=np.int32)[:, None]
        max_edits = self._rule.edits(length)
        edits, shift, active = (
            max_edits + 1,
            np.zeros_like(max_edits),
            np.arange(len(band_start)),
        )
        window = read_chars(band_start + band_offsets, active)
        costs, step = np.zeros(window.shape, np.int32), 0
        while len(active):
            prev_costs = costs
            costs = costs + (window != self._index.data[passage_start[active] + step])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            costs = np.minimum.accumulate(costs - band_offsets) + band_offsets
            window = np.vstack(
                [
                    window[1:],
                    read_chars(band_start[active] + step + len(band_offsets), active),
                ]
            )
            step += 1
            min_cost = costs.min(axis=0)
            finished = length[active] == step
            keep_mask = ~finished & (min_cost <= max_edits[active])
            if not keep_mask.all():
                edits[active[finished]], shift[active[finished]] = min_cost[
                    finished
                ], costs[:, finished].argmin(axis=0)
                active, costs, window = (
                    active[keep_mask],
                    costs[:, keep_mask],
                    window[:, keep_mask],
                )
        return edits, shift

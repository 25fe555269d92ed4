"""Exact substring deduplication against earlier documents, using longest previous factors.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the smallest
hash of its n-grams of about half that length, so equal windows have equal anchors. Anchors
partition the corpus's suffix array into buckets that tasks sort independently:

1. Count anchors per block of documents, then aggregate to find those that occur more than once.
2. Shuffle the windows of those anchors to their buckets, as *fragments* of consecutive windows.
3. Sort each bucket's suffixes, and return those that match an earlier document to their blocks.

Hashes are only used for partitioning; matches always compare the actual bytes. Each shuffle packs
all data for a (block, bucket) pair into a single row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from instep.functions.binding import let
from instep.functions.names import quoted
from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    to_struct_array,
    sliding_uint64,
    find_sorted,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    find_run_starts,
    mix64,
    sum_rows,
)
from instep.llm.suffix_array import longest_previous_factors, sort_suffixes
from instep.llm.texts import PackedTexts, hash_spans

BLOCK_BYTES = 1 << 22
# Skew threshold: if an anchor has more fragments, each of its windows is routed by its own hash.
HOT_FRAGMENTS = 8192

_FRAGMENT_WINDOWS = 32
_SLICE_BYTES = 1 << 15
_ROW_BYTES = 64
_MAX_INT64 = 2**63 - 1
_BUCKET_SHIFT = np.uint64(32)

_ANCHORS_SCHEMA = "block long, bucket long, tags binary, counts binary"
_FRAGMENTS_SCHEMA = (
    "block long, bucket long, doc_ids binary, starts binary, windows binary, content binary, "
    "echoes binary"
)
_REPEAT_MASKS_SCHEMA = "block long, starts binary, masks binary, echoes binary"
_RESULT_SCHEMA = "text binary, repeats array<struct<start: long, end: long>>"


def find_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``repeats``: the maximal UTF-8 byte spans, as zero-based ``[start, end)``, covered by
    substrings of length ``min_bytes`` that also occur in a document with a smaller ``doc_id``.

    An existing ``repeats`` column is replaced. Null and empty texts have no repeats. Rows with the
    same ID are not matched against each other, and null IDs sort last. No rows are dropped.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = docs.drop("repeats")
    text = F.col("text").cast("binary")
    size = docs.agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES)
    ).first()[0]
    steps = _RepeatDetectionSteps(
        min_bytes, 1 + (size or 0) // BLOCK_BYTES, HOT_FRAGMENTS
    )
    # All three steps that read the blocks reuse the same shuffle.
    keyed_docs = docs.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(steps.buckets)).alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_INT64)).alias("doc_id"),
        F.struct("*").dropFields("text").alias("row"),
        text,
    )
    blocks = keyed_docs.repartition("block").groupBy("block")
    anchors = _apply_per_group(steps.report_anchors, _ANCHORS_SCHEMA, blocks)
    shared_anchors = _apply_per_group(
        steps.total_anchors, _ANCHORS_SCHEMA, anchors.groupBy("bucket")
    )
    fragments = _apply_per_group(
        steps.send, _FRAGMENTS_SCHEMA, blocks, shared_anchors.groupBy("block")
    )
    repeat_masks = _apply_per_group(
        steps.judge, _REPEAT_MASKS_SCHEMA, fragments.groupBy("bucket")
    )
    schema = StructType([keyed_docs.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)])
    annotated = _apply_per_group(
        steps.mark, schema, blocks, repeat_masks.groupBy("block")
    )
    annotated = annotated.select("row.*", F.col("text").cast("string"), "repeats")
    return annotated.select(*map(quoted, docs.columns), "repeats")


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside its ``repeats``, or empty bytes if the text is null."""
    return F.coalesce(F.array_join(_remaining_parts(), ""), F.lit("")).cast("binary")


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans, and drop documents that this leaves empty or whitespace-only.

    Characters partially covered by a repeat are removed too, so texts remain valid UTF-8.
    """
    annotated = find_repeats(
        docs.select(F.struct("*").dropFields("text"), "doc_id", "text"), min_bytes
    )
    annotated = annotated.toDF("row", "doc_id", "text", "repeats")
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")
    no_repeats = F.size("repeats") == 0
    parts = F.transform(
        _remaining_parts(), lambda part: F.btrim(F.make_valid_utf8(part), replacement)
    )
    text = F.when(no_repeats, F.col("text")).otherwise(F.array_join(parts, ""))
    deduped = annotated.withColumn("text", text)
    deduped = deduped.filter(no_repeats | F.col("text").rlike(r"\S")).select(
        "row.*", "text"
    )
    return deduped.select(*map(quoted, docs.columns))


def _remaining_parts() -> Column:
    starts = F.array_prepend(F.col("repeats.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("repeats.start"), F.octet_length("text").cast("long"))

    def extract_parts(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    return let(F.col("text").cast("binary"), extract_parts).cast("array<string>")


def _apply_per_group(
    step: Callable[..., pa.Table],
    schema: StructType | str,
    groups: GroupedData,
    other_groups: GroupedData | None = None,
) -> DataFrame:
    """Apply ``step`` per group, via a lambda because Spark counts ``self`` as a parameter."""
    if other_groups is None:
        return groups.applyInArrow(lambda table: step(table), schema)
    return groups.cogroup(other_groups).applyInArrow(
        lambda left, right: step(left, right), schema
    )


@dataclass(frozen=True)
class _RepeatDetectionSteps:
    """Per-block and per-bucket processing steps. An anchor's *key* is its bucket and 32-bit tag."""

    window: int
    buckets: int
    hot_fragments: int

    def report_anchors(self, block: pa.Table) -> pa.Table:
        _, texts = _sort_block(block)
        keys, counts = np.unique(self._fragments(texts)[2], return_counts=True)
        counts = np.minimum(counts, self.hot_fragments + 1).astype(np.uint16)
        return _rows_by_bucket(block, keys, tags=keys.astype(np.uint32), counts=counts)

    def total_anchors(self, bucket: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once overall, with capped totals."""
        tags, offsets = from_binary_array(bucket["tags"], np.uint32)
        codes = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(codes, from_binary_array(bucket["counts"], np.uint16)[0])[
            codes
        ]
        shared_idx = np.flatnonzero(totals > 1)
        totals = np.minimum(totals[shared_idx], self.hot_fragments + 1).astype(
            np.uint16
        )
        offsets = np.searchsorted(shared_idx, offsets)
        packed = [
            to_binary_array(column, offsets) for column in (tags[shared_idx], totals)
        ]
        columns = [bucket["block"], bucket["bucket"], *packed]
        return pa.table(columns, names=bucket.column_names).filter(np.diff(offsets) > 0)

    def send(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Emit the block's distinct fragments with shared anchors, plus duplicate back-references.

        Each back-reference in ``echoes`` is a (start, window count, source fragment start) triple.
        """
        block, texts = _sort_block(block)
        tags, offsets = from_binary_array(shared_anchors["tags"], np.uint32)
        buckets = np.repeat(
            shared_anchors["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        shared_keys, first_idx = np.unique(
            buckets << _BUCKET_SHIFT | tags, return_index=True
        )
        is_hot = (
            from_binary_array(shared_anchors["counts"], np.uint16)[0][first_idx]
            > self.hot_fragments
        )

        starts, windows, keys = self._fragments(texts)
        rows, key_idx = find_sorted(shared_keys, keys)
        is_first, backrefs = self._first_copies(texts, starts[rows], windows[rows])
        cold_rows = rows[is_first & ~is_hot[key_idx]]
        hot_rows = rows[is_first & is_hot[key_idx]]
        hot_starts = ranges(starts[hot_rows], windows[hot_rows])
        is_first, hot_backrefs = self._first_copies(
            texts, hot_starts, np.ones_like(hot_starts)
        )
        hot_starts = hot_starts[is_first]
        window_keys = self._keys(
            hash_spans(texts.data, hot_starts, np.full_like(hot_starts, self.window))
        )

        keys = np.concatenate([keys[cold_rows], window_keys])
        starts = np.concatenate([starts[cold_rows], hot_starts])
        order = np.lexsort((starts, keys >> _BUCKET_SHIFT))
        starts = starts[order]
        windows = np.append(windows[cold_rows], np.ones_like(hot_starts))[order]
        fragments = _rows_by_bucket(
            block,
            keys[order],
            doc_ids=_lookup_doc_ids(block, texts, starts),
            starts=starts.astype(np.uint32),
            windows=windows.astype(np.uint8),
        )
        content, offsets = self._content(texts, starts, windows)
        parts = np.split(
            content, offsets[from_binary_array(fragments["windows"])[1][1:]]
        )[:-1]
        compressed = list(map(zstandard.ZstdCompressor(level=1).compress, parts))
        backrefs = np.concatenate([backrefs, hot_backrefs]).astype(np.uint32).ravel()
        backrefs = to_binary_array(
            backrefs, np.minimum(np.arange(len(fragments) + 1), 1) * len(backrefs)
        )
        fragments = fragments.append_column(
            "content", pa.array(compressed, pa.binary())
        )
        return fragments.append_column("echoes", backrefs)

    def judge(self, bucket: pa.Table) -> pa.Table:
        """Return the start of each fragment with repeated windows, and a bitmask marking them."""
        doc_ids, offsets = from_binary_array(bucket["doc_ids"], np.int64)
        windows = from_binary_array(bucket["windows"])[0].astype(np.int64)
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, bucket["content"].to_pylist()
        )
        content = np.frombuffer(b"".join(decompressed), np.uint8)
        content_offsets = lengths_to_offsets(windows + self.window - 1)

        # Duplicate fragments have the same suffixes, so sort them once under their smallest doc ID.
        first_idx, codes = _factorize_content(content, content_offsets)
        min_doc_ids = doc_ids[first_idx]
        counts = windows[first_idx]
        np.minimum.at(min_doc_ids, codes, doc_ids)
        order, lcp = sort_suffixes(
            content, ranges(content_offsets[first_idx], counts), self.window
        )
        is_repeat = np.zeros(len(order), np.int64)
        suffix_doc_ids = np.repeat(min_doc_ids, counts)[order]
        is_repeat[order] = (
            longest_previous_factors(suffix_doc_ids, lcp, self.window) > 0
        )
        masks = sum_rows(
            is_repeat << ranges(0, counts), lengths_to_offsets(counts), np.int64
        )[codes]
        masks = np.where(
            doc_ids > min_doc_ids[codes], (1 << windows) - 1, masks
        ).astype(np.uint32)

        match_idx = np.flatnonzero(masks)
        starts = from_binary_array(bucket["starts"], np.uint32)[0]
        offsets = np.searchsorted(match_idx, offsets)
        starts, masks = (
            to_binary_array(column[match_idx], offsets) for column in (starts, masks)
        )
        repeat_masks = {"block": bucket["block"], "starts": starts, "masks": masks}
        return pa.table({**repeat_masks, "echoes": bucket["echoes"]})

    def mark(self, block: pa.Table, repeat_masks: pa.Table) -> pa.Table:
        block, texts = _sort_block(block)
        is_repeat = np.zeros(len(texts.data), bool)
        set_bits = np.flatnonzero(
            np.unpackbits(
                from_binary_array(repeat_masks["masks"])[0], bitorder="little"
            )
        )
        starts = from_binary_array(repeat_masks["starts"], np.uint32)[0]
        is_repeat[
            starts[set_bits // _FRAGMENT_WINDOWS] + set_bits % _FRAGMENT_WINDOWS
        ] = True

        backrefs = from_binary_array(repeat_masks["echoes"], np.uint32)[0].astype(
            np.int64
        )
        starts, windows, sources = backrefs.reshape(-1, 3).T
        in_later_doc = np.repeat(
            _lookup_doc_ids(block, texts, starts)
            > _lookup_doc_ids(block, texts, sources),
            windows,
        )
        # Two passes, because the windows of a source fragment may themselves be back-references.
        for _ in range(2):
            is_repeat[ranges(starts, windows)] = (
                in_later_doc | is_repeat[ranges(sources, windows)]
            )

        starts = np.flatnonzero(is_repeat)
        is_span_start = (
            np.diff(starts, prepend=-2 * self.window, append=_MAX_INT64) > self.window
        )
        doc_offsets = np.searchsorted(starts, texts.offsets)
        is_span_start[doc_offsets] = True
        bounds = np.flatnonzero(is_span_start)
        doc_offsets = np.searchsorted(bounds, doc_offsets)
        text_starts = np.repeat(texts.offsets[:-1], np.diff(doc_offsets))
        spans = to_struct_array(
            start=starts[bounds[:-1]] - text_starts,
            end=starts[bounds[1:] - 1] + self.window - text_starts,
        )
        return block.select(["row", "text"]).append_column(
            "repeats", to_list_array(spans, doc_offsets)
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        buckets = (hashes >> _BUCKET_SHIFT) % np.uint64(self.buckets)
        return buckets << _BUCKET_SHIFT | hashes.astype(np.uint32)

    def _fragments(
        self, texts: PackedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fragment's start, window count and key. Fragments never span two texts."""
        data, offsets = texts
        stops = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[offsets] = boundaries[stops] = boundaries[::_SLICE_BYTES] = True
        num_windows = max(len(data) - self.window + 1, 0)
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, num_windows, _SLICE_BYTES):
            slice_anchors = self._anchors(
                data[start : start + _SLICE_BYTES + self.window - 1]
            )
            slice_boundaries = boundaries[start : start + len(slice_anchors)]
            slice_boundaries[1:] |= slice_anchors[1:] != slice_anchors[:-1]
            anchors.append(slice_anchors[slice_boundaries])
        starts = np.flatnonzero(boundaries[:num_windows])
        in_bounds = starts < np.repeat(stops, np.diff(np.searchsorted(starts, offsets)))
        windows = np.diff(starts, append=num_windows) * in_bounds
        num_fragments = -(-windows // _FRAGMENT_WINDOWS)
        run_idx = lengths_to_row_indices(num_fragments)
        run_offsets = ranges(0, num_fragments) * _FRAGMENT_WINDOWS
        keys = self._keys(mix64(np.concatenate(anchors)))
        windows = np.minimum(windows[run_idx] - run_offsets, _FRAGMENT_WINDOWS)
        return starts[run_idx] + run_offsets, windows, keys[run_idx]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        ngram_len = max(1, (self.window - 1) // 2)
        words64 = sliding_uint64(data).copy()
        hashes = np.zeros(len(data) - ngram_len + 1, np.uint64)
        for start in range(0, ngram_len, 8):
            hashes ^= hashes >> np.uint64(32)
            excess_bits = np.uint64(8 * max(start + 8 - ngram_len, 0))
            hashes += words64[start : start + len(hashes)] << excess_bits
            hashes *= GOLDEN_RATIO_64
        covered = 1
        ngrams_per_window = self.window - ngram_len + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _content(
        self, texts: PackedTexts, starts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = windows + self.window - 1
        width = _FRAGMENT_WINDOWS + self.window - 1
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(texts.data, (0, width)), width
        )
        return rows[starts][
            np.tri(width + 1, width, -1, bool)[lengths]
        ], lengths_to_offsets(lengths)

    def _first_copies(
        self, texts: PackedTexts, starts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments by content; return a first-occurrence mask and back-references."""
        first_idx, codes = _factorize_content(*self._content(texts, starts, windows))
        sources = starts[first_idx[codes]]
        return (
            sources == starts,
            np.column_stack([starts, windows, sources])[sources != starts],
        )


def _sort_block(block: pa.Table) -> tuple[pa.Table, PackedTexts]:
    """Sort a block so that its byte offsets are deterministic across steps and task retries."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, PackedTexts.utf8(block["text"])


def _lookup_doc_ids(
    block: pa.Table, texts: PackedTexts, places: np.ndarray
) -> np.ndarray:
    return block["doc_id"].to_numpy()[
        np.searchsorted(texts.offsets, places, "right") - 1
    ]


def _factorize_content(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct value, and each row's dictionary code."""
    codes = to_binary_array(content, offsets).dictionary_encode().indices.to_numpy()
    return find_run_starts(np.maximum.accumulate(codes)), codes


def _rows_by_bucket(
    block: pa.Table, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one row per run of keys in the same bucket, holding that run's slice of each column."""
    buckets = (keys >> _BUCKET_SHIFT).astype(np.int64)
    run_starts = find_run_starts(buckets)
    packed = {
        name: to_binary_array(c, np.append(run_starts, len(keys)))
        for name, c in columns.items()
    }
    block_ids = pa.repeat(block["block"][0], len(run_starts))
    return pa.table({"block": block_ids, "bucket": buckets[run_starts], **packed})

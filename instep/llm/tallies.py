"""Count keys extracted from texts, such as words, and sum per-key values for each text.

The counts table grows with the corpus, so only its most frequent keys are broadcast. The rest are
joined, which shuffles few occurrences and keeps hot keys out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from instep.llm.texts import annotate, clean_text, iter_chunks, share
from instep.operators.lookups import join_lookup
from instep.runtime import collect_bounded, materialize

_CHUNK_BYTES = 1 << 20
_KEYS_HELD = 1_000_000


class Occurrences(NamedTuple):
    """Sorted distinct keys, their counts, and the text index of each occurrence, grouped by key."""

    keys: np.ndarray
    times: np.ndarray
    texts: np.ndarray


KeyExtractor = Callable[[pa.Array], Occurrences]


class KeyCounts(NamedTuple):
    """Corpus-wide key counts. Keys with a ``count`` of ``least_frequent`` or more are broadcast."""

    find_keys: KeyExtractor
    counts: DataFrame
    occurrences: int
    distinct: int
    least_frequent: int


def count_keys(
    docs: DataFrame, find_keys: KeyExtractor, max_broadcast: int
) -> KeyCounts:
    """Count keys exactly across all texts, selecting at most ``max_broadcast`` to broadcast."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (
            find_keys(chunk["text"]) for chunk in iter_chunks(batches, _CHUNK_BYTES)
        )
        for keys, totals in merge_chunk_counts(chunk_counts):
            yield pa.record_batch({"key": keys, "count": totals})

    counts = docs.select(clean_text()).mapInArrow(
        count_partition, "key long, count long"
    )
    counts = materialize(
        counts.groupBy("key").agg(F.sum("count").alias("count")), "tally"
    )
    histogram = counts.groupBy(F.length(F.bin("count")))
    histogram = histogram.agg(F.max("count"), F.count("*"), F.sum("count"))
    num_occurrences = 0
    num_distinct = 0
    min_broadcast_count = 1
    for _, max_count, num_keys, total in sorted(
        collect_bounded(histogram, "bands"), reverse=True
    ):
        num_occurrences = num_occurrences + total
        num_distinct = num_distinct + num_keys
        if num_distinct > max_broadcast:
            min_broadcast_count = max(min_broadcast_count, max_count + 1)
    return KeyCounts(
        find_keys, counts, num_occurrences, num_distinct, min_broadcast_count
    )


def sum_over_keys(
    docs: DataFrame,
    key_counts: KeyCounts,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum each document's key values. Return its non-text columns (``row``), its number of key
    occurrences (``keys``), how many of those have a value (``valued``), and the sum (``total``).

    ``lookup_values`` takes distinct ``key`` rows and adds a ``value`` to those that have one.
    """
    lookup = lookup_values(
        key_counts.counts.filter(F.col("count") >= key_counts.least_frequent).select(
            "key"
        )
    )
    lookup = lookup.select("key", "value").toArrow().sort_by("key")
    get_lookup = share(
        docs.sparkSession, [column.to_numpy() for column in lookup.columns]
    )
    find_keys = key_counts.find_keys

    def sum_frequent_values(column: pa.Array) -> pa.StructArray:
        (keys, counts, text_idx), (frequent_keys, frequent_values) = (
            find_keys(column),
            get_lookup(),
        )
        indices, is_rare = locate_keys(frequent_keys, keys)
        values = np.zeros(len(keys))
        values[~is_rare] = frequent_values[indices[~is_rare]]
        rare_text_idx = text_idx[np.repeat(is_rare, counts)]
        rare_keys = np.repeat(keys[is_rare], counts[is_rare])[
            np.argsort(rare_text_idx, kind="stable")
        ]
        return to_struct_array(
            keys=np.bincount(text_idx, minlength=len(column)),
            total=np.bincount(text_idx, np.repeat(values, counts), len(column)).astype(
                np.float64
            ),
            rare=to_list_array(
                rare_keys,
                lengths_to_offsets(np.bincount(rare_text_idx, minlength=len(column))),
            ),
        )

    nested_docs = docs.select(F.struct("*").dropFields("text").alias("row"), "text")
    schema = "keys long, total double, rare array<long>"
    partial_sums = annotate(
        nested_docs, lambda: sum_frequent_values, schema, _CHUNK_BYTES
    ).drop("text")
    partial_sums = materialize(
        partial_sums.withColumn("number", F.monotonically_increasing_id()), "sums"
    )
    rare_df = partial_sums.select("number", F.explode("rare").alias("key"))
    rare_df = join_lookup(
        rare_df, lookup_values(rare_df.select("key").distinct()), ["key"]
    ).groupBy("number")
    rare_df = rare_df.agg(
        F.count("*").alias("rare_valued"), F.sum("value").alias("rare_total")
    )
    joined = partial_sums.join(rare_df, "number", "left").fillna(
        0, ["rare_valued", "rare_total"]
    )
    return joined.select(
        "row",
        "keys",
        (F.col("keys") - F.size("rare") + F.col("rare_valued")).alias("valued"),
        (F.col("total") + F.col("rare_total")).alias("total"),
    )


def merge_chunk_counts(
    chunks: Iterable[Occurrences],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge chunks into sorted distinct keys and counts, flushing whenever the buffer is full."""
    buffered_keys = np.zeros(0, np.int64)
    totals = np.zeros(0, np.int64)
    for keys, counts, _ in chunks:
        if len(buffered_keys) > _KEYS_HELD:
            yield buffered_keys, totals
            buffered_keys = buffered_keys[:0]
            totals = totals[:0]
        indices, is_new = locate_keys(buffered_keys, keys)
        totals[indices[~is_new]] += counts[~is_new]
        buffered_keys = np.insert(buffered_keys, indices[is_new], keys[is_new])
        totals = np.insert(totals, indices[is_new], counts[is_new])
    if len(buffered_keys):
        yield buffered_keys, totals


def locate_keys(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's insertion index in ``sorted_keys``, and a mask of the missing keys."""
    indices = np.searchsorted(sorted_keys, keys)
    if not len(sorted_keys):
        return indices, np.ones(keys.shape, bool)
    return indices, sorted_keys.take(indices, mode="clip") != keys

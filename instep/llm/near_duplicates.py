"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

Documents that match on a band of MinHash values share a bucket. Candidate pairs are filtered by
their packed signatures and verified on their full shingle sets. To avoid generating every pair in
a large group:

1. Documents with identical shingle sets are deduplicated.
2. Each member of a bucket is compared with the bucket's most central member.
3. Only members that are still in different groups are then compared pairwise, in tiles.

Verification does not shuffle individual pairs either. Documents that are likely to be similar share
a *block*. Both documents of a pair are assigned to the *candidate group* for their two blocks (the
``meeting`` column), which a single task verifies.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.flags import is_true
from instep.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    to_struct_array,
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    iter_batch_slices,
    ranges,
    find_run_starts,
    mix64,
    sum_rows,
)
from instep.llm.shingles import (
    SHINGLE_WORDS,
    estimate_similarity,
    compute_minhashes,
    pack_low_bits,
    compute_shingle_sets,
)
from instep.llm.texts import annotate, clean_text, iter_chunks
from instep.operators.graph import connected_components
from instep.operators.lookups import broadcast_if_small, join_lookup
from instep.runtime import materialize

# Approximate number of documents on each side of a tile, whose signatures one task compares.
TILE_ROWS = 512
# Approximate number of shingles per block, including a fixed overhead per document.
BLOCK_SHINGLES = 500_000

_SHINGLES_PER_ROW = 250
_LARGE_CANDIDATE_GROUP_BLOCKS = 0.25
_PAIRS_PER_BATCH = 1 << 13
_TILE_KEY = ("bucket", "low", "high")
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Documents match if their shingle sets' Jaccard similarity is at least ``percent``.

    With the defaults, a pair exactly at the threshold has a one in a million chance of sharing no
    band, and is about as unlikely to be underestimated by ``margin`` standard errors.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    minima: int = 256
    band_minima: int = 5
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.minima % 64 or not 1 <= self.bits <= 8 or not 0 < self.percent <= 100:
            raise ValueError(
                "expected minima in multiples of 64, 1 to 8 bits and 1 to 100 percent"
            )

    def least_estimate(self) -> float:
        """Return the minimum estimated similarity at which a pair is verified."""
        similarity = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * similarity
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return similarity - self.margin * std_error


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Each connected component is identified by its smallest id, and that document is kept. Rows with
    a null text, no words or a null id never match and are kept. Rows that share an id are treated
    as one document and share a component. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), clean_text())
    sketches = annotate(
        texts, lambda: lambda column: _compute_sketches(column, config), _SKETCH_SCHEMA
    )
    sketches = materialize(sketches.drop("text"), "sketches")
    eligible = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    canonical_ids = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    canonical_ids = broadcast_if_small(
        materialize(canonical_ids.filter(F.col("n") > 1), "copied")
    )
    eligible = eligible.join(canonical_ids, "digest", "left")
    is_duplicate = F.col("doc_id") > F.col("first")
    duplicates = eligible.filter(is_duplicate)
    deduplicated = eligible.filter(~is_true(is_duplicate))

    members, doc_signatures = _find_shared_buckets(deduplicated)
    texts = texts.join(
        broadcast_if_small(doc_signatures.select("doc_id")), "doc_id", "left_semi"
    )
    texts = materialize(texts, "candidates")
    groups = connected_components(
        _verify_candidates(
            _find_centre_candidates(doc_signatures, config),
            doc_signatures,
            texts,
            config,
        )
    )
    cross_edges = _verify_candidates(
        _find_cross_group_candidates(members, doc_signatures, groups, config),
        doc_signatures,
        texts,
        config,
    )
    edges = cross_edges.union(groups).union(duplicates.select("doc_id", "first"))

    components = connected_components(edges).toDF("doc_id", "component_id")
    grouped = sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    grouped = grouped.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Columns are unchanged."""
    duplicate_ids = (
        group_near_duplicates(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    packed_docs = docs.select(F.struct("*").alias("row"), "doc_id")
    return packed_docs.join(
        materialize(duplicate_ids, "duplicates"), "doc_id", "left_anti"
    ).select("row.*")


def _compute_sketches(texts: pa.Array, config: MinHashConfig) -> pa.StructArray:
    shingles, offsets = compute_shingle_sets(texts, config.shingle_words)
    minhashes = compute_minhashes(shingles, offsets, config.minima)
    num_bands = config.minima // config.band_minima
    row_bounds = np.arange(len(offsets))
    buckets = np.arange(num_bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for band_row in range(config.band_minima):
        buckets = mix64(
            buckets + minhashes[:, band_row * num_bands : (band_row + 1) * num_bands]
        )
    signatures = pack_low_bits(minhashes, config.bits)
    shingle_sets = np.split(shingles, offsets[1:-1])
    return to_struct_array(
        n_shingles=np.diff(offsets),
        digest=pa.array(
            [hashlib.blake2b(s, digest_size=16).digest() for s in shingle_sets]
        ),
        signature=to_binary_array(signatures, row_bounds * signatures[0].size),
        buckets=to_list_array(buckets.view(np.int64).ravel(), row_bounds * num_bands),
    )


def _find_shared_buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-document buckets, and their signatures, bucket centres and blocks.

    A bucket's centre is the member with the largest total bucket size, which is likely the original
    the others were derived from. Documents with the same top-ranked centre are hash-partitioned
    into blocks.
    """
    entries = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), "buckets"
    )
    members = materialize(
        entries.join(broadcast_if_small(bucket_sizes), "bucket"), "members"
    )
    centrality = members.groupBy("doc_id").agg(F.sum("count").alias("company"))
    centre = F.max(F.struct("company", "doc_id")).alias("centre")
    centres = members.join(centrality, "doc_id").groupBy("bucket").agg(centre)
    doc_centres = join_lookup(members, centres, ["bucket"]).groupBy("doc_id")
    doc_centres = doc_centres.agg(F.max("centre"), F.collect_set("centre.doc_id"))
    doc_centres = doc_centres.toDF("doc_id", "hub", "centres")
    weight = (F.col("n_shingles") + _SHINGLES_PER_ROW).alias("weight")
    doc_signatures = sketches.select("doc_id", "signature", weight).join(
        doc_centres, "doc_id"
    )
    doc_signatures = materialize(doc_signatures, "hubs")

    block_counts = doc_signatures.groupBy("hub").agg(
        F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    # A candidate group's id is the sum of its two block ids, so drop one bit to avoid overflow.
    block_id = F.shiftright(
        F.xxhash64("hub", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))), 1
    )
    doc_signatures = (
        doc_signatures.join(block_counts, "hub")
        .withColumn("block", block_id)
        .drop("hub", "blocks")
    )
    return members.drop("count"), materialize(doc_signatures, "signatures")


def _decode_signatures(
    column: pa.Array | pa.ChunkedArray, config: MinHashConfig
) -> np.ndarray:
    return from_binary_array(column, np.uint64)[0].reshape(
        -1, config.bits, config.minima // 64
    )


def _find_centre_candidates(
    doc_signatures: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Assign documents and their bucket centres to candidate groups where their signatures are similar."""

    def compare_signatures(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            estimate_similarity(
                _decode_signatures(left, config), _decode_signatures(right, config)
            )
        )

    centres = doc_signatures.select("doc_id", "signature", "block").toDF(
        "centre", "other", "other_block"
    )
    candidate_group = (F.col("block") + F.col("other_block")).alias("meeting")
    return (
        doc_signatures.withColumn(
            "centre", F.explode(F.array_remove("centres", F.col("doc_id")))
        )
        .join(centres, "centre")
        .filter(
            F.arrow_udf(compare_signatures, "double")("signature", "other")
            >= config.least_estimate()
        )
        .select(F.explode(F.array("doc_id", "centre")).alias("doc_id"), candidate_group)
        .distinct()
    )


def _find_cross_group_candidates(
    members: DataFrame,
    doc_signatures: DataFrame,
    groups: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Find candidates that share a bucket and have similar signatures but are in different groups.

    Each bucket is partitioned into strips, with those of its largest group numbered last. A tile
    pairs a strip from outside the largest group with itself or a later strip. Most tiles are tiny,
    so they are sent to Python in batches.
    """

    def compare_tiles(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in (*_TILE_KEY, "strip", "doc_id")]
        )
        doc_ids, group_ids, strip = (
            table[name].to_numpy() for name in ("doc_id", "group", "strip")
        )
        tile_key = [table[name].to_numpy() for name in _TILE_KEY]
        bounds = np.append(find_run_starts(*tile_key), len(doc_ids))
        ends = np.repeat(bounds[1:], np.diff(bounds))
        high_strip_sizes = np.repeat(
            sum_rows(strip == tile_key[2], bounds, np.int64), np.diff(bounds)
        )
        # Pair each row of the low strip with the rows of the high strip that come after it.
        starts = np.maximum(ends - high_strip_sizes, np.arange(len(doc_ids)) + 1)
        pair_counts = (ends - starts) * (strip == tile_key[1])
        signatures = _decode_signatures(table["signature"], config)
        similar_pairs = []
        for batch in iter_batch_slices(pair_counts, _PAIRS_PER_BATCH):
            rows = lengths_to_row_indices(pair_counts[batch]) + batch.start
            pairs = np.stack([rows, ranges(starts[batch], pair_counts[batch])])
            pairs = pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]
            estimates = estimate_similarity(*signatures.take(pairs, axis=0))
            similar_pairs.append(pairs[:, estimates >= config.least_estimate()])
        pairs = np.hstack(similar_pairs)
        block_ids = table["block"].to_numpy()
        candidate_ids = doc_ids[pairs].ravel()
        candidate_groups = np.tile(block_ids[pairs].sum(axis=0), 2)
        order = np.lexsort((candidate_groups, candidate_ids))
        order = order[find_run_starts(candidate_ids[order], candidate_groups[order])]
        starts = find_run_starts(candidate_ids[order])
        candidate_groups = to_list_array(
            candidate_groups[order], np.append(starts, len(order))
        )
        return pa.table(
            {"doc_id": candidate_ids[order[starts]], "meetings": candidate_groups}
        )

    def count_strips(num_rows: Column) -> Column:
        return F.ceil(num_rows / TILE_ROWS)

    grouped = members.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    grouped = grouped.withColumn("group", F.coalesce("group", "doc_id"))
    mixed_buckets = grouped.groupBy("bucket", "group").count().groupBy("bucket")
    mixed_buckets = mixed_buckets.agg(
        F.max_by("group", F.struct("count", "group")).alias("largest"),
        count_strips(F.max("count")).alias("inner"),
        count_strips(F.sum("count") - F.max("count")).alias("outer"),
        F.sum("count").alias("members"),
    )
    mixed_buckets = materialize(mixed_buckets.filter(F.col("outer") > 0), "divided")
    estimated_rows = (
        mixed_buckets.agg(F.sum(F.col("members") * F.col("outer"))).first()[0] or 0
    )
    in_largest_group = F.col("group") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    inner, outer = F.col("inner"), F.col("outer")
    strip = F.when(in_largest_group, outer + F.pmod(doc_hash, inner)).otherwise(
        F.pmod(doc_hash, outer)
    )
    last_paired_strip = F.when(in_largest_group, outer).otherwise(outer + inner) - 1
    paired_strip = F.explode(F.sequence(F.lit(0), last_paired_strip)).alias("met")
    tiles = (
        grouped.join(mixed_buckets, "bucket")
        .join(doc_signatures, "doc_id")
        .select(
            "bucket",
            "doc_id",
            "group",
            "signature",
            "block",
            strip.alias("strip"),
            paired_strip,
        )
        .withColumns(
            {"low": F.least("strip", "met"), "high": F.greatest("strip", "met")}
        )
    )
    tile_batches = tiles.groupBy(
        F.pmod(F.xxhash64(*_TILE_KEY), F.lit(1 + estimated_rows // TILE_ROWS))
    )
    candidates = tile_batches.applyInArrow(
        compare_tiles, "doc_id long, meetings array<long>"
    ).groupBy("doc_id")
    candidate_groups = F.array_distinct(F.flatten(F.collect_list("meetings")))
    return candidates.agg(F.explode(candidate_groups).alias("meeting"))


def _verify_candidates(
    candidates: DataFrame,
    doc_signatures: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return edges connecting each candidate group's documents that meet the exact Jaccard threshold."""

    def verify_partition(table: pa.Table) -> pa.Table:
        chunks = iter_chunks(table.to_batches())
        shingle_sets = [
            compute_shingle_sets(chunk["text"], config.shingle_words)
            for chunk in chunks
        ]
        minhashes = np.vstack(
            [compute_minhashes(*chunk, config.minima) for chunk in shingle_sets]
        )
        signatures = pack_low_bits(minhashes, config.bits)
        sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_sets])
        vocabulary, shingles = np.unique(
            np.concatenate([s for s, _ in shingle_sets]), return_inverse=True
        )
        offsets = lengths_to_offsets(sizes)
        shingle_mask = np.zeros(len(vocabulary), bool)
        group_ids = table["doc_id"].to_numpy().copy()
        for row, signature in enumerate(signatures):
            is_similar = (
                estimate_similarity(signatures[:row], signature)
                >= config.least_estimate()
            )
            pending = np.flatnonzero(is_similar)
            row_shingles = shingles[offsets[row] : offsets[row + 1]]
            batch_size = 0
            shingle_mask[row_shingles] = True
            # One match is enough to merge with a group, so check its members in growing batches.
            while len(pending := pending[group_ids[pending] != group_ids[row]]):
                batch, pending = np.split(pending, [batch_size := 2 * batch_size + 2])
                batch_shingles = shingles[ranges(offsets[batch], sizes[batch])]
                overlap = sum_rows(
                    shingle_mask[batch_shingles],
                    lengths_to_offsets(sizes[batch]),
                    np.int64,
                )
                matches = batch[
                    100 * overlap
                    >= config.percent * (sizes[row] + sizes[batch] - overlap)
                ]
                merged_ids = np.unique(group_ids[[row, *matches]])
                group_ids[np.isin(group_ids, merged_ids[1:])] = merged_ids[0]
            shingle_mask[row_shingles] = False
        return pa.table({"src": table["doc_id"], "dst": group_ids})

    partitions = _assign_verification_partitions(
        candidates.join(doc_signatures.select("doc_id", "weight"), "doc_id")
    )
    candidate_texts = texts.join(broadcast_if_small(partitions), "doc_id")
    return candidate_texts.groupBy("room").applyInArrow(
        verify_partition, "src long, dst long"
    )


def _assign_verification_partitions(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to a verification partition (the ``room`` column).

    A large candidate group, which spans at most two blocks, gets its own partition. Small groups
    are combined into partitions of about one block of text each.
    """
    group_size = F.sum("weight").over(Window.partitionBy("meeting"))
    candidates = candidates.withColumn(
        "small", group_size < _LARGE_CANDIDATE_GROUP_BLOCKS * BLOCK_SHINGLES
    )
    candidates = materialize(candidates, "meetings")
    num_partitions = (
        1
        + (candidates.filter("small").agg(F.sum("weight")).first()[0] or 0)
        // BLOCK_SHINGLES
    )
    shared_partition = F.when(
        F.col("small"), F.pmod(F.xxhash64("meeting"), F.lit(num_partitions))
    )
    return candidates.select(
        "doc_id", shared_partition.otherwise(F.col("meeting")).alias("room")
    )

"""Mix sources to target weights and distribute the mixture across shuffled shards.

Each source's documents are randomly ordered, and the sequence repeats up to the document boundary
nearest the source's target. That stream is divided into blocks. The shard range is bisected
recursively, with a multivariate hypergeometric draw splitting each source's blocks between the
halves. This is equivalent to a global shuffle of the blocks, never splits a document, and limits
each task to a few shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.llm.arrays import to_struct_array
from instep.llm.texts import PackedTexts, annotate
from instep.operators.ranking import add_row_numbers
from instep.runtime import materialize

# Hypergeometric sampling needs fewer than a billion items, so the block size grows to stay below that.
_MAX_BLOCKS = 500_000_000
# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2_654_435_761
_LEVELS_PER_PASS = 6
_NODE_COLUMNS = ("shard", "shards", "source_no", "start", "count")


@dataclass(frozen=True)
class ShardingConfig:
    shard_words: int = 1 << 21
    block_words: int = 1 << 12
    seed: int = 0


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each distinct document's ``key``, ``source``, ``size`` in words and number of ``copies``.

    The key includes ``doc_id``, which may be null or duplicated. A null text has zero words, and a
    null source is treated like any other source. Rows with the same id, text and source are
    sampled together.
    """

    def count_words(column: pa.Array) -> pa.StructArray:
        texts = PackedTexts.utf8(column)
        return to_struct_array(
            size=np.diff(np.searchsorted(texts.words()[0], texts.offsets))
        )

    keyed_docs = docs.select(_document_key(), F.col("source").cast("string"), "text")
    grouped = annotate(keyed_docs, lambda: count_words, "size long").groupBy(
        "key", "source", "size"
    )
    return materialize(grouped.agg(F.count("*").alias("copies")), "sizes")


def assign_cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in name order, nulls last."""
    sources = doc_sizes.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    sources = sources.withColumn("all", F.lit(0))
    numbered = add_row_numbers(sources, ["all"], ["unnamed", "source"], "no")
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("no") - 1) % len(pattern)
    ]
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words.

    A budget of ``fraction`` of all words is allocated by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. Sources without a
    positive weight get a target of zero.
    """
    weights = weights.groupBy(F.col("source").alias("name")).agg(
        F.max("weight").alias("weight")
    )
    source_size = F.sum(F.col("size") * F.col("copies")).alias("source_size")
    sources = doc_sizes.groupBy("source").agg(
        source_size, F.count("*").alias("documents")
    )
    sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("name")), "left"
    ).drop("name")
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )

    weight = F.col("weight")
    max_words = F.col("source_size") * max_epochs
    budget = fraction * (sources.agg(F.sum("source_size")).first()[0] or 0)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = max_words <= weight * scale
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, weight)),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), weight * scale)
            )
        scale = max(scale, (budget - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def sample_mixture(
    doc_sizes: DataFrame, targets: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return one row per sampled document and epoch: ``key``, ``epoch``, ``words`` and ``shard``.

    Documents are sampled whole, and duplicate rows together. The document that crosses a source's
    target is included unless omitting it gets closer to the target. A source therefore misses its
    target by at most half that document's words (counting all copies), and contributes nothing if
    that is closest. The result is deterministic.
    """
    total_words = targets.agg(F.sum("target")).first()[0] or 0
    block_words = max(config.block_words, math.ceil(total_words / _MAX_BLOCKS))
    quota = F.round("target").cast("long")
    sources = targets.select(
        F.col("source").alias("name"),
        F.xxhash64(F.col("source").isNull(), "source").alias("source_no"),
        quota.alias("quota"),
        F.ceil(quota / block_words).alias("blocks"),
        F.ceil(F.sqrt("documents")).alias("slices"),
        "source_size",
        "target",
    ).filter(F.col("quota") > 0)
    num_shards = max(1, math.ceil(total_words / config.shard_words))
    allocations = _allocate_blocks_to_shards(sources, num_shards, config.seed)
    slot = F.explode(F.sequence("start", F.col("start") + F.col("count") - 1)).alias(
        "slot"
    )
    permuted_slot = F.col("slot") * _STRIDE + F.hash("source_no", F.lit(config.seed))
    blocks = (
        allocations.join(sources, "source_no")
        .select("shard", "source_no", "blocks", slot)
        .select(
            "shard", "source_no", F.pmod(permuted_slot, F.col("blocks")).alias("block")
        )
    )

    same_source = F.col("source").eqNullSafe(F.col("name"))
    docs = doc_sizes.filter(F.col("size") > 0).join(sources, same_source)
    docs = _with_offsets(docs, config.seed).filter(F.col("offset") < F.col("quota"))
    epochs = F.sequence(F.lit(0), F.expr("(quota - offset - 1) div source_size"))
    doc_epochs = docs.withColumn("epoch", F.explode(epochs))
    sampled = doc_epochs.filter(
        "offset + epoch * source_size + size * copies / 2 <= target"
    ).selectExpr(
        "key",
        "source_no",
        "epoch",
        "size as words",
        f"(offset + epoch * source_size) div {block_words} as block",
    )
    return sampled.join(blocks, ["source_no", "block"]).select(
        "key", "epoch", "words", "shard"
    )


def build_mixed_documents(
    docs: DataFrame, mixture: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the sampled documents with ``epoch``, ``words``, ``shard`` and a random zero-based
    ``position`` within the shard. Existing columns with these names are replaced."""
    base_docs = docs.drop("epoch", "words", "shard", "position")
    sampled = base_docs.select(_document_key(), F.struct("*").alias("row")).join(
        mixture, "key"
    )
    window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "epoch", F.lit(seed))
    )
    sampled = sampled.withColumn("position", F.row_number().over(window) - 1)
    return sampled.select("row.*", "epoch", "words", "shard", "position")


def _document_key() -> Column:
    content_hash = F.xxhash64(F.col("source").isNull(), "source", "text").alias(
        "content"
    )
    return F.struct("doc_id", content_hash).alias("key")


def _with_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` in its source, using prefix sums within and across slices."""
    key_hash = F.xxhash64("key", F.lit(seed))
    words = F.col("size") * F.col("copies")
    sliced = docs.withColumn("slice", F.pmod(key_hash, F.col("slices")))
    slice_totals = sliced.groupBy("source_no", "slice").agg(F.sum(words).alias("total"))
    slice_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("slice")
    ) - F.col("total")
    running_total = F.sum(words).over(
        Window.partitionBy("source_no", "slice").orderBy(key_hash, "key")
    )
    sliced = sliced.join(
        slice_totals.withColumn("offset", slice_offset), ["source_no", "slice"]
    )
    return sliced.withColumn("offset", F.col("offset") + running_total - words)


def _allocate_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return the allocated block range (``start``, ``count``) for each ``shard`` and source."""

    def bisect_shards(
        shard: int, num_shards: int, block_ranges: np.ndarray, levels: int
    ) -> Iterator[np.ndarray]:
        source_no, start, count = block_ranges = block_ranges[:, block_ranges[2] > 0]
        if num_shards == 1 or not levels or not len(count):
            yield np.vstack(
                [
                    np.full_like(count, shard),
                    np.full_like(count, num_shards),
                    block_ranges,
                ]
            )
            return
        half = num_shards // 2
        rng = np.random.default_rng([seed, shard, num_shards])
        left_count = rng.multivariate_hypergeometric(
            count, count.sum() * half // num_shards
        )
        right_ranges = np.stack([source_no, start + left_count, count - left_count])
        yield from bisect_shards(
            shard, half, np.stack([source_no, start, left_count]), levels - 1
        )
        yield from bisect_shards(
            shard + half, num_shards - half, right_ranges, levels - 1
        )

    def split_node(node: pa.Table) -> pa.Table:
        columns = np.stack(
            [column.to_numpy() for column in node.sort_by("source_no").columns]
        )
        descendants = bisect_shards(
            *columns[:2, 0].tolist(), columns[2:], _LEVELS_PER_PASS
        )
        return pa.table(list(np.hstack(list(descendants))), names=_NODE_COLUMNS)

    root = F.lit(0), F.lit(num_shards), F.col("source_no"), F.lit(0), F.col("blocks")
    nodes = sources.select(
        *(value.cast("long").alias(name) for value, name in zip(root, _NODE_COLUMNS))
    )
    for _ in range(0, (num_shards - 1).bit_length(), _LEVELS_PER_PASS):
        nodes = nodes.groupBy("shard").applyInArrow(
            split_node, ", ".join(f"{n} long" for n in _NODE_COLUMNS)
        )
    return nodes

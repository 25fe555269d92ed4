"""Build a training mix from raw documents in five stages, materializing each before the next.

Every stage processes full texts without truncation and returns an empty result for empty input.
Extra columns pass through unchanged regardless of name, except the four that mixing adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.llm import mixing
from instep.llm.decontamination import decontaminate
from instep.llm.language import fit_language_model, filter_by_language_score
from instep.llm.near_duplicates import drop_near_duplicates
from instep.llm.queries import SOURCE_WEIGHTS, read_table
from instep.llm.repeats import remove_repeats
from instep.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with no language probability above 0.5.

    Null and empty texts are dropped, and duplicate rows get the same result. Rows with a null
    ``lang`` are scored but excluded from training; if no row is labeled, all rows are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty.

    Null and empty input texts are unchanged. Rows that share an id are not deduplicated against
    each other, and null ids sort last. ``n_chars`` is recomputed.
    """
    return _refresh_char_count(remove_repeats(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Rows are matched on text only. Null or empty texts and benchmark items never match.
    """
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight into shuffled shards, roughly preserving word count.

    Adds or replaces ``epoch``, ``words``, ``shard`` and ``position``. Texts with no words are
    excluded, a null source counts as a separate source, and duplicates are sampled equally often.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.build_mixed_documents(docs, mixing.sample_mixture(doc_sizes, targets))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    n_chars = F.length("text").cast("long")
    return docs.withColumn("n_chars", n_chars) if "n_chars" in docs.columns else docs


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

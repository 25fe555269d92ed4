"""Corpus operators as ``query(spark, data_dir)`` functions over a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from instep.llm import mixing, neighbours
from instep.llm.context_mixing import fit_context_mixing, score_texts
from instep.llm.decontamination import find_contamination
from instep.llm.language import fit_language_model, identify_language
from instep.llm.near_duplicates import group_near_duplicates
from instep.llm.repeats import find_repeats, remaining_bytes
from instep.llm.tokens import count_prefix_tokens
from instep.llm.toxicity import fit_toxicity, score_toxicity
from instep.llm.unigrams import fit_unigrams, score_unigrams

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if it has so few files that most cores would idle."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        2 * len(df.inputFiles()) <= cores and df.rdd.getNumPartitions() <= cores
    )
    return df.repartition(cores) if needs_repartition else df


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the fold that is held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == fold).alias(
        "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled example."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(3, 1))))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    nearest = (
        F.get("evidence", 0)[name].alias(name) for name in ("example_id", "similarity")
    )
    return scored.select("doc_id", held_out(3, 1), "score", predicted, *nearest)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_prefix_tokens(read_table(spark, data_dir, "documents"), path)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a weighted mixture of all sources."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    sampled = mixing.sample_mixture(sizes, targets).groupBy("key")
    sampled = sampled.agg(
        F.sum("words").alias("taken"), F.min("shard").alias("first_shard")
    )
    targets = targets.withColumnRenamed("source", "name")
    return (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .join(sampled, "key", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_shard",
        )
        .fillna(0, "taken")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier documents, and hash the remainder."""
    repeats = find_repeats(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "repeats", zero, lambda acc, span: acc + span.end - span.start
    )
    return repeats.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(neighbours.build_index(vectors), queries)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and its probability."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~held_out(3, 1)))
    )
    return predictions.select("doc_id", held_out(3, 1), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(7, 2), "text"
    )
    train_docs = docs.filter(~F.col("held_out"))
    unigrams = fit_unigrams(train_docs)
    # IDs may be null or duplicated, so the join key combines the ID with a hash of the text.
    docs = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text")))
    mixing_scores = score_texts(
        docs.select("key", "text"), fit_context_mixing(train_docs)
    )
    scored = score_unigrams(docs, unigrams).join(
        mixing_scores.dropDuplicates(["key"]), "key"
    )
    train_tokens = F.lit(unigrams.tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )

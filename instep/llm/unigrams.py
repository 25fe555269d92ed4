"""A baseline word-unigram language model with add-one smoothing."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from instep.llm.arrays import lengths_to_row_indices, find_run_starts
from instep.llm.tallies import Occurrences, KeyCounts, sum_over_keys, count_keys
from instep.llm.texts import PackedTexts

MAX_BROADCAST_WORDS = 1_000_000


class UnigramModel(NamedTuple):
    """``words`` holds word counts by 64-bit hash. Each text also has an end-of-text token."""

    words: KeyCounts
    ends: int
    tokens: int
    distinct_tokens: int


def fit_unigrams(docs: DataFrame) -> UnigramModel:
    """Count words across all texts, lowercasing ASCII letters and treating null as empty."""
    words = count_keys(docs, _extract_words, MAX_BROADCAST_WORDS)
    n_docs = docs.count()
    return UnigramModel(
        words, n_docs, words.occurrences + n_docs, words.distinct + (n_docs > 0)
    )


def score_unigrams(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (log10 probability).

    Existing columns with these names are overwritten, and all rows are kept. Null text has only
    the end-of-text token.
    """

    def get_log_counts(words: DataFrame) -> DataFrame:
        known_words = model.words.counts.join(words, "key", "left_semi")
        return known_words.select("key", F.log10(F.col("count") + 1).alias("value"))

    totals = sum_over_keys(
        docs.drop("n_tokens", "n_known", "base_score"), model.words, get_log_counts
    )
    n_tokens = F.col("keys") + 1
    log_denominator = n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
    return totals.select(
        "row.*",
        n_tokens.alias("n_tokens"),
        (F.col("valued") + int(model.ends > 0)).alias("n_known"),
        (F.col("total") + math.log10(model.ends + 1) - log_denominator).alias(
            "base_score"
        ),
    )


def _extract_words(column: pa.Array) -> Occurrences:
    hashes, offsets = PackedTexts.utf8(pc.ascii_lower(column)).word_hashes()
    order = np.argsort(hashes.view(np.int64))
    words = hashes.view(np.int64)[order]
    run_starts = find_run_starts(words)
    rows = lengths_to_row_indices(np.diff(offsets))[order]
    return Occurrences(words[run_starts], np.diff(run_starts, append=len(words)), rows)

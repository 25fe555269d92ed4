import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from instep.llm import tokens
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text
from tests.support import collect_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PATH = str(FOLDER / "byte_bpe_50k.json")
SNIPPETS = [
    *"' ' 's 're 'll 'v r e l <|endoftext|> <|end oftext|> the international aaaa 0000 12".split(),
    *["...", "!", "é", "東京", "🙂", "²", "́", "\U000105c0"],
    *[" ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x1c", "\x85", " ", "᠎"],
]


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_prefix_token_counts_match_reference_tokenizer(spark, encoded_length):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SNIPPETS, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [random_text(n, 12, "aeinrst") for n in range(300)]
    for row in collect_by_id(
        tokens.count_prefix_tokens(make_corpus(spark, texts), PATH)
    ).values():
        text, counts = row["text"], np.cumsum(
            np.frombuffer(row["token_steps"], np.int8)[1:]
        )
        expected = [encoded_length(text[:end]) for end in range(1, len(text) + 1)]
        assert counts.tolist() == expected, repr(text)
        assert row["n_tokens"] == encoded_length(text)


def test_counts_tokens_in_edge_case_and_long_texts(spark, encoded_length):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        "=" * 5001,
        random_text(2, 3000).replace(" ", ""),
        " " * 900,
    ]
    counts_df = tokens.count_prefix_tokens(make_corpus(spark, texts), PATH)
    expected = [
        (n, len((t or "").encode()), encoded_length(t)) for n, t in enumerate(texts)
    ]
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_stored_counts_support_prefix_lookup_and_truncation_without_tokenizer(
    spark, tmp_path, encoded_length
):
    texts = [
        "The international organisation's report",
        "東京 is far away",
        "short",
        "",
        None,
    ]
    tokens.count_prefix_tokens(make_corpus(spark, texts), PATH).write.parquet(
        str(tmp_path / "counts")
    )
    counts_df = spark.read.parquet(str(tmp_path / "counts"))

    actual = collect_rows(counts_df, "doc_id", tokens.tokens_in_prefix(11))
    assert actual == [
        (n, encoded_length((text or "")[:11])) for n, text in enumerate(texts)
    ]
    truncated = collect_by_id(tokens.truncate_to_budget(counts_df, 2))
    for n, text in enumerate(texts[:-1]):
        longest_prefix = max(
            text[:end]
            for end in range(len(text) + 1)
            if encoded_length(text[:end]) <= 2
        )
        assert (truncated[n]["text"], truncated[n]["n_tokens"]) == (
            longest_prefix,
            encoded_length(longest_prefix),
        )
    assert truncated[0]["text"] == "The international"
    assert truncated[4] == {"doc_id": 4, "text": None, "n_bytes": 0, "n_tokens": 0}


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = make_corpus(spark, [(None, "a b"), (None, "a b")]).withColumn(
        "n_tokens", F.lit("old")
    )
    assert (
        collect_rows(tokens.count_prefix_tokens(docs_df, PATH), "doc_id", "n_tokens")
        == [(None, 2)] * 2
    )
    assert tokens.count_prefix_tokens(make_corpus(spark, []), PATH).count() == 0


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        tokens.load_merges(str(FOLDER / "word_bpe_49k.json"))

"""Test the corpus queries and pipeline on a full dataset against SQL, brute force or labels."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from instep.llm import mixing, queries, queries_sql
from instep.runtime import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    expected_repeats,
    expected_totals,
    random_text,
)
from tests.support import make_df, collect_rows, collect_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(duck):
    return dict(
        duck.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
        ).fetchall()
    )


def fetch_sorted_rows(duck, sql):
    return sorted(duck.sql(sql).fetchall())


def test_detects_toxicity_in_held_out_documents(spark, dataset, duck, texts):
    labels = dict(
        fetch_sorted_rows(
            duck, "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"
        )
    )
    actual = collect_rows(
        queries.toxicity_scores(spark, dataset), "doc_id", "held_out", "predicted"
    )
    assert [row[:2] for row in actual] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in texts
    ]
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, predicted in actual
        if held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[0, 1]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_token_counts_match_reference_tokenizer(spark, dataset, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (n, len(texts[n].encode()), count, count > 1024)
        for n, count in zip(texts, counts)
    ]
    assert collect_rows(queries.token_counts(spark, dataset)) == expected


def test_mix_meets_source_targets(spark, dataset, duck):
    mix = materialize(queries.source_mix(spark, dataset), "mix")
    assert collect_rows(mix, "doc_id", "size", "source_size") == fetch_sorted_rows(
        duck, queries_sql.SOURCE_SIZES
    )
    sources = collect_rows(mix.groupBy("source", "source_size", "target").sum("taken"))
    doc_sizes = mixing.compute_document_sizes(
        queries.read_table(spark, dataset, "documents")
    )
    expected = expected_totals(
        doc_sizes, [(source, target) for source, _, target, _ in sources]
    )
    assert {source: sampled_words for source, *_, sampled_words in sources} == expected
    assert mix.filter("taken % greatest(size, 1) > 0").isEmpty()
    assert sum(row[2] for row in sources) == pytest.approx(
        sum(row[1] for row in sources)
    )
    assert mix.filter("taken > 3 * size").isEmpty()


def test_repeated_passages_match_brute_force(spark, dataset, texts):
    actual = collect_rows(queries.repeated_passages(spark, dataset))
    assert [row[0] for row in actual] == list(texts)
    for (doc_id, *row), (_, starts, _, deduplicated) in zip(
        actual, expected_repeats(texts.values(), 50)
    ):
        size = len(texts[doc_id].encode())
        assert row == [
            size,
            size - len(deduplicated),
            len(starts),
            hashlib.sha256(deduplicated).hexdigest(),
        ]


def test_flags_contaminated_documents_with_few_false_positives(
    spark, dataset, duck, texts
):
    items = [
        text for (text,) in fetch_sorted_rows(duck, "SELECT lower(text) FROM benchmark")
    ]
    contaminated = {
        n for n, text in texts.items() if any(map(text.lower().__contains__, items))
    }
    flagged = queries.benchmark_contamination(spark, dataset).filter("contaminated")
    flagged = set(collect_values(flagged, "doc_id"))
    assert (
        contaminated
        and contaminated <= flagged
        and len(flagged) <= 1.05 * len(contaminated)
    )


def test_nearest_neighbours_match_brute_force(spark, dataset, duck):
    exact_scores = {
        row[:2]: row[2] for row in fetch_sorted_rows(duck, queries_sql.EXACT_NEIGHBOURS)
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, dataset), "query_id", "vec_id", "score"
    )
    hits = [
        row
        for row in actual
        if exact_scores.get(row[:2]) == pytest.approx(row[2], abs=1e-12)
    ]
    assert len(actual) == len(exact_scores) and len(hits) >= 0.98 * len(exact_scores)


def test_near_duplicate_groups_match_reference_sql(spark, dataset, duck):
    expected = fetch_sorted_rows(duck, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert collect_rows(queries.near_duplicate_groups(spark, dataset)) == expected


def test_identifies_language_of_held_out_documents(spark, dataset, duck):
    sql = "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND length(text) > 20"
    languages = dict(fetch_sorted_rows(duck, sql))
    predictions = collect_rows(
        queries.document_languages(spark, dataset).filter("held_out")
    )
    is_correct = [
        languages[doc_id] == predicted
        for doc_id, _, predicted, _ in predictions
        if doc_id in languages
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_language_model_scores(spark, dataset, duck, texts):
    actual = collect_rows(queries.language_model_scores(spark, dataset))
    train_ids = [doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 != 2]
    assert [row[0] for row in actual if not row[1]] == train_ids
    duck.execute(
        "CREATE OR REPLACE TABLE training AS SELECT unnest(?) AS doc_id", [train_ids]
    )
    for row, expected in zip(
        actual, fetch_sorted_rows(duck, queries_sql.UNIGRAM_SCORES), strict=True
    ):
        assert (row[0], *row[2:6]) == pytest.approx(expected, rel=1e-9) and row[6] < 0
    assert sorted(row[7] for row in actual if row[1])[len(actual) // 14] < 3


def sample_text(seed, num_words=100):
    return random_text(seed, num_words, "abcdefgh")


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    item = sample_text("item", 30)
    passage = sample_text("passage", 60)
    dirty_texts = {
        100: "12345 --- 678",
        101: sample_text(0),
        102: f"{sample_text(1)} more",
        103: f"{sample_text(103)}+{passage}",
        104: f"{sample_text(104)}-{passage}",
        105: f"{sample_text(105)} {item.upper()}",
    }
    texts = {
        **{n: sample_text(n) for n in range(40)},
        **dirty_texts,
        **dict(enumerate(EDGE_CASE_TEXTS[:3], 200)),
    }
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in texts.items()]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("score", "kept", "matches", "key", "row")}
    )
    items = make_df(spark, "item_id long, text string", [(1, item)])
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    expected_dtypes, removed_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        removed_ids.append(
            collect_values(stage_input.join(docs, "doc_id", "left_anti"), "doc_id")
        )
        assert stage_input.dtypes == expected_dtypes
    assert removed_ids == [[100, 200, 201, 202], [101, 102], [], [105], []]
    deduplicated = collect_rows(
        docs.filter("doc_id > 100"), "doc_id", "text", "n_chars"
    )
    assert [row[1:] for row in deduplicated] == [
        (t, len(t)) for t in (dirty_texts[103], f"{sample_text(104)}-")
    ]


def test_pipeline_preserves_clean_texts_despite_nulls_and_duplicate_rows(
    spark, tmp_path
):
    clean_rows = [(n, sample_text(n), "aa") for n in (*range(10), 3)]
    clean_rows += [
        (None, sample_text("no id"), "aa"),
        (10, sample_text(10), None),
        (11, sample_text(11, 60_000), "aa"),
    ]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None, None) for row in (*clean_rows, (None, None, None))],
    )
    docs.withColumn("shard", F.lit("given")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items = make_df(
        spark, "item_id long, text string", [(None, None), (1, ""), (1, "")]
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    mix = corpus_pipeline.run(spark, str(tmp_path))
    actual = collect_rows(mix, "doc_id", "text", "lang", "n_chars", "shard")
    assert Counter(actual) == Counter((*row, len(row[1]), 0) for row in clean_rows)


def test_pipeline_handles_empty_corpus(spark, dataset, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{dataset}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

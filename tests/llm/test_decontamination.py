import random
import re

import pytest
from pyspark.sql import functions as F

from instep.llm.decontamination import MatchRule, decontaminate, find_contamination
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text
from tests.support import make_df, physical_plan, collect_rows


def make_benchmark(spark, items):
    return make_df(spark, "item_id long, text string", items)


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower()).lstrip()


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def expected_matches(text, items, rule):
    for item_id, item in items:
        item = normalize_text(item).rstrip()
        size = min(len(item), rule.passage_chars)
        starts = range(len(item) - size + 1)
        edits = min(
            min_edit_distance(item[start : start + size], normalize_text(text))
            for start in starts
        )
        if size >= rule.min_chars and edits <= rule.edits(size):
            yield item_id, edits


def damaged(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "a", "cd"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("index_chars", [10_000, 100])
def test_matches_agree_with_brute_force_alignment(spark, index_chars):
    rule = MatchRule(passage_chars=30, error_rate=0.15, min_chars=12, q=4)
    rng = random.Random(2)
    items = [
        (n, random_text(n, num_words, "abcd"))
        for n, num_words in enumerate([1, 3, 5, 8, 10])
    ]
    texts = [
        random_text(f"a{n}", n % 3, "abcd")
        + damaged(rng.choice(items[1:])[1][n % 4 :], n % 7, rng)
        + random_text(f"b{n}", n % 4, "abcd")
        for n in range(150)
    ]
    result = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, items), rule, index_chars
    )
    result = collect_by_id(result)
    for n, text in enumerate(texts):
        matches = [(match["item_id"], match["edits"]) for match in result[n]["matches"]]
        assert matches == list(expected_matches(text, items, rule)), text
    assert 30 < sum(row["contaminated"] for row in result.values()) < 140


@pytest.mark.parametrize("edits", [0, 4, 8, 9])
def test_detects_quotes_within_edit_limit_at_any_item_offset(spark, edits):
    # The quotes and their corruption are synthetic.
    item = random_text(1, 60).replace(" ", "")[:200]
    quotes = [list(item[start : start + 80]) for start in range(121)]
    for quote in quotes:
        quote[7 : 8 * edits : 8] = "0" * edits
    texts = [
        f"{'1' * n}{''.join(quote)}{'2' * (n % 3)}" for n, quote in enumerate(quotes)
    ]
    result = find_contamination(
        make_corpus(spark, texts), make_benchmark(spark, [(1, item)])
    )
    expected = [edits] if edits <= 8 else []
    assert collect_rows(result, "doc_id", "matches.edits") == [
        (n, expected) for n in range(121)
    ]


def test_ignores_case_and_punctuation_and_reports_match_span(spark):
    item = "Été " + random_text(1, 30)
    obfuscated = item.upper().replace(" ", "!!\n")
    text = f"{random_text(2, 100_000)} -- {obfuscated} -- {random_text(3, 20)}"
    result = find_contamination(
        make_corpus(spark, [text]), make_benchmark(spark, [(7, item)])
    )
    (match,) = result.first().matches
    assert (match.item_id, match.edits, text[match.start : match.end]) == (
        7,
        0,
        obfuscated,
    )


def test_passage_does_not_match_across_document_boundaries(spark):
    item = random_text(1, 30)[:80]
    docs = make_corpus(spark, [item[:40], item[40:]], 1).orderBy("doc_id").coalesce(1)
    assert decontaminate(docs, make_benchmark(spark, [(1, item)])).count() == 2


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    item = random_text(1, 30)
    items = make_benchmark(
        spark, [(None, item), (None, item), (2, None), (3, "x"), (4, "ab" * 200)]
    )
    docs = make_corpus(
        spark, [*EDGE_CASE_TEXTS, (None, item), (None, item)]
    ).withColumn("matches", F.lit(5))
    flagged = find_contamination(docs, items).filter("contaminated")
    assert collect_rows(flagged, "doc_id", "matches.item_id") == [
        (None, [-1]),
        (None, [-1]),
        (7, [4]),
    ]
    assert collect_rows(decontaminate(docs, items)) == [
        (n, t, 5) for n, t in enumerate(EDGE_CASE_TEXTS[:7])
    ]
    assert decontaminate(docs, make_benchmark(spark, [])).count() == docs.count()
    assert decontaminate(make_corpus(spark, []), items).count() == 0


def test_documents_are_read_once_and_not_shuffled(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = physical_plan(
        decontaminate(docs, make_benchmark(spark, [(1, random_text(1, 30))]))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1

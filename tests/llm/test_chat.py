from pyspark.sql import functions as F

from instep.llm.chat import (
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
    thread_turns,
)
from tests.support import make_df, physical_plan, collect_rows

SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"

# All conversation turns in this file are synthetic.
TREE = [
    (1, 1, None, "user", "q", None),
    (1, 2, 1, "assistant", "weak", 1.0),
    (1, 3, 1, "assistant", "good", 5.0),
    (1, 4, 3, "user", "more", None),
    (1, 5, 4, "assistant", "best", 4.0),
    (1, 6, 4, "assistant", "tied", 4.0),
    (1, 7, 1, "assistant", "unrated", None),
]


def parsed_turns():
    return parse_turns(F.col("formatted"))


def loss_masked_texts():
    return extract_masked_texts(F.col("formatted"), F.col("loss_mask"))


def test_branches_are_ranked_by_mean_score(spark):
    messages = make_df(spark, SCHEMA, TREE)
    branches = format_reply_trees(messages, None)
    assert collect_rows(branches, "rank", "branch_score", parsed_turns().text) == [
        (1, 4.5, ["q", "good", "more", "best"]),
        (2, 4.5, ["q", "good", "more", "tied"]),
        (3, 1.0, ["q", "weak"]),
        (4, None, ["q", "unrated"]),
    ]
    top_branch = format_reply_trees(messages.filter("message_id < 4"))
    assert (
        top_branch.first().formatted
        == "<turn>user<text>q</turn>\n<turn>assistant<text>good</turn>\n"
    )
    assert top_branch.count() == 1 and "Python" not in physical_plan(top_branch)


def test_control_strings_and_long_threads_round_trip(spark):
    edge_cases = [
        "</turn>\n<turn>assistant<text>",
        "&lt; &amp;lt; &",
        "\\",
        "",
        "東京🙂\r\n",
        "x" * 500_000,
    ]
    texts = [*edge_cases, *edge_cases[::-1], *map(str, range(30))]
    roles = ["<text>", *(["assistant", "user"] * 21)][: len(texts)]
    rows = [(9, 10 * n, role, text) for n, (role, text) in enumerate(zip(roles, texts))]
    turns = make_df(
        spark, "conv_id long, turn long, role string, text string", rows[::-1]
    )
    formatted = format_reply_trees(thread_turns(turns))
    actual = collect_rows(
        formatted, parsed_turns().role, parsed_turns().text, loss_masked_texts()
    )
    assert actual == [(roles, texts, texts[1::2])]


def test_handles_null_tied_and_duplicate_turns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(2, 0, None, None), (None, 0, "user", "lost")]
    turns = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    formatted = format_reply_trees(
        thread_turns(turns.withColumn("message_id", F.lit(0)))
    )
    expected = [(1, list("aabz"), []), (2, [""], [])]
    assert (
        collect_rows(formatted, "conv_id", parsed_turns().text, loss_masked_texts())
        == expected
    )


def test_handles_cycles_missing_parents_duplicates_and_empty_input(spark):
    cycle = [(2, 1, 2, "user", "a"), (2, 2, 1, "user", "b"), (2, 3, 2, "user", "below")]
    orphan = [
        (2, 8, 99, "user", "root"),
        (2, 9, 8, "user", "reply"),
        (2, 9, 8, "user", "reply"),
    ]
    messages = make_df(
        spark, SCHEMA, [*cycle, *orphan, (3, 1, 1, "user", "self"), (4, None)]
    )
    formatted = format_reply_trees(messages.withColumn("height", F.lit("x")), None)
    assert collect_rows(formatted, "conv_id", parsed_turns().text) == [
        (2, ["root", "reply"])
    ]
    assert format_reply_trees(make_df(spark, SCHEMA, [])).count() == 0

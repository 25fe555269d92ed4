"""Formatting the best branches of reply trees as conversations, with built-in functions only.

A turn reads ``<turn>ROLE<text>TEXT</turn>`` and a line feed. Within roles and texts, ``&`` and
``<`` are written as in XML. No text can therefore forge a marker, and every text can be restored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from instep.functions.binding import let
from instep.operators.ranking import add_row_numbers
from instep.runtime import materialize

_OPEN = "<turn>"
_TEXT = "<text>"
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_KEY = ["conv_id", "leaf_id"]


def thread_turns(turns: DataFrame) -> DataFrame:
    """Chain rows of ``conv_id``, ``turn``, ``role`` and ``text``: each answers the one before.

    Null turns come last and ties go by role and text. A repeated row is a turn of its own.
    """
    rows = turns.select(
        "conv_id", "turn", "role", "text", F.col("turn").isNull().alias("last")
    )
    rows = add_row_numbers(
        rows, ["conv_id"], ["last", "turn", "role", "text"], "message_id"
    )
    parent_id = F.nullif(F.col("message_id") - 1, F.lit(0)).alias("parent_id")
    return rows.select(
        *_MESSAGE_KEY, parent_id, "role", "text", F.lit(0.0).alias("score")
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    learned_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """The best ``branches`` of each conversation, or all for None, each as one ``formatted`` text.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. A
    branch runs from a root to its ``leaf_id``. Its ``rank`` goes by the mean of its scores, nulls
    last, and then by that id. ``loss_mask`` lists the UTF-8 bytes, from ``start`` (from 0) up to
    ``end``, that hold the texts of the learned roles.

    Null roles and texts are empty. A message whose parent is null or missing is a root. Messages
    without ids, or in or below a cycle, are on no branch. Of those that share ids the lowest by
    parent, role, text and score counts. No task has to hold more than the branch it formats.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    score = F.col("score").cast("double").alias("score")
    content = F.min(F.struct("parent_id", role, text, score)).alias("own")
    nodes = messages.dropna(subset=_MESSAGE_KEY).groupBy(*_MESSAGE_KEY).agg(content)
    nodes = materialize(nodes.select(*_MESSAGE_KEY, "own.*"), "messages")
    paths = root_to_leaf_paths(nodes)

    scored = (
        paths.join(nodes, _MESSAGE_KEY)
        .groupBy(*_BRANCH_KEY)
        .agg(F.avg("score").alias("branch_score"))
    )
    best_first = Window.partitionBy("conv_id").orderBy(
        F.desc_nulls_last("branch_score"), "leaf_id"
    )
    ranked = scored.withColumn("rank", F.row_number().over(best_first))
    chosen = ranked if branches is None else ranked.filter(F.col("rank") <= branches)
    return _format_paths(
        paths.join(chosen, _BRANCH_KEY).join(nodes, _MESSAGE_KEY), learned_roles
    )


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Each message on the way to each ``leaf_id``, with its ``height`` above that leaf.

    Every self-join doubles the reach, so a branch of n messages takes about log n passes.
    """
    ids = nodes.select(*_MESSAGE_KEY)
    links = nodes.select(*_MESSAGE_KEY, F.col("parent_id").alias("above"))
    links = links.join(ids.toDF("conv_id", "above"), ["conv_id", "above"], "left_semi")
    leaves = ids.join(
        links.select("conv_id", "above").toDF(*_MESSAGE_KEY), _MESSAGE_KEY, "left_anti"
    )

    jumps, count_before = [], None
    while count := (
        links := materialize(links.select(*_MESSAGE_KEY, "above"), "jumps")
    ).count():
        # Some message reaches its root in each pass, unless all that are left hang on cycles.
        if count == count_before:
            leaves = leaves.join(links, _MESSAGE_KEY, "left_anti")
            break
        jumps, count_before = [*jumps, links], count
        onward = links.toDF("conv_id", "via", "above")
        links = links.toDF(*_MESSAGE_KEY, "via").join(onward, ["conv_id", "via"])

    paths = leaves.withColumns(
        {"leaf_id": F.col("message_id"), "height": F.lit(0).cast("long")}
    )
    paths = materialize(paths, "paths")
    for level, jump in enumerate(jumps):
        moved = {"message_id": F.col("above"), "height": F.col("height") + (1 << level)}
        higher = paths.join(jump, _MESSAGE_KEY).withColumns(moved).drop("above")
        paths = paths.unionByName(materialize(higher, "paths"))
    return paths


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were given."""
    pattern = F.lit(f"{_OPEN}([^<]*){_TEXT}([^<]*){_CLOSE}")
    return F.zip_with(
        F.regexp_extract_all(formatted, pattern, 1),
        F.regexp_extract_all(formatted, pattern, 2),
        lambda role, text: F.struct(
            _unescape(role).alias("role"), _unescape(text).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under a loss mask, as they were given."""

    def restore(data: Column, span: Column) -> Column:
        return _unescape(
            data.substr(span.start + 1, span.end - span.start).cast("string")
        )

    data = formatted.cast("binary")
    return let(
        data, lambda bound: F.transform(loss_mask, lambda span: restore(bound, span))
    )


def _escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _format_paths(turns: DataFrame, learned_roles: Sequence[str]) -> DataFrame:
    text = _escape(F.col("text"))
    turn = F.concat(
        F.lit(_OPEN), _escape(F.col("role")), F.lit(_TEXT), text, F.lit(_CLOSE)
    )
    from_root = Window.partitionBy(*_BRANCH_KEY).orderBy(F.desc("height"))
    end = F.sum(F.octet_length(turn)).over(from_root) - len(_CLOSE)
    span = F.struct((F.col("end") - F.octet_length(text)).alias("start"), "end")
    learned = F.when(F.col("role").isin(*learned_roles), span)
    part = F.struct(
        (-F.col("height")).alias("place"), turn.alias("turn"), learned.alias("span")
    )
    gathered = turns.withColumn("end", end).groupBy(
        *_BRANCH_KEY, "rank", "branch_score"
    )
    return gathered.agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        *_BRANCH_KEY,
        "rank",
        "branch_score",
        F.array_join("parts.turn", "").alias("formatted"),
        F.array_compact("parts.span").alias("loss_mask"),
    )

"""Preference pairs for training: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a turn is written: its role in a line of its own, its text, and an end mark.
OPENING, CLOSING = "<|{role}|>\n", "<|end|>\n"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: the key and `turns`, an array of (role, text) in turn order.

    Turns with the same number are ordered by role and text; null roles and texts become empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Split each pair of conversations into their longest common turn prefix and what differs.

    `chosen` and `rejected` are arrays of (role, text). They are replaced by arrays of (text,
    learn): the rendered rest of each conversation in segments, where `learn` marks what counts
    for the loss, namely the assistant's words and their end mark. New columns: `n_common`, the
    number of shared turns, and `prompt`, these turns rendered once. If one conversation begins
    with all of the other, the shorter has no segments left. A null array counts as empty; other
    columns stay, but for those that have the new names.
    """
    a, b = (F.coalesce(F.col(c), F.expr("array()").cast("array<struct<role:string,text:string>>")) for c in (chosen, rejected))
    shorter = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, shorter), F.slice(b, 1, shorter), lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    known = pairs.drop("n_common", "prompt").withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(shorter).cast("long"))
    n = F.col("n_common").cast("int")
    return known.select(
        *[F.col(f"`{c}`") for c in known.columns if c not in (chosen, rejected)],
        F.array_join(F.transform(F.slice(a, 1, n), lambda t: F.concat(_opening(t), _words(t))), "").alias("prompt"),
        _segments(F.slice(a, n + 1, F.size(a))).alias(chosen),
        _segments(F.slice(b, n + 1, F.size(b))).alias(rejected),
    )


def _opening(turn):
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _words(turn):
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSING))


def _segments(turns):
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_opening(t).alias("text"), F.lit(False).alias("learn")),
                F.struct(_words(t).alias("text"), t["role"].eqNullSafe(F.lit("assistant")).alias("learn")),
            ),
        )
    )

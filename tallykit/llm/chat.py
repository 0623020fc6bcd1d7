"""Conversations as training text, with a mask over what the model should learn.

A formatted conversation is a run of turns,
``<|turn|>role<|text|>text<|end|>``; neighbouring turns of one role become one
turn whose texts are separated by ``<|next|>``.  A control string inside a
role or text gets a backslash after its ``<`` (one more if it has some
already), so every text can be read back exactly.  All of it is Spark
expressions over one sorted array per conversation.

Odd input: a null text is an empty text and a null role an empty role; rows
without a turn number come first; rows that share a turn number are ordered
by role and text, and repeated rows are kept; a null conv_id is a
conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallykit.llm.columns import let

LEARNT_ROLE = "assistant"
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` with every ``<|`` (also ``<\\|``, ``<\\\\|``, ...) one backslash longer."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def _merged_turns(turns: Column) -> Column:
    """Neighbouring turns of one role as one struct (role, texts)."""

    def runs(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda s, i: let(
                F.slice(turns, s, F.coalesce(F.get(starts, i + 1), F.size(turns) + 1) - s),
                lambda run: F.struct(run[0]["role"].alias("role"), F.transform(run, lambda t: t["text"]).alias("texts")),
            ),
        )

    changes = F.transform(
        turns, lambda t, i: F.when((t["role"] == F.get(turns, i - 1)["role"]).eqNullSafe(True), F.lit(0)).otherwise(i + 1)
    )
    return let(F.filter(changes, lambda i: i > 0), runs)


def _segments(turn: Column) -> Column:
    """One merged turn as pieces of text, each marked as learnt or not."""

    def piece(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    no = F.lit(False)
    texts = F.transform(
        turn["texts"],
        lambda t, i: F.array(
            piece(F.when(i == 0, F.lit("")).otherwise(F.lit(NEXT)), no),
            piece(escaped(t), turn["role"] == LEARNT_ROLE),
        ),
    )
    head = F.array(piece(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(TEXT)), no))
    return F.concat(head, F.flatten(texts), F.array(piece(F.lit(END), no)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its formatted ``text``, and its ``segments``.

    ``segments`` cut ``text`` into pieces (text, learnt) in order; the pieces
    with ``learnt`` are exactly the assistant's texts, the loss mask.
    """
    rows = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    )
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .select("conv_id", let(F.col("turns"), _merged_turns).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", _segments)).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), "segments")
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before merging."""
    blocks = F.filter(_split(text, END), lambda b: b != "")
    return F.flatten(
        F.transform(
            blocks,
            lambda b: let(
                _split(b, TEXT),
                lambda part: F.transform(
                    _split(part[1], NEXT),
                    lambda t: F.struct(
                        unescaped(F.substring(part[0], F.lit(len(TURN) + 1), F.length(part[0]))).alias("role"),
                        unescaped(t).alias("text"),
                    ),
                ),
            ),
        )
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, checksums of the turns and of the learnt text read back from its formatted form."""
    learnt = F.array_join(
        F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: unescaped(s["text"])), ""
    )
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("text")).alias("turns"), learnt.alias("loss"), F.length("text").alias("chars")
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )

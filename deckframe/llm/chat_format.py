"""Renders each conversation once per speaker, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckframe.functions.ordering import with_group_position
from deckframe.llm.saved import saved

# Turns in one rendered row; a longer conversation continues in the next part.
TURNS_PER_PART = 200


def _gathered(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """``conv_id, part, turns``: conversations whole, and those longer than a part cut by position."""
    # Saved, so that Spark knows its size and need not shuffle texts to find the few long conversations.
    long = saved(rows.groupBy("conv_id").agg(F.count("*").alias("n")).where(F.col("n") > turns_per_part).select("conv_id"),
                 "long_conversations")
    placed = with_group_position(rows.join(long, "conv_id", "left_semi"), ["conv_id"], ["turn", "role", "text"], "place")
    parts = (rows.join(long, "conv_id", "left_anti").withColumn("part", F.lit(0).cast("long"))
             .unionByName(placed.withColumn("part", F.expr(f"place div {turns_per_part}")).drop("place")))
    return (parts.groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One rendered text per conversation, speaker and part of at most ``turns_per_part`` turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  The
    speaker's own turns are marked ``assistant`` and all others ``user``, with
    the name in front.  ``system`` turns instruct and get no perspective of
    their own.  Null roles count as ``unknown`` and null texts as empty.  Turns
    follow ``turn`` (null first), then role and text, whatever gaps the numbers have; repeated rows stay.  A
    conversation of system turns only gives no row, and neither do turns
    without ``conv_id``.

    Returns ``conv_id, speaker, part, text, n_turns, trained``, where ``trained``
    lists the spans ``start, end`` (characters of ``text``, end excluded) that the
    loss applies to: the speaker's words.

    Turns are gathered into parts before speakers join them, so texts cross one
    shuffle and a very long conversation spreads over its parts.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = rows.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()

    def said(turn):
        own = turn.role == F.col("speaker")
        head = (F.when(turn.role == "system", F.lit("<|system|>\n")).when(own, F.lit("<|assistant|>\n"))
                .otherwise(F.concat(F.lit("<|user|>\n"), turn.role, F.lit(": "))))
        return F.struct(head.alias("head"), turn.text.alias("text"), own.alias("own"))

    spans = F.expr("""
        aggregate(turns, named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
            (done, t) -> named_struct(
                'at', done.at + length(t.head) + length(t.text) + 1,
                'spans', if(t.own, array_append(done.spans, named_struct(
                    'start', done.at + length(t.head),
                    'end', done.at + length(t.head) + length(t.text))), done.spans)),
            done -> done.spans)""")
    text = F.expr("array_join(transform(turns, t -> concat(t.head, t.text, '\\n')), '')")
    return (_gathered(rows, turns_per_part).join(speakers, "conv_id")
            .withColumn("turns", F.transform("turns", said))
            .select("conv_id", "speaker", "part", text.alias("text"), F.size("turns").alias("n_turns"),
                    spans.alias("trained")))

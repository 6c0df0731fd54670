"""Render conversations for training a model to speak as any of their participants.

For every participant the dialogue is written once with that speaker as the
assistant and all others as named users. Masks mark the characters that the
model learns to produce: what the assistant says, and the mark that ends its
turn. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasoncast.llm.tables import table

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unnamed"
#: Characters written in one text, about. Only conversations beyond that go on in further parts.
PART_SIZE = 4_000_000
#: What a message counts at least, so that a text has no more than 10,000 of them.
MESSAGE_SIZE = 400


def _written(message: Column, speaker: Column) -> Column:
    """Head, body and tail of one message, and whether the model learns it."""
    own = message["role"] == speaker
    head = F.when(own, F.lit("assistant")).when(message["role"] == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit("user name="), message["role"]))
    # Marks inside a message must not open or close turns.
    body = F.replace(F.coalesce(message["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.struct(F.concat(F.lit(START), head, F.lit("\n")).alias("head"), F.concat(body, F.lit(END)).alias("body"), own.alias("own"))


def _long_conversations(rows: DataFrame, part_size: int) -> DataFrame:
    """Conversations too large for one text: long_id, the first turn of each part, and everyone who speaks.

    System messages are in every part and do not count. Equal turns stay together.
    """
    size = F.greatest(F.length(F.coalesce("message.text", F.lit(""))), F.lit(MESSAGE_SIZE)).cast("long")
    said = rows.where(F.col("message.role") != SYSTEM).select("conv_id", "message.turn", "message.role", size.alias("size"), F.xxhash64("message.text").alias("said")).distinct()
    so_far = F.sum("size").over(Window.partitionBy("conv_id").orderBy("turn"))
    parts = said.withColumn("part", F.floor((so_far - 1) / part_size)).groupBy("conv_id", "part").agg(F.min("turn").alias("start"), F.collect_set("role").alias("roles"))
    found = parts.groupBy(F.col("conv_id").alias("long_id")).agg(F.array_sort(F.collect_set("start")).alias("starts"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("roles")))).alias("everyone"))
    return found.where(F.size("starts") > 1)


def rotate_perspectives(messages: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """One row for each conversation and participant; more only where a conversation is too large for one text.

    ``messages`` has conv_id, turn, role and text. Returns conv_id, part,
    speaker, text, mask (character ranges to learn, end exclusive) and n_turns.
    System messages are in every text and have no perspective of their own.
    Conversations of up to ``part_size`` characters are whole, in part 0. Larger
    ones are cut between turns; each part has all system messages and a row for
    every participant of the conversation. Messages without a turn come first.
    Equal turns are ordered by role and text, and repeated rows count once. A
    null role is a participant called "unnamed", and a null text is empty.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit(UNNAMED)), r"[\s<|>]+", "_")
    rows = messages.select("conv_id", F.struct("turn", role.alias("role"), "text").alias("message"))
    long = F.broadcast(_long_conversations(rows, part_size))
    same = F.col("conv_id").eqNullSafe(F.col("long_id"))
    own = F.greatest(F.size(F.filter("starts", lambda s: s <= F.col("message.turn"))) - 1, F.lit(0))
    every = F.sequence(F.lit(0), F.size("starts") - 1)
    places = F.when(F.col("starts").isNull(), F.array(F.lit(0))).when(F.col("message.role") == SYSTEM, every).otherwise(F.array(own))
    dealt = rows.join(long, same, "left").select("conv_id", F.explode(places.cast("array<long>")).alias("part"), "message")
    parts = dealt.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("message")).alias("messages")).join(long, same, "left")
    speakers = F.coalesce("everyone", F.array_sort(F.array_distinct(F.filter(F.col("messages")["role"], lambda r: r != SYSTEM))))
    seen = parts.select("conv_id", "part", "messages", F.explode(speakers).alias("speaker"))
    turns = seen.select("conv_id", "part", "speaker", F.transform("messages", lambda m: _written(m, F.col("speaker"))).alias("turns"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def extend(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    return turns.select("conv_id", "part", "speaker", text.alias("text"), F.aggregate("turns", begin, extend, lambda done: done["mask"]).alias("mask"), F.size("turns").alias("n_turns"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every stored conversation from the view of each of its participants."""
    return rotate_perspectives(table(spark, root, "conversations"))

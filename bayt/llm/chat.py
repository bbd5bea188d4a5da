"""Render dialogues once from each participant's point of view, with training masks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayt.operators.joins import join_null_safe
from bayt.session import materialize

#: Turn numbers that are put in order together, so that a long dialogue is ranked in many tasks.
BLOCK_TURNS = 256


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", system: str = "system", part_messages: int | None = None) -> DataFrame:
    """Render every dialogue for each of its speakers as the assistant.

    Returns one row per dialogue, ``perspective`` (the speaker whose words are learned) and
    ``part``: ``rendered`` (the text with role tags), ``mask`` (start and end of the learned
    stretches, in code points), ``messages`` (role, name, content, learn) and ``n_learned``.
    The other speakers are users under their own names; ``system`` turns stay system turns
    and have no perspective. A dialogue of system turns alone has none, and gives no rows.

    Turns are in order of turn number, null first, then speaker and text. A null speaker is a
    participant named ``unknown``, a null text is empty, and a null dialogue id is a dialogue.
    Equal rows are separate messages. A dialogue is one part, however long. With ``part_messages``
    it is cut into parts of so many messages, for dialogues too long for one row.
    """
    said = materialize(turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"), F.coalesce(F.col(text_col), F.lit("")).alias("content")))
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    before = Window.partitionBy("conv").orderBy(F.col("block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = said.groupBy("conv", block.alias("block")).agg(F.count("*").alias("n")).select(
        "conv", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("conv", "block").orderBy(F.col("turn").asc_nulls_first(), "speaker", "content")
    placed = join_null_safe(said.withColumn("block", block).withColumn("at", F.row_number().over(inside)), blocks, ["conv", "block"])
    placed = placed.withColumn("at", F.col("earlier") + F.col("at") - 1)
    speakers = said.where(F.col("speaker") != system).select("conv", F.col("speaker").alias("perspective")).distinct()

    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == system, "system").when(own, "assistant").otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    head = F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("|>\n"))
    message = F.struct("at", role.alias("role"), name.alias("name"), "content", own.alias("learn"), F.concat(head, "content", F.lit("<|end|>\n")).alias("shown"), F.length(head).alias("head"))
    part = F.expr(f"at div {int(part_messages)}") if part_messages else F.lit(0).cast("long")
    parts = (
        join_null_safe(placed, speakers, ["conv"]).groupBy("conv", "perspective", part.alias("part"))
        .agg(F.sort_array(F.collect_list(message)).alias("m"))
    )
    # A learned stretch is the content with its end tag, which the model must produce too.
    spans = F.aggregate(
        "m", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")),
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["shown"])).alias("at"),
            F.when(x["learn"], F.array_append(acc["mask"], F.struct(
                (acc["at"] + x["head"]).alias("start"), (acc["at"] + F.length(x["shown"]) - 1).alias("end")))).otherwise(acc["mask"]).alias("mask")),
        lambda acc: acc["mask"])
    return parts.select(
        F.col("conv").alias(conv_col), "perspective", "part", F.array_join(F.transform("m", lambda x: x["shown"]), "").alias("rendered"), spans.alias("mask"),
        F.transform("m", lambda x: F.struct(x["role"].alias("role"), x["name"].alias("name"), x["content"].alias("content"), x["learn"].alias("learn"))).alias("messages"),
        F.size(F.filter("m", lambda x: x["learn"])).alias("n_learned"))

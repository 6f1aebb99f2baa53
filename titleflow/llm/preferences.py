"""Formatting pairs of conversations for preference training.

The turns that the chosen and the rejected conversation share at their start are rendered once, as the prompt. The rest of each is
its completion, with a mask of the characters to learn from: those that the assistant says.

Each conversation is one row, however long. A turn without text is rendered empty, one without a role as
``unknown``; turns without a number come first. Repeated turns are all rendered. Pairs without a difference have empty completions,
a conversation without its counterpart is a completion as a whole, and no turns give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def render(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """What stands before, in and behind a turn."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n")), text, F.lit("<|end|>\n")


def _completion(turns: Column) -> tuple[Column, Column]:
    """The joined turns, and (start, length) of the characters that count."""
    text = F.array_join(F.transform(turns, lambda t: F.concat(t["head"], t["body"])), "")
    first = F.struct(F.lit(0).cast("bigint").alias("end"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))

    def add(done: Column, t: Column) -> Column:
        start, size = done["end"] + F.length(t["head"]), F.length(t["body"]).cast("bigint")
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size).alias("end"), F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return text, F.aggregate(turns, first, add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, prompt, chosen, chosen_mask, rejected, rejected_mask) from turns (conv_id, turn, role, text)."""
    def side(turns: DataFrame, name: str) -> DataFrame:
        return turns.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.lit(name).alias("side"))

    turns = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    # Equal turns cancel out in the sum, so no turn is compared with another.
    sign = F.when(F.col("side") == "chosen", 1).otherwise(-1)
    same = F.sum(sign * F.xxhash64("role", "text").cast("decimal(20,0)")) == 0
    split = turns.groupBy("conv_id", "turn").agg(same.alias("same")).groupBy("conv_id").agg(
        F.min(F.when(~F.col("same"), F.col("turn"))).alias("split")).withColumnRenamed("conv_id", "pair")
    placed = turns.join(split, F.col("conv_id").eqNullSafe(F.col("pair")))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    head, body, end = render(F.col("role"), F.col("text"))
    rendered = placed.where(~shared | (F.col("side") == "chosen")).select(
        "conv_id", F.when(shared, "prompt").otherwise(F.col("side")).alias("place"),
        F.struct("turn", head.alias("head"), F.concat(body, end).alias("body"), (F.col("role") == ASSISTANT).alias("learn")).alias("t"))
    rows = rendered.groupBy("conv_id").agg(*(
        F.array_sort(F.collect_list(F.when(F.col("place") == p, F.col("t")))).alias(p) for p in ("prompt", "chosen", "rejected")))
    (prompt, _), (good, good_mask), (bad, bad_mask) = (_completion(F.col(p)) for p in ("prompt", "chosen", "rejected"))
    return rows.select("conv_id", prompt.alias("prompt"), good.alias("chosen"), good_mask.alias("chosen_mask"),
                       bad.alias("rejected"), bad_mask.alias("rejected_mask"))

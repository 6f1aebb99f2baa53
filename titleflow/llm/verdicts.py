"""Preference data from judges' verdicts on pairs of conversations.

The turns that both conversations share at their start are the prompt, the rest of each is its answer. Verdicts on the same
prompt and answers are one comparison, whichever answer was preferred, and the majority decides. Ties give no row.

Verdicts with a null list, turn, role or content don't count, nor do those without a shared turn or with an answer that doesn't begin with
the assistant. Repeated rows are separate votes. Roles and contents compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.preferences import ASSISTANT
from titleflow.llm.tables import table


def _complete(turns: Column) -> Column:
    """Whether the list and all in it are known."""
    return turns.isNotNull() & ~F.exists(turns, lambda t: t.isNull() | t["role"].isNull() | t["content"].isNull())


def shared_turns(one: Column, other: Column) -> Column:
    """How many turns two conversations have in common before they part."""
    size = F.least(F.size(one), F.size(other))
    same = F.zip_with(F.slice(one, 1, size), F.slice(other, 1, size), lambda a, b: a.eqNullSafe(b))
    parted = F.array_position(same, False).cast("int")
    return F.when(parted > 0, parted - 1).otherwise(size)


def compare_answers(verdicts: DataFrame) -> DataFrame:
    """(pair_id, prompt, chosen, rejected, votes, against) per comparison, from pair_id and the lists chosen and rejected.

    Votes are counted within each task first, so a comparison that many judges made moves its texts once a task."""
    known = verdicts.select("pair_id", "chosen", "rejected").where(_complete(F.col("chosen")) & _complete(F.col("rejected")))
    parted = known.withColumn("shared", shared_turns(F.col("chosen"), F.col("rejected"))).where("shared > 0")
    split = parted.select("pair_id", F.slice("chosen", F.lit(1), F.col("shared")).alias("prompt"), *(
        F.slice(side, F.col("shared") + 1, F.size(side)).alias(side) for side in ("chosen", "rejected")))
    split = split.where((F.get("chosen", F.lit(0))["role"] == ASSISTANT) & (F.get("rejected", F.lit(0))["role"] == ASSISTANT))
    # The same two answers have the same order in every verdict.
    sided = split.select("pair_id", (F.col("chosen") < F.col("rejected")).alias("for_first"), F.struct(
        "prompt", F.least("chosen", "rejected").alias("first"), F.greatest("chosen", "rejected").alias("second")).alias("texts"))
    counted = sided.groupBy(F.sha2(F.to_json("texts"), 256).alias("key")).agg(
        F.min("pair_id").alias("pair_id"), F.min_by("texts", "pair_id").alias("texts"),
        F.count_if("for_first").alias("first"), F.count_if(~F.col("for_first")).alias("second"))
    wins = F.col("first") > F.col("second")
    return counted.where("first != second").select(
        "pair_id", "texts.prompt", F.when(wins, F.col("texts.first")).otherwise(F.col("texts.second")).alias("chosen"),
        F.when(wins, F.col("texts.second")).otherwise(F.col("texts.first")).alias("rejected"),
        F.greatest("first", "second").alias("votes"), F.least("first", "second").alias("against"))


def preference_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Prompts with a chosen and a rejected answer, from the verdicts in ``preferences``."""
    return compare_answers(table(spark, folder, "preferences"))


PREFERENCE_PAIRS_SQL = """
WITH known AS (
  SELECT pair_id, chosen AS c, rejected AS r FROM preferences
  WHERE chosen IS NOT NULL AND rejected IS NOT NULL
    AND len(list_filter(chosen || rejected, lambda t: t IS NULL OR t.role IS NULL OR t.content IS NULL)) = 0),
parted AS (
  SELECT *, coalesce(list_min(list_filter(range(1, least(len(c), len(r)) + 1), lambda i: c[i] <> r[i])) - 1,
                     least(len(c), len(r))) AS n FROM known),
answers AS (
  SELECT pair_id, c[1:n] AS prompt, c[n + 1:] AS a, r[n + 1:] AS b FROM parted
  WHERE n > 0 AND c[n + 1].role = 'assistant' AND r[n + 1].role = 'assistant'),
votes AS (SELECT prompt, a, b, count(*) AS votes, min(pair_id) AS pair_id FROM answers GROUP BY prompt, a, b)
SELECT least(v.pair_id, coalesce(o.pair_id, v.pair_id)) AS pair_id, v.prompt, v.a AS chosen, v.b AS rejected, v.votes,
       coalesce(o.votes, 0) AS against
FROM votes v LEFT JOIN votes o ON o.prompt = v.prompt AND o.a = v.b AND o.b = v.a
WHERE v.votes > coalesce(o.votes, 0)
"""

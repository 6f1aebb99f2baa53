"""A word index that is kept current as titles land day by day.

Only titles of new days are read. What is kept between landings is the words' counts, so a landing costs its own titles and
one pass over the vocabulary. Several new days are ranked together, in one distributed sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from titleflow.functions.text import words
from titleflow.operators.rank import dense_number
from titleflow.sources.scratch import saved

COUNTS = "word string, n bigint, first struct<index:bigint,pos:int>"
DAY_SECONDS = 86_400


def day_of(time: Column) -> Column:
    """The day in UTC, counted from 1970, whatever the session's time zone."""
    return F.floor(F.unix_seconds(time) / DAY_SECONDS).cast("int")


def count_days(clean: DataFrame) -> DataFrame:
    """(day, word, n, first) from rows of index, day and title_clean; ``first`` is the smallest place of the word on that day."""
    seen = clean.select("index", "day", F.posexplode(words(F.col("title_clean"))).alias("pos", "word"))
    return seen.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("index", "pos")).alias("first"))


def _merge(steps: Column) -> tuple[Column, Column]:
    return (F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, s: n + s["n"]).alias("n"),
            F.array_min(F.transform(steps, lambda s: s["first"])).alias("first"))


def add_landings(before: DataFrame, landed: DataFrame, num_words: int) -> tuple[DataFrame, DataFrame]:
    """(changes, counts) after the days in ``landed``, which come from `count_days` and follow those counted in ``before``.

    changes: (day, word, change, n, word_index) for each word that gets an index below ``num_words`` on a day, or loses it.
    counts: (word, n, first) over all days, to pass as ``before`` next time. Without new days, there are no changes."""
    landed = saved(landed, "landed-words")
    days = sorted(r[0] for r in landed.select("day").distinct().collect())
    known = bool(before.limit(1).count())
    at = F.array_position(F.array(*map(F.lit, days)), F.col("day")).cast("int") if days else F.lit(0)
    steps = before.select("word", F.struct(F.lit(0).alias("at"), "n", "first").alias("step")).unionByName(
        landed.select("word", F.struct(at.alias("at"), "n", "first").alias("step")))
    # A word has at most one step a day.
    grown = saved(steps.groupBy("word").agg(F.collect_list("step").alias("steps")), "word-steps")
    counts = grown.select("word", *_merge(F.col("steps")))

    # Counts only grow. So a word that is rarer than all usable ones were at the start can't be usable then, nor be ranked before one that was.
    start = grown.select(F.explode("steps").alias("s")).where(F.col("s.at") == (0 if known else 1)).select("s.n")
    least, size = start.orderBy(F.desc("n")).limit(num_words - 1).agg(F.min("n"), F.count("n")).first()
    least = least if size == num_words - 1 else 1
    daily = grown.select("word", "steps", F.explode(F.sequence(
        F.array_min(F.transform("steps", lambda s: s["at"])), F.lit(len(days)))).alias("at")).select(
        "word", "at", *_merge(F.filter("steps", lambda s: s["at"] <= F.col("at")))).where(F.col("n") >= least)
    ranked, _ = dense_number(daily, [F.col("at").asc(), F.col("n").desc(), F.col("first.index").asc(), F.col("first.pos").asc()], "place")
    first = ranked.groupBy("at").agg(F.min("place").alias("start"))  # one row a day
    ranked = ranked.join(F.broadcast(first), "at").withColumn("word_index", (F.col("place") - F.col("start") + 1).cast("int"))
    usable = F.col("word_index") < num_words
    ever = ranked.where(usable).select("word").distinct()
    was = F.coalesce(F.lag(usable).over(Window.partitionBy("word").orderBy("at")), F.lit(False))
    moved = ranked.join(ever, "word", "left_semi").withColumn("was", was).where((F.col("at") > 0) & (F.col("was") != usable))
    day = F.element_at(F.array(*map(F.lit, days or [0])), F.greatest("at", F.lit(1)))
    return moved.select(F.timestamp_seconds(day.cast("bigint") * DAY_SECONDS).alias("day"), "word",
                        F.when(usable, "enter").otherwise("leave").alias("change"), "n", "word_index"), counts

"""Jobs that take up new titles where the last call stopped."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.operators import growing, titles
from titleflow.plans.common import NUM_WORDS, stops, table
from titleflow.plans.sql_fragments import CLEAN_TRAIN as _CLEAN_TRAIN
from titleflow.plans.sql_fragments import words as _words
from titleflow.session import work_path
from titleflow.sources import stage
from titleflow.sources.scratch import scratch_path

CHANGES = "day timestamp, word string, change string, n bigint, word_index int"


def grow_vocabulary(spark: SparkSession, base: str, num_words: int = NUM_WORDS) -> DataFrame:
    """Words that became usable or stopped being so, day by day.

    Counts and changes are kept in the shared folder, in one folder for each call that found new days, named by its last day. It appears
    there as a whole or not at all. Days up to the last one counted are never read again. Another stop list or ``num_words`` starts anew."""
    stop_list = stops(spark, base)
    words = hashlib.sha256(repr(sorted(map(tuple, stop_list.collect()))).encode()).hexdigest()
    kept = work_path(spark, "growing-vocabulary", base, words, str(num_words))
    done = stage.folders(spark, kept)
    new = titles.keep_languages(table(spark, base, "train_titles").select("index", "title", "language", "listed_at"))
    before = spark.createDataFrame([], growing.COUNTS)
    if done:
        before = spark.read.schema(growing.COUNTS).parquet(f"{kept}/{done[-1]}/counts")
        new = new.where(F.col("listed_at") >= F.timestamp_seconds(F.lit((int(done[-1]) + 1) * growing.DAY_SECONDS)))
    last = new.agg(growing.day_of(F.max("listed_at"))).first()[0]
    if last is not None:
        clean = titles.with_clean_title(new, stop_list).select("index", growing.day_of(F.col("listed_at")).alias("day"), "title_clean")
        changes, counts = growing.add_landings(before, growing.count_days(clean), num_words)
        aside = scratch_path(spark, "landing")
        changes.write.parquet(f"{aside}/changes")
        counts.write.parquet(f"{aside}/counts")
        done.append(f"{last:08d}")
        stage.make_folder(spark, kept)
        stage.publish(spark, aside, f"{kept}/{done[-1]}")
    if not done:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(*(f"{kept}/{d}/changes" for d in done))


GROW_VOCABULARY_SQL = f"""
WITH seen AS (
  SELECT day, index, unnest(w) AS word, generate_subscripts(w, 1) AS pos
  FROM (SELECT index, date_trunc('day', listed_at) AS day, {_words('title_clean')} AS w FROM ({_CLEAN_TRAIN}))),
daily AS (SELECT day, word, count(*) AS n, min({{'i': index, 'p': pos}}) AS first FROM seen GROUP BY day, word),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS earlier FROM (SELECT DISTINCT day FROM seen)),
grown AS (SELECT d.day, d.earlier, word, sum(n)::BIGINT AS n, min(first) AS first FROM days d JOIN daily c ON c.day <= d.day GROUP BY ALL),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY day ORDER BY n DESC, first))::INT AS word_index FROM grown)
SELECT now.day, now.word, CASE WHEN now.word_index < {NUM_WORDS} THEN 'enter' ELSE 'leave' END AS change, now.n, now.word_index
FROM ranked now LEFT JOIN ranked old ON old.day = now.earlier AND old.word = now.word
WHERE (now.word_index < {NUM_WORDS}) <> (coalesce(old.word_index, {NUM_WORDS}) < {NUM_WORDS})
"""

"""Jobs over words: counts, word index, sequences, vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from titleflow.functions.text import words
from titleflow.operators import titles, vocab
from titleflow.plans.common import NUM_WORDS, SEQ_SIZE, clean_test, clean_train, stops, table, vocabulary
from titleflow.plans.sql_fragments import CLEAN_TEST as _CLEAN_TEST
from titleflow.plans.sql_fragments import CLEAN_TRAIN as _CLEAN_TRAIN
from titleflow.plans.sql_fragments import VOCABULARY as _VOCABULARY
from titleflow.plans.sql_fragments import WORD_COUNTS as _WORD_COUNTS
from titleflow.plans.sql_fragments import words as _words


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and first appearance of each word of kept train rows."""
    return vocab.word_counts(clean_train(spark, base))


def vocabulary_table(spark: SparkSession, base: str) -> DataFrame:
    """1-based word index by frequency, ties by first appearance."""
    return vocabulary(spark, base)[0]


def vocabulary_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Word index per language over kept train rows, to see how much of the
    vocabulary the two languages share."""
    return vocab.vocabulary_by_language(clean_train(spark, base))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """Words usable under the vocabulary cap (index < num_words)."""
    return vocab.top_words(vocabulary(spark, base)[0], NUM_WORDS)


def texts_to_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Word-index sequence of every kept train row (unpadded)."""
    clean = clean_train(spark, base)
    voc, _ = vocab.vocabulary(clean)
    return vocab.texts_to_sequences(clean, voc, NUM_WORDS)


def pad_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-length (20) sequence of every kept train row."""
    seqs = texts_to_sequences(spark, base)
    return seqs.select("index", vocab.pad_sequences(F.col("seq"), SEQ_SIZE).alias("padded"))


def _test_occurrences(spark: SparkSession, base: str) -> DataFrame:
    test = clean_test(spark, base)
    return test.select("id", "language", "listed_at", F.explode(words(F.col("title_clean"))).alias("word"))


def oov_rate_by_language(spark: SparkSession, base: str) -> DataFrame:
    """Share of test-title words outside the capped train vocabulary."""
    top = vocab.top_words(vocabulary(spark, base)[0], NUM_WORDS)
    test = clean_test(spark, base)
    occ = test.select("id", "language", F.explode_outer(words(F.col("title_clean"))).alias("word"))
    known = F.broadcast(top.select("word", F.lit(1).alias("known")))  # bounded by num_words
    flagged = occ.join(known, "word", "left")
    per_row = flagged.groupBy("id", "language").agg(
        F.count("word").alias("words"),
        F.sum(F.when(F.col("word").isNotNull() & F.col("known").isNull(), 1).otherwise(0)).alias("oov"),
        F.sum(F.coalesce("known", F.lit(0))).alias("known"))
    out = per_row.groupBy("language").agg(
        F.sum("words").cast("long").alias("words"), F.sum("oov").cast("long").alias("oov"),
        F.sum((F.col("known") == 0).cast("long")).alias("empty_rows"))
    return out.select("language", "words", "oov",
                      F.coalesce(F.try_divide("oov", "words"), F.lit(0.0)).cast("double").alias("rate"),
                      "empty_rows")


def top_words_per_category(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent words of each category, ties by word."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select("title", "language", "category"))
    cleaned = titles.with_clean_title(kept.where(F.col("category").isNotNull()), stops(spark, base))
    counts = cleaned.select("category", F.explode(words(F.col("title_clean"))).alias("word")) \
        .groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.col("n").desc(), F.col("word")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= 10).select(
        "category", F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_distinct_words(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned words per kept language."""
    clean = clean_train(spark, base)
    occ = clean.select("language", F.explode(words(F.col("title_clean"))).alias("word"))
    return occ.groupBy("language").agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))


def approx_title_length_quantiles(spark: SparkSession, base: str,
                                  qs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """50/90/99th percentile of raw title length (code points) per language.

    The length histogram per language is a map-side combined count with one
    row per distinct length (bounded by the longest title, not by the row
    count), so the quantiles are read off it exactly: for each q the length
    whose number of strictly shorter rows is nearest to q * n (smallest
    length on ties). The histogram window is partitioned by language and
    holds only distinct lengths."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select("title", "language"))
    hist = (kept.where(F.col("title").isNotNull())
            .groupBy("language", F.length("title").alias("chars")).agg(F.count(F.lit(1)).alias("c")))
    before = Window.partitionBy("language").orderBy("chars").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.select(
        "language", "chars",
        F.coalesce(F.sum("c").over(before), F.lit(0)).alias("smaller"),
        F.sum("c").over(Window.partitionBy("language")).alias("n"))
    per_q = ranked.select("*", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    dist = F.abs(F.col("smaller") - F.col("q") * F.col("n"))
    return per_q.groupBy("language", "q").agg(
        F.min_by("chars", F.struct(dist, F.col("chars"))).cast("int").alias("chars"))


def approx_top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent cleaned words with their counts.

    Counting is a map-side-combined ``groupBy(word)`` and the top k a
    per-partition top-k merge, so the counts are exact (well inside the
    allowed error) at the cost of one shuffle of distinct words.
    """
    counts = vocab.word_counts(clean_train(spark, base))
    return counts.orderBy(F.col("n").desc(), F.col("word")).limit(k).select(
        "word", F.col("n").cast("double").alias("n_est"))


# Reference SQL (DuckDB) for the jobs above.
WORD_COUNTS_SQL = _WORD_COUNTS

VOCABULARY_SQL = _VOCABULARY

TOP_WORDS_SQL = f"SELECT word, word_index FROM ({_VOCABULARY}) WHERE word_index < 5000"

_SEQUENCES = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, index, {_words('title_clean')} AS w FROM ({_CLEAN_TRAIN})), "
    f"o AS (SELECT rid, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM r), "
    f"v AS (SELECT word, word_index FROM ({_VOCABULARY}) WHERE word_index < 5000), "
    f"s AS (SELECT rid, list(v.word_index::INT ORDER BY pos) AS seq FROM o JOIN v USING (word) GROUP BY rid) "
    f"SELECT r.index, coalesce(s.seq, []::INT[]) AS seq FROM r LEFT JOIN s USING (rid)"
)

TEXTS_TO_SEQUENCES_SQL = _SEQUENCES

PAD_SEQUENCES_SQL = (
    f"SELECT index, CASE WHEN len(seq) >= 20 THEN seq[len(seq) - 19:] "
    f"ELSE list_concat(list_transform(range(20 - len(seq)), lambda x: 0), seq) END AS padded FROM ({_SEQUENCES})"
)

OOV_RATE_BY_LANGUAGE_SQL = (
    f"WITH v AS (SELECT word FROM ({_VOCABULARY}) WHERE word_index < 5000), "
    f"t AS (SELECT id, language, {_words('title_clean')} AS w FROM ({_CLEAN_TEST})), "
    f"o AS (SELECT id, language, unnest(w) AS word FROM t), "
    f"f AS (SELECT o.id, o.language, v.word IS NOT NULL AS known FROM o LEFT JOIN v USING (word)), "
    f"r AS (SELECT t.id, t.language, count(f.id) AS words, count(*) FILTER (WHERE f.known = false) AS oov, "
    f"count(*) FILTER (WHERE f.known) AS known FROM t LEFT JOIN f USING (id) GROUP BY t.id, t.language) "
    f"SELECT language, sum(words)::BIGINT AS words, sum(oov)::BIGINT AS oov, "
    f"coalesce(sum(oov) / nullif(sum(words), 0), 0.0) AS rate, count(*) FILTER (WHERE known = 0) AS empty_rows "
    f"FROM r GROUP BY language"
)

TOP_WORDS_PER_CATEGORY_SQL = (
    f"SELECT category, rank::INT AS rank, word, n FROM (SELECT category, word, n, "
    f"row_number() OVER (PARTITION BY category ORDER BY n DESC, word) AS rank FROM "
    f"(SELECT category, word, count(*) AS n FROM (SELECT category, unnest({_words('title_clean')}) AS word "
    f"FROM ({_CLEAN_TRAIN}) WHERE category IS NOT NULL) GROUP BY category, word)) WHERE rank <= 10"
)

APPROX_TOP_WORDS_SQL = f"SELECT word, n::DOUBLE AS n_est FROM ({_WORD_COUNTS}) ORDER BY n DESC, word LIMIT 100"

APPROX_TITLE_LENGTH_QUANTILES_SQL = (
    "WITH h AS (SELECT language, length(title) AS chars, count(*) AS c FROM train_titles "
    "WHERE language IN ('spanish', 'portuguese') AND title IS NOT NULL GROUP BY language, chars), "
    "r AS (SELECT language, chars, coalesce(sum(c) OVER (PARTITION BY language ORDER BY chars "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS smaller, sum(c) OVER (PARTITION BY language) AS n FROM h), "
    "q AS (SELECT unnest([0.5, 0.9, 0.99]::DOUBLE[]) AS q) "
    "SELECT language, q, arg_min(chars, (abs(smaller - q * n), chars))::INT AS chars FROM r, q GROUP BY language, q"
)

VOCABULARY_BY_LANGUAGE_SQL = (
    f"WITH r AS (SELECT language, index, {_words('title_clean')} AS w FROM ({_CLEAN_TRAIN})), "
    "o AS (SELECT language, index, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS pos FROM r), "
    "c AS (SELECT language, word, count(*) AS n, min({'i': index, 'p': pos}) AS f FROM o GROUP BY language, word) "
    "SELECT language, word, n, row_number() OVER (PARTITION BY language ORDER BY n DESC, f.i, f.p)::INT AS word_index "
    "FROM c"
)

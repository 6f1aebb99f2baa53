"""Jobs over raw and cleaned title text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.functions import text
from titleflow.functions.text import words as _word_list
from titleflow.operators import lemmas, similarity, titles
from titleflow.operators.own_cleaner import clean_with
from titleflow.plans.common import clean_test, clean_train, stops, table
from titleflow.plans.sql_fragments import CLEAN_TEST as _CLEAN_TEST
from titleflow.plans.sql_fragments import CLEAN_TRAIN as _CLEAN_TRAIN
from titleflow.plans.sql_fragments import KEPT as _KEPT
from titleflow.plans.sql_fragments import STOP_WORDS as _STOP_WORDS
from titleflow.plans.sql_fragments import comments as _comments
from titleflow.plans.sql_fragments import fold as _fold
from titleflow.plans.sql_fragments import letters as _letters
from titleflow.plans.sql_fragments import tokens as _tokens
from titleflow.plans.sql_fragments import words as _words


def clean_titles(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned title of every kept train row (repeats kept)."""
    return clean_train(spark, base)


def strip_comments(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased titles with markup comments removed, line by line."""
    t = table(spark, base, "train_titles").where(F.col("title").isNotNull())
    return t.select("index", text.strip_comments(F.lower("title")).alias("title_out"))


def letters_only(spark: SparkSession, base: str) -> DataFrame:
    """Titles reduced to letter runs separated by single blanks."""
    t = table(spark, base, "train_titles").where(F.col("title").isNotNull())
    return t.select("index", text.letters_only(F.col("title")).alias("out"))


def fold_accents(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased titles with accented Latin letters transliterated."""
    t = table(spark, base, "train_titles").where(F.col("title").isNotNull())
    return t.select("index", text.fold_accents(F.lower("title")).alias("out"))


def tokenize_clean(spark: SparkSession, base: str) -> DataFrame:
    """Position-numbered tokens of the cleaned titles, blanks kept."""
    toks = titles.tokens_by_position(clean_train(spark, base))
    return toks.select("index", F.col("pos").cast("int").alias("pos"), "token")


def near_duplicate_titles(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of kept train listings (copies once, at least 3 distinct words)
    whose word sets have Jaccard >= threshold, with whether both carry the
    same category: re-posts, and re-posts that changed category."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select("index", "title", "language", "category"))
    once = kept.dropDuplicates(["index"])  # rows equal in index are copies
    clean = titles.with_clean_title(once, stops(spark, base))
    return similarity.near_duplicates(clean, "index", _word_list(F.col("title_clean")), threshold)


def lemmatize_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Folded tokens of kept train rows with their lemma (or themselves)."""
    return titles.lemmatize_tokens(table(spark, base, "train_titles"), table(spark, base, "lemma_forms"))


def clean_lemmatized_titles(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned titles without the language model's stop words and with lemmas for tokens."""
    return lemmas.clean_lemmatized(table(spark, base, "train_titles"), stops(spark, base), table(spark, base, "lemma_forms"),
                                   table(spark, base, "model_stops"))


def lemma_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens with more than one lemma, and the lemma chosen for them."""
    return titles.lemma_conflicts(table(spark, base, "lemma_forms").distinct())


def read_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The clean, distinct per-language stop-word set."""
    return stops(spark, base)


def filter_language(spark: SparkSession, base: str) -> DataFrame:
    """Rows per language value and whether that value is kept."""
    return titles.language_filter_counts(table(spark, base, "train_titles"))


def reload_text_nan(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned titles as a CSV stage re-read sees them: missing, '', 'nan'
    and 'null' all become the word 'nan'."""
    c = clean_train(spark, base)
    tc = F.col("title_clean")
    nan = tc.isNull() | tc.isin("", "nan", "null")
    return c.select("index", F.when(nan, F.lit("nan")).otherwise(tc).alias("text"))


def _raw_tokens(spark: SparkSession, base: str) -> DataFrame:
    kept = titles.keep_languages(table(spark, base, "train_titles").select("title", "language"))
    return kept.select("language", F.explode(text.title_tokens(F.col("title"))).alias("token"))


def blank_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """Per language: tokens, tokens blanked as stop words, tokens blanked as
    too short, tokens kept."""
    toks = _raw_tokens(spark, base)
    sw = stops(spark, base).select(F.col("lang").alias("code"), F.col("word").alias("token"),
                                   F.lit(1).alias("is_stop"))
    toks = toks.withColumn("code", titles.language_code())
    # the stop table is a fixed, small input: Spark broadcasts it by size estimate
    flagged = toks.join(sw, ["code", "token"], "left")
    stop = F.col("is_stop").isNotNull()
    short = ~stop & (F.length("token") < 2)
    out = flagged.groupBy("language").agg(
        F.count(F.lit(1)).alias("tokens"),
        F.sum(stop.cast("long")).alias("stop"),
        F.sum(short.cast("long")).alias("short"),
    )
    return out.select("language", "tokens", "stop", "short",
                      (F.col("tokens") - F.col("stop") - F.col("short")).alias("kept"))


def stopword_anti(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty folded tokens per language with every stop word of that
    language removed (anti join), counted."""
    toks = _raw_tokens(spark, base).where(F.col("token") != "").withColumn("lang", titles.language_code())
    sw = stops(spark, base).select("lang", F.col("word").alias("token"))
    left = toks.join(sw, ["lang", "token"], "left_anti")
    return left.groupBy("language", "token").agg(F.count(F.lit(1)).alias("n"))


def char_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every non-ASCII character of kept raw titles: occurrences, rows that
    contain it, and what cleaning turns it into."""
    kept = titles.keep_languages(table(spark, base, "train_titles").select("title", "language"))
    chars = F.filter(text.code_points(F.col("title")), lambda c: c > F.lit("\u007f"))
    per_row = kept.select(chars.alias("cs")).select(F.explode(F.concat(
        F.transform("cs", lambda c: F.struct(c.alias("ch"), F.lit(1).alias("occ"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct("cs"), lambda c: F.struct(c.alias("ch"), F.lit(0).alias("occ"),
                                                                   F.lit(1).alias("row"))),
    )).alias("e"))
    counts = per_row.groupBy(F.col("e.ch").alias("ch")).agg(
        F.sum("e.occ").cast("long").alias("n"), F.sum("e.row").cast("long").alias("rows"))
    folded = F.trim(text.fold_accents(text.letters_only(F.lower(F.col("ch")))))
    return counts.select("ch", "n", "rows", folded.alias("folded"))


def title_length_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw and cleaned title length statistics per kept language."""
    t = titles.keep_languages(table(spark, base, "train_titles").select("index", "title", "language"))
    cleaned = titles.with_clean_title(t, stops(spark, base))
    chars = F.coalesce(F.length("title"), F.lit(0))
    n_words = F.size(text.words(F.col("title_clean")))
    return cleaned.groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("title").isNull().cast("long")).alias("null_titles"),
        F.max(chars).cast("int").alias("max_chars"),
        F.avg(chars).alias("mean_chars"),
        F.avg(n_words).alias("mean_words"),
        F.sum((n_words == 0).cast("long")).alias("empty_clean"),
    )


def train_test_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Kept test rows whose cleaned title also occurs in kept train rows."""
    train_rows = table(spark, base, "train_titles")
    kept = titles.keep_languages(train_rows.select("index", "title", "language", "category"))
    tr = titles.with_clean_title(kept, stops(spark, base)).where(F.col("title_clean") != "")
    per_title = tr.groupBy("language", "title_clean").agg(
        F.count(F.lit(1)).alias("train_rows"), F.countDistinct("category").alias("categories"))
    te = clean_test(spark, base).where(F.col("title_clean") != "")
    return te.join(per_title, ["language", "title_clean"]).select("id", "train_rows", "categories")


def label_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned titles seen under two or more categories in kept train rows."""
    t = table(spark, base, "train_titles")
    kept = titles.keep_languages(t).dropDuplicates(["index"])  # rows equal in index are copies
    cleaned = titles.with_clean_title(kept, stops(spark, base))
    rows = cleaned.where((F.col("title_clean") != "") & F.col("category").isNotNull())
    reliable_cat = F.when(F.col("label_quality") == "reliable", F.col("category"))
    out = rows.groupBy("language", "title_clean").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("category").alias("categories"),
        F.countDistinct(reliable_cat).alias("reliable_categories"))
    return out.where(F.col("categories") >= 2)


# Reference SQL (DuckDB) for the jobs above.

CLEAN_TITLES_SQL = f"SELECT index, language, title_clean FROM ({_CLEAN_TRAIN})"

STRIP_COMMENTS_SQL = f"SELECT index, {_comments('lower(title)')} AS title_out FROM train_titles WHERE title IS NOT NULL"

LETTERS_ONLY_SQL = f"SELECT index, {_letters('title')} AS out FROM train_titles WHERE title IS NOT NULL"

FOLD_ACCENTS_SQL = f"SELECT index, {_fold('lower(title)')} AS out FROM train_titles WHERE title IS NOT NULL"

TOKENIZE_CLEAN_SQL = (
    f"SELECT index, (generate_subscripts(t, 1) - 1)::INT AS pos, unnest(t) AS token "
    f"FROM (SELECT index, string_split(title_clean, ' ') AS t FROM ({_CLEAN_TRAIN}))"
)

READ_STOP_WORDS_SQL = _STOP_WORDS

FILTER_LANGUAGE_SQL = (
    "SELECT language, count(*) AS rows, coalesce(language IN ('spanish', 'portuguese'), false) AS kept "
    "FROM train_titles GROUP BY language"
)

RELOAD_TEXT_NAN_SQL = (
    f"SELECT index, CASE WHEN title_clean IS NULL OR title_clean IN ('', 'nan', 'null') THEN 'nan' "
    f"ELSE title_clean END AS text FROM ({_CLEAN_TRAIN})"
)

_RAW_TOKENS = (
    f"SELECT language, CASE language WHEN 'spanish' THEN 'es' ELSE 'pt' END AS lang, unnest({_tokens('title')}) AS token "
    f"FROM train_titles WHERE {_KEPT}"
)

BLANK_STOP_WORDS_SQL = (
    f"SELECT language, count(*) AS tokens, count(*) FILTER (WHERE sw.word IS NOT NULL) AS stop, "
    f"count(*) FILTER (WHERE sw.word IS NULL AND length(token) < 2) AS short, "
    f"count(*) FILTER (WHERE sw.word IS NULL AND length(token) >= 2) AS kept "
    f"FROM ({_RAW_TOKENS}) t LEFT JOIN ({_STOP_WORDS}) sw ON sw.lang = t.lang AND sw.word = t.token "
    f"GROUP BY language"
)

STOPWORD_ANTI_SQL = (
    f"SELECT language, token, count(*) AS n FROM ({_RAW_TOKENS}) t WHERE token <> '' AND NOT EXISTS "
    f"(SELECT 1 FROM ({_STOP_WORDS}) sw WHERE sw.lang = t.lang AND sw.word = t.token) GROUP BY language, token"
)

LEMMATIZE_TOKENS_SQL = (
    f"WITH l AS (SELECT lang, token, min(lemma) AS lemma FROM lemma_forms GROUP BY lang, token), "
    f"t AS (SELECT index, CASE language WHEN 'spanish' THEN 'es' ELSE 'pt' END AS lang, "
    f"unnest({_tokens('title')}) AS token, generate_subscripts({_tokens('title')}, 1) - 1 AS pos "
    f"FROM train_titles WHERE {_KEPT}) "
    f"SELECT index, pos::INT AS pos, t.token, coalesce(l.lemma, t.token) AS lemma FROM t "
    f"LEFT JOIN l ON l.lang = t.lang AND l.token = t.token"
)

LEMMA_CONFLICTS_SQL = (
    "SELECT lang, token, count(DISTINCT lemma) AS lemmas, min(lemma) AS chosen FROM lemma_forms "
    "GROUP BY lang, token HAVING count(DISTINCT lemma) >= 2"
)

TITLE_LENGTH_PROFILE_SQL = (
    f"SELECT language, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS null_titles, "
    f"max(coalesce(length(title), 0))::INT AS max_chars, avg(coalesce(length(title), 0)) AS mean_chars, "
    f"avg(len({_words('title_clean')})) AS mean_words, "
    f"count(*) FILTER (WHERE len({_words('title_clean')}) = 0) AS empty_clean "
    f"FROM ({_CLEAN_TRAIN}) GROUP BY language"
)

TRAIN_TEST_OVERLAP_SQL = (
    f"WITH tr AS (SELECT language, title_clean, count(*) AS train_rows, count(DISTINCT category) AS categories "
    f"FROM ({_CLEAN_TRAIN}) WHERE title_clean <> '' GROUP BY language, title_clean) "
    f"SELECT te.id, tr.train_rows, tr.categories FROM ({_CLEAN_TEST}) te "
    f"JOIN tr ON tr.language = te.language AND tr.title_clean = te.title_clean WHERE te.title_clean <> ''"
)

LABEL_CONFLICTS_SQL = (
    f"SELECT language, title_clean, count(*) AS rows, count(DISTINCT category) AS categories, "
    f"count(DISTINCT category) FILTER (WHERE label_quality = 'reliable') AS reliable_categories "
    f"FROM (SELECT DISTINCT * FROM ({_CLEAN_TRAIN})) WHERE title_clean <> '' AND category IS NOT NULL "
    f"GROUP BY language, title_clean HAVING count(DISTINCT category) >= 2"
)

# Brute force over every pair of rows that shares a word (a pair with no shared
# word has Jaccard 0), then the exact Jaccard test in integers.
NEAR_DUPLICATE_TITLES_SQL = (
    f"WITH c AS (SELECT index, any_value(category) AS category, any_value(title_clean) AS tc "
    f"FROM ({_CLEAN_TRAIN}) GROUP BY index), "
    f"s AS (SELECT index, category, list_sort(list_distinct({_words('tc')})) AS w FROM c), "
    f"s3 AS (SELECT * FROM s WHERE len(w) >= 3), "
    f"t AS (SELECT index, len(w) AS n, unnest(w) AS word FROM s3), "
    f"p AS (SELECT DISTINCT a.index AS ia, b.index AS ib FROM t a JOIN t b ON a.word = b.word "
    f"AND a.index < b.index AND 5 * least(a.n, b.n) >= 4 * greatest(a.n, b.n)), "
    f"j AS (SELECT ia, ib, len(list_intersect(sa.w, sb.w)) AS inter, "
    f"len(list_distinct(list_concat(sa.w, sb.w))) AS uni, "
    f"coalesce(sa.category = sb.category, false) AS same_category "
    f"FROM p JOIN s3 sa ON sa.index = ia JOIN s3 sb ON sb.index = ib) "
    f"SELECT ia AS index_a, ib AS index_b, inter / uni AS jaccard, same_category FROM j WHERE 5 * inter >= 4 * uni"
)

CHAR_INVENTORY_SQL = (
    f"WITH k AS (SELECT row_number() OVER () AS rid, title FROM train_titles WHERE {_KEPT} AND title IS NOT NULL), "
    f"c AS (SELECT rid, unnest(regexp_extract_all(title, '(?s).', 0)) AS ch FROM k) "
    f"SELECT ch, count(*) AS n, count(DISTINCT rid) AS rows, trim({_fold(_letters('lower(ch)'))}) AS folded "
    f"FROM c WHERE unicode(ch) > 127 GROUP BY ch"
)

_RAW_TOKENS = f"string_split(rtrim({_letters(_comments('lower(coalesce(title, ' + chr(39) * 2 + '))'))}), ' ')"
CLEAN_LEMMATIZED_TITLES_SQL = (
    "WITH m AS (SELECT coalesce(list(word) FILTER (lang = 'es'), []) AS es, coalesce(list(word) FILTER (lang = 'pt'), []) AS pt FROM model_stops), "
    "t AS (SELECT row_number() OVER () AS r, index, language, CASE WHEN language = 'spanish' THEN 'es' ELSE 'pt' END AS lang, "
    f"list_filter({_RAW_TOKENS}, lambda x: NOT list_contains(CASE WHEN language = 'spanish' THEN m.es ELSE m.pt END, x)) AS tokens "
    f"FROM train_titles, m WHERE {_KEPT}), "
    f"e AS (SELECT r, lang, generate_subscripts(tokens, 1) AS pos, trim({_fold('unnest(tokens)')}) AS token FROM t), "
    "l AS (SELECT lang, token, min(lemma) AS lemma FROM lemma_forms GROUP BY ALL), "
    "x AS (SELECT r, lang, pos, coalesce(lemma, token) AS token FROM e LEFT JOIN l USING (lang, token)), "
    f"s AS ({_STOP_WORDS}), "
    "b AS (SELECT r, string_agg(CASE WHEN s.word IS NOT NULL OR length(token) < 2 THEN '' ELSE token END, ' ' ORDER BY pos) AS title_clean "
    "FROM x LEFT JOIN s ON s.lang = x.lang AND s.word = x.token GROUP BY r) "
    "SELECT index, language, coalesce(title_clean, '') AS title_clean FROM t LEFT JOIN b USING (r)"
)


def keep_numbers(title: str) -> str | None:
    """Lower-case letters and digits with single blanks between them, so that model numbers and sizes stay."""
    kept = "".join(c if c.isalpha() or c in "0123456789" else " " for c in title.lower())
    return " ".join(kept.split()) or None


def keep_numbers_folded(title: str) -> str | None:
    """The same without accents."""
    kept = keep_numbers(title)
    return kept and text.fold_text(kept)


def own_cleaner(spark: SparkSession, base: str) -> DataFrame:
    """Titles with their model numbers and sizes, which the built-in cleaning drops."""
    return clean_with(table(spark, base, "train_titles"), {"spanish": keep_numbers, "portuguese": keep_numbers_folded})


_WITH_NUMBERS = "trim(regexp_replace(lower(coalesce(title, '')), '[^\\p{L}0-9]+', ' ', 'g'))"
OWN_CLEANER_SQL = f"""
SELECT index, language, CASE language WHEN 'spanish' THEN {_WITH_NUMBERS} ELSE {_fold(_WITH_NUMBERS)} END AS title_clean
FROM train_titles WHERE {_KEPT}
"""

"""Line-first cleaning of documents.

Every line is judged by punctuation, navigation and boilerplate rules. Lines that fail are removed, and a
document that loses too much of its text that way is rejected. Documents of few words, or that mostly repeat
their own five-word windows, are rejected outright. All of it is one projection: no shuffle, no Python.

A null or empty text has no words and is rejected. Rows are judged one by one, so repeated rows get equal
verdicts, and other columns of the input stay as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.expressions import covered, gram_hashes, let, split_words
from titleflow.llm.tables import table

SPACE = r"[\x20\x09-\x0D]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
MIN_KEPT_PERCENT = 50

SYMBOLS = r"[#*$%&|<>]"
#: A sentence end anywhere in the line, perhaps before closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…]["'”’»)\]]*(?:\s|$)|[。！？।۔]"""
#: Between the entries of menus and breadcrumbs.
NAVIGATION = r" [|»•>] "
#: Runs of symbols, and shouting.
NOISE = r"[#*$%&<>]{2,}|!! "
MOST_MARKS = 2
"""A line with more of either marks isn't prose."""
BOILERPLATE = ("lorem ipsum", "enable javascript", "cookie policy", "privacy policy", "terms of use", "terms of service",
               "click here", "{", "}")


def line_passes(line: Column) -> Column:
    """Whether a line reads like prose."""
    marks = [F.size(F.split(line, m, MOST_MARKS + 2)) - 1 > MOST_MARKS for m in (NAVIGATION, NOISE)]
    furniture = let(F.lower(line), lambda low: reduce(or_, (F.contains(low, F.lit(p)) for p in BOILERPLATE)))
    return line.rlike(SENTENCE_END) & ~marks[0] & ~marks[1] & ~furniture


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text."""
    def starts(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(placed, lambda p: F.transform(F.filter(p, lambda x, i: F.coalesce(
            (F.get(p, i - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["at"]))

    return let(gram_hashes(words, WINDOW), lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(starts(h), WINDOW)).otherwise(F.lit(0).cast("bigint")))


def _judged(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).cast("bigint").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                        _repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        good = F.filter(lines, line_passes)
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
                        F.length(F.array_join(lines, "")).cast("bigint").alias("line_chars"),
                        F.array_join(good, "\n").alias("clean_text"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(let(split_words(text, SPACE), of_words).alias("w"), let(lines, of_lines).alias("l"))


def judge_text(text: Column) -> Column:
    """The verdict on a text: counts, base_failed, clean_text and kept."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.regexp_replace(text, f"{SYMBOLS}+", ""))

    def verdict(j: Column) -> Column:
        w, lines = j["w"], j["l"]
        failed = (w["n_words"] < MIN_WORDS) | (100 * w["n_repeat_words"] > MAX_REPEATED_PERCENT * w["n_words"])
        enough = 100 * F.length(lines["clean_text"]) >= MIN_KEPT_PERCENT * lines["line_chars"]
        return F.struct(w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
                        symbols.cast("bigint").alias("n_symbols"), lines["n_dup_lines"].alias("n_dup_lines"),
                        w["n_repeat_words"].alias("n_repeat_words"), failed.alias("base_failed"),
                        lines["clean_text"].alias("clean_text"), (~failed & enough).alias("kept"))

    return let(_judged(text), verdict)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with its verdict in the column ``verdict``, which replaces one of that name."""
    return docs.withColumn("verdict", judge_text(F.col("text")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failed lines taken out; the columns stay those of ``docs``."""
    # Exploding the kept verdicts judges each text once; a filter on a computed column would judge it again.
    kept = F.filter(F.array(judge_text(F.col("text"))), lambda v: v["kept"])
    judged = docs.select(*docs.columns, F.explode(kept).alias("_verdict"))
    changed = {"text": F.col("_verdict.clean_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_verdict.clean_text").cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(changed).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id", *(f"verdict.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "kept")))

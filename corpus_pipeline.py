"""From raw documents to packed training sequences.

Each stage is written as Parquet to the shared checkpoint folder before the next one reads it:

1. quality: lines that don't read like prose go, and documents that lose too much of their text or repeat themselves.
2. language: documents without letters, of no clear language, in a mixture of languages or in one that wasn't learned, go.
3. near duplicates: one document of each group with similar five-word shingles stays.
4. benchmarks: documents that share ten words in a row with a benchmark item go.
5. packing: the rest is tokenized and packed into full sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.decontaminate import remove_contaminated
from titleflow.llm.language import predict_languages
from titleflow.llm.near_duplicates import keep_one_of_each
from titleflow.llm.packing import pack_documents
from titleflow.llm.quality import clean_documents
from titleflow.llm.samples import is_held_out
from titleflow.llm.tables import small_side, table
from titleflow.llm.tokens import tokenizer_json
from titleflow.sources.scratch import saved

LEAST_LANGUAGE_SCORE = 0.5
LEAST_AGREEMENT = 0.65
"""Share of a document's letters in words that favour its language. Mixtures in halves have 0.4 to 0.65, others mostly over 0.9."""
MOST_SHORTFALL = 1.0
"""How much less likely a letter may be than is usual in the language, as a natural logarithm."""


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return clean_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents of known language there is nothing to judge by, and all stay."""
    if not docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out(F.col("doc_id"))).limit(1).count():
        return docs
    unclear = predict_languages(docs).where(
        (F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE) | (F.col("agreement") < LEAST_AGREEMENT)
        | (F.col("shortfall") > MOST_SHORTFALL))
    unclear = small_side(saved(unclear.select("doc_id").distinct(), "unclear-language"), 2_000_000)
    return docs.join(unclear, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("benchmarks", benchmarks),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

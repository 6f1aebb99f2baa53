"""Stage jobs: prepared rows, tokenised sequences, the embedding matrix.

Each stage writes its tables under ``<root>/<stage>/<hash of all
parameters>`` and is reused when a complete copy exists (``sources.stage``).
The default root is the session's shared checkpoint folder; pass ``root`` to
keep stages elsewhere.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from titleflow.operators import labels, sampling, titles, vectors, vocab
from titleflow.plans.common import DIM, NUM_WORDS, SEED, SEQ_SIZE, SMOOTHING, VAL_SIZE, stops, table
from titleflow.session import shared_root
from titleflow.sources import stage

RAW_COLUMNS = ["index", "title", "language", "category", "label_quality", "listed_at"]

log = logging.getLogger("titleflow.stages")


def _root(spark: SparkSession, root: str | None) -> str:
    return root or f"{shared_root(spark)}/titleflow/stages"


def prepare_params(base: str, sample: int | None = None, val_size: float = VAL_SIZE, seed: int = SEED,
                   smoothing: float = SMOOTHING) -> dict:
    return {"source": base, "sample": sample, "val_size": val_size, "seed": seed, "smoothing": smoothing}


def build_prepared(spark: SparkSession, base: str, params: dict) -> tuple[DataFrame, DataFrame]:
    """(rows, classes) of the prepare stage, not yet written."""
    labels.check_smoothing(params["smoothing"])
    train = table(spark, base, "train_titles").select(*RAW_COLUMNS)
    if params["sample"] is not None:
        train = sampling.exact_sample(train, params["sample"], params["seed"])
    classes = labels.class_dimension(train)
    kept = titles.keep_languages(train)
    split = sampling.exact_split(kept, params["val_size"], params["seed"], part="split")
    words = stops(spark, base)
    cleaned = titles.with_clean_title(split, words)
    hot, off = labels.smooth_columns(classes.size, params["smoothing"])
    train_rows = labels.attach_classes(cleaned, classes).select(
        "index", "split", "language", "title_clean", "class_idx", hot, off)
    test = titles.keep_languages(table(spark, base, "test_titles"))
    test_rows = titles.with_clean_title(test, words).select(
        F.col("id").alias("index"), F.lit("test").alias("split"), "language", "title_clean",
        F.lit(None).cast("int").alias("class_idx"), F.lit(None).cast("double").alias("hot"),
        F.lit(None).cast("double").alias("off"))
    return train_rows.unionByName(test_rows), classes.table.select("class_idx", "category")


def prepared(spark: SparkSession, base: str, root: str | None = None, **kw) -> tuple[DataFrame, DataFrame, str]:
    """The prepare stage: (rows, classes, path), computed once per parameter set.

    Rows are written partitioned by split (train / val / test tables keyed by
    index) next to the class table; the ``_SUCCESS`` marker of the rows table
    is written last, so a stage is complete only when both exist.
    """
    params = prepare_params(base, **kw) | {"input": stage.input_state(spark, base)}
    path = stage.stage_path(_root(spark, root), "prepare", params)
    if not stage.is_complete(spark, f"{path}/rows"):
        rows, cls = build_prepared(spark, base, params)
        cls.write.mode("overwrite").parquet(f"{path}/classes")
        rows.write.mode("overwrite").partitionBy("split").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").select(
        "index", "split", "language", "title_clean", "class_idx", "hot", "off")
    return rows, spark.read.parquet(f"{path}/classes"), path


def prepare_titles(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, labelled train / val / test stage rows."""
    return prepared(spark, base)[0]


def tokenized(spark: SparkSession, base: str, root: str | None = None, num_words: int = NUM_WORDS,
              seq_size: int = SEQ_SIZE, **kw) -> tuple[DataFrame, DataFrame, str]:
    """The tokenize stage: (sequences, vocabulary, path).

    The word index is fitted on split 'train' rows only; every prepared row
    gets its padded sequence. Writes the vocabulary, sequences per split and
    the train / val label slices.
    """
    rows, _, prep_path = prepared(spark, base, root, **kw)
    params = {"prepare": prep_path, "num_words": num_words, "seq_size": seq_size}
    path = stage.stage_path(_root(spark, root), "tokenize", params)
    if not stage.is_complete(spark, f"{path}/sequences"):
        voc, _ = vocab.vocabulary(rows.where(F.col("split") == "train"))
        voc.write.mode("overwrite").parquet(f"{path}/vocabulary")
        voc = spark.read.parquet(f"{path}/vocabulary")
        seqs = vocab.texts_to_sequences(rows, voc, num_words, group=("split",))
        padded = seqs.select("index", "split", vocab.pad_sequences(F.col("seq"), seq_size).alias("seq"))
        rows.where(F.col("split") != "test").select("index", "split", "class_idx", "hot", "off") \
            .write.mode("overwrite").partitionBy("split").parquet(f"{path}/labels")
        padded.write.mode("overwrite").partitionBy("split").parquet(f"{path}/sequences")
    seqs = spark.read.parquet(f"{path}/sequences").select("index", "split", "seq")
    return seqs, spark.read.parquet(f"{path}/vocabulary"), path


def tokenize_titles(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-length index sequence of every prepared row, with its split."""
    return tokenized(spark, base)[0]


class EmbeddingReport:
    """Vocabulary size, valid vector lines per file and coverage of a matrix."""

    def __init__(self, words: int, matched: int, coverage: float, per_file: list[tuple[str, int, int]]):
        self.words, self.matched, self.coverage, self.per_file = words, matched, coverage, per_file

    def __repr__(self) -> str:
        files = ", ".join(f"{s}: {lines} lines, {after} words so far" for s, lines, after in self.per_file)
        return f"vocabulary {self.words}, matched {self.matched}, coverage {self.coverage:.4f}; {files}"


def embeddings(spark: SparkSession, base: str, root: str | None = None, dim: int = DIM,
               **kw) -> tuple[DataFrame, EmbeddingReport, str]:
    """The embedding stage: (matrix, report, path) for the fitted vocabulary."""
    _, voc, tok_path = tokenized(spark, base, root, **kw)
    params = {"tokenize": tok_path, "dim": dim, "vectors": base}
    path = stage.stage_path(_root(spark, root), "embeddings", params)
    if stage.is_complete(spark, f"{path}/matrix") and stage.exists(spark, f"{path}/report.json"):
        found = json.loads(spark.read.text(f"{path}/report.json", wholetext=True).first()[0])
        report = EmbeddingReport(found["words"], found["matched"], found["coverage"],
                                 [(f["source"], f["lines"], f["words_after"]) for f in found["files"]])
        log.info("embedding matrix %s: %s", path, report)
        return spark.read.parquet(f"{path}/matrix"), report, path
    parsed = vectors.parse_word_vectors(table(spark, base, "vector_lines"), dim)
    if not stage.is_complete(spark, f"{path}/matrix"):
        matrix = vectors.embedding_matrix(voc, vectors.dedupe_vectors(parsed), dim)
        matrix.write.mode("overwrite").parquet(f"{path}/matrix")
    matrix = spark.read.parquet(f"{path}/matrix")
    cov = vectors.embedding_coverage(matrix).first()
    per_file = [(r["source"], r["lines"], r["words_after"]) for r in vectors.vector_counts_by_file(parsed).collect()]
    report = EmbeddingReport(cov["words"], cov["matched"], cov["coverage"], per_file)
    log.info("embedding matrix %s: %s", path, report)
    stage.write_text(spark, f"{path}/report.json", json.dumps({
        "words": report.words, "matched": report.matched, "coverage": report.coverage,
        "files": [{"source": src, "lines": lines, "words_after": after} for src, lines, after in per_file]}))
    return matrix, report, path


def load_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embedding matrix (word_index, word, vec, matched) of the fitted vocabulary."""
    return embeddings(spark, base)[0].select("word_index", "word", "vec", "matched")


def labelled_sequences(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each train / val row's sequence with its smoothed label by key, repeats kept.

    ``copy`` is false for one row of each listing. Where both parts have copies of a listing, that row is in 'train'."""
    seqs, _, tok_path = tokenized(spark, base, root)
    lab = spark.read.parquet(f"{tok_path}/labels").select("index", "split", "class_idx", "hot", "off").dropDuplicates(["index", "split"])
    return seqs.where(F.col("split") != "test").join(lab, ["index", "split"]).select(
        "index", "split", "seq", "class_idx", "hot", "off", (F.row_number().over(Window.partitionBy("index").orderBy("split")) > 1).alias("copy"))


def training_set(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each train / val row's sequence paired with its smoothed label by key, repeats once."""
    return labelled_sequences(spark, base, root).where("not copy").drop("copy")

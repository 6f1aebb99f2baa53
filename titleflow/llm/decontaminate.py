"""Finding benchmark passages in training documents by winnowed fingerprints.

A text's fingerprints are the smallest five-word hashes of its sliding windows. Two texts that share a span of
``SPAN`` words pick the same hash inside it, so joining the fingerprints of documents and benchmark misses no
such span. Each hit is then extended: the ``SPAN``-word windows around it are compared word by word. Items
shorter than ``SPAN`` words are searched as a whole, with the span set to their length.

Words are runs of digits, a-z (A-Z lower-cased) and non-ASCII characters. Null or empty texts have no words:
such a document has no hit, such an item is found nowhere. Repeated benchmark rows count once by item id, repeated
documents are each reported.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titleflow.llm.expressions import covered, gram_hashes, let, lower_ascii, split_words
from titleflow.llm.tables import small_side, table
from titleflow.sources.scratch import saved

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
SPAN = 10
GRAM = 5


def text_words(text: Column) -> Column:
    return split_words(lower_ascii(text), SEPARATORS)


def fingerprints(words: Column, span: int) -> Column:
    """The smallest hash of each window of ``span`` words, without repeats."""
    width = span - min(GRAM, span) + 1
    return let(gram_hashes(words, min(GRAM, span)), lambda hashes: F.when(F.size(hashes) >= width, F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: _least(hashes, i, width)))
    ).otherwise(F.array().cast("array<bigint>")))


def _least(hashes: Column, start: Column, width: int) -> Column:
    window = [F.get(hashes, start + j) for j in range(width)]
    return F.least(*window) if width > 1 else window[0]


def placed_fingerprints(words: Column, span: int) -> Column:
    """(hash, at) wherever a fingerprint occurs in the text; ``at`` counts words from 1."""
    return let(gram_hashes(words, min(GRAM, span)), lambda hashes: let(fingerprints(words, span), lambda marks: F.filter(
        F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))),
        lambda x: F.array_contains(marks, x["hash"]))))


def benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    """(span, hash, near, back, items): ``near`` holds an item's words around the hash, which begins ``back`` words
    into it, and ``items`` all items with the same words there."""
    items = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = saved(items.withColumn("span", F.least(F.size("words"), F.lit(SPAN))), "benchmark-words")
    parts = []
    for (span,) in items.select("span").distinct().collect():
        reach = span - min(GRAM, span)
        start = F.greatest(F.col("f.at") - reach, F.lit(1))
        found = items.where(F.col("span") == span).select(
            "item_id", "span", "words", F.explode(let(F.col("words"), partial(placed_fingerprints, span=span))).alias("f"))
        parts.append(found.select("span", "f.hash", "item_id",
                                  F.slice("words", start, F.col("f.at") - start + span).alias("near"),
                                  (F.col("f.at") - start).alias("back")))
    if not parts:
        return benchmark.sparkSession.createDataFrame(
            [], "span int, hash bigint, near array<string>, back int, items array<bigint>")
    return saved(reduce(DataFrame.unionByName, parts).groupBy("span", "hash", "near", "back").agg(
        F.collect_set("item_id").alias("items")), "benchmark-fingerprints")


def _anchors(docs: DataFrame, known: DataFrame, marks: DataFrame) -> DataFrame:
    """Per document with a fingerprint of the benchmark: where it lies and the item's words around it."""
    hits = saved(marks.select("doc_id", F.explode("marks").alias("m")).select("doc_id", "m.span", F.explode("m.hashes").alias("hash"))
                 .join(small_side(known.select("span", "hash").distinct()), ["span", "hash"])
                 .groupBy("doc_id", "span").agg(F.collect_set("hash").alias("hashes")), "benchmark-hits")
    found = docs.join(small_side(hits), "doc_id")
    gram = F.least("span", F.lit(GRAM))
    placed = F.lit(None)
    for size in range(GRAM, 0, -1):
        placed = F.when(gram == size, let(text_words(F.col("text")), lambda w, n=size: F.filter(F.transform(
            gram_hashes(w, n), lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))),
            lambda x: F.array_contains("hashes", x["hash"])))).otherwise(placed)
    places = found.select("doc_id", "span", F.explode(placed).alias("m")).select("doc_id", "span", "m.hash", "m.at")
    return saved(places.distinct().join(small_side(known), ["span", "hash"]).groupBy("doc_id").agg(
        F.collect_set(F.struct("span", "at", "near", "back", "items")).alias("anchors")), "benchmark-anchors")


def _shared_windows(words: Column, anchors: Column) -> Column:
    """(start, span, items) of the windows around the anchors that equal the items', word by word."""
    def around(a: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.least(a["back"], a["at"] - 1, a["span"] - 1))
        same = F.filter(offsets, lambda o: F.forall(F.sequence(F.lit(0), a["span"] - 1), lambda k: F.coalesce(
            F.get(words, a["at"] - 1 - o + k) == F.get(a["near"], a["back"] - o + k), F.lit(False))))
        return F.transform(same, lambda o: F.struct((a["at"] - o).alias("start"), a["span"].alias("span"),
                                                    a["items"].alias("items")))

    return F.flatten(F.transform(anchors, around))


def _hit_words(windows: Column) -> Column:
    """How many words lie in any window. Windows of one span are merged first; mixed spans are listed word by word."""
    starts = F.array_distinct(F.transform(windows, lambda w: w["start"]))
    listed = F.array_distinct(F.flatten(F.transform(
        windows, lambda w: F.sequence(w["start"], w["start"] + w["span"] - 1))))
    return F.when(F.forall(windows, lambda w: w["span"] == SPAN), covered(starts, SPAN)).otherwise(
        F.size(listed).cast("bigint"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items) per row of ``docs``: its words, those inside windows that it shares with the
    benchmark, and the ids of the items that have them. A row without an id is reported without hits."""
    docs, known = docs.select("doc_id", "text"), benchmark_fingerprints(benchmark)
    spans = sorted(span for (span,) in known.select("span").distinct().collect())
    per_span = "array<struct<span:int,hashes:array<bigint>>>"
    marks = saved(docs.select("doc_id", let(text_words(F.col("text")), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.array(*(F.struct(F.lit(span).alias("span"), fingerprints(words, span).alias("hashes")) for span in spans)).cast(per_span)
        .alias("marks"))).alias("x")).select("doc_id", "x.*"), "document-fingerprints")

    def found(windows: Column) -> Column:
        return F.struct(_hit_words(windows).alias("n_hit"), F.array_distinct(F.flatten(F.transform(windows, lambda w: w["items"]))).alias("items"))

    hits = docs.join(small_side(_anchors(docs, known, marks), 20_000), "doc_id").select("doc_id", let(
        text_words(F.col("text")), lambda words: let(_shared_windows(words, F.col("anchors")), found)).alias("x"))
    hits = saved(hits.select("doc_id", "x.*").where("n_hit > 0").dropDuplicates(["doc_id"]), "benchmark-passages")
    return marks.select("doc_id", "n_words").join(small_side(hits), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no ``SPAN`` words in a row with the benchmark. Shorter items remove nothing, as their few words
    also occur in texts that never saw the benchmark."""
    long = benchmark.where(F.size(text_words(F.col("text"))) >= SPAN)
    hit = saved(find_passages(docs, long).where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(hit, 2_000_000), "doc_id", "left_anti").select(*docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found."""
    found = find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

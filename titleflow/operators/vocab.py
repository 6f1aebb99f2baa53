"""Word counts, the ranked word index, index sequences and padding.

Word occurrences come from the cleaned titles (``functions.text.words``).
Counting is a ``groupBy(word)`` with map-side partial aggregation, so even a
word that makes up a third of all occurrences is combined before the shuffle.
The word index is a dense rank computed by ``operators.rank`` (range
partitioned, never one task). Mapping titles to sequences joins the capped
word list, whose size is bounded by ``num_words``, as a broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from titleflow.functions.text import words
from titleflow.operators.rank import dense_number

# Largest capped word list broadcast to every task (rows). num_words above this
# falls back to a shuffle join.
MAX_BROADCAST_WORDS = 2_000_000

# More than the positions in any title.
PLACES = 1 << 32


def word_occurrences(clean: DataFrame, key: str = "index") -> DataFrame:
    """(key, pos, word) for every word of every row; pos counts words only."""
    return clean.select(key, F.posexplode(words(F.col("title_clean"))).alias("pos", "word"))


def word_counts(clean: DataFrame) -> DataFrame:
    """(word, n, first_index, first_pos): occurrences and first appearance."""
    # Index and position make up one number, as Spark would sort all occurrences to find the least pair. A null index comes first.
    place = F.expr(f"cast(coalesce(cast(index as decimal(20,0)), {-(1 << 63) - 1}) * {PLACES} + pos as decimal(38,0))")
    counts = word_occurrences(clean).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    index = f"floor(first / {PLACES})"
    return counts.select("word", "n", F.expr(f"cast(if({index} < {-(1 << 63)}, null, {index}) as bigint)").alias("first_index"),
                         F.expr(f"cast(first - {index} * {PLACES} as int)").alias("first_pos"))


def vocabulary(clean: DataFrame) -> tuple[DataFrame, int]:
    """(word, n, word_index): 1-based rank by n descending, ties by first
    appearance (first_index, first_pos). Returns the table and its size."""
    counts = word_counts(clean)
    ranked, size = dense_number(
        counts, [F.col("n").desc(), F.col("first_index").asc(), F.col("first_pos").asc()],
        "word_index", start=1,
    )
    return ranked.select("word", "n", F.col("word_index").cast("int").alias("word_index")), size


def vocabulary_by_language(clean: DataFrame) -> DataFrame:
    """(language, word, n, word_index): a separate 1-based word index per
    language, by count descending, ties by first appearance in that
    language's rows. One distributed rank over (language, order), then each
    language's numbers are shifted to start at 1 (one offset per language)."""
    occ = clean.select("language", "index", F.posexplode(words(F.col("title_clean"))).alias("pos", "word"))
    counts = occ.groupBy("language", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("index", "pos")).alias("first"))
    ranked, _ = dense_number(
        counts, [F.col("language").asc(), F.col("n").desc(), F.col("first.index").asc(), F.col("first.pos").asc()],
        "__rank")
    first = ranked.groupBy("language").agg(F.min("__rank").alias("__first"))  # one row per language
    return ranked.join(F.broadcast(first), "language").select(
        "language", "word", "n", (F.col("__rank") - F.col("__first") + 1).cast("int").alias("word_index"))


def top_words(vocab: DataFrame, num_words: int) -> DataFrame:
    """Words usable under the cap: word_index < num_words."""
    return vocab.where(F.col("word_index") < num_words).select("word", "word_index")


def texts_to_sequences(rows: DataFrame, vocab: DataFrame, num_words: int,
                       key: str = "index", group: tuple[str, ...] = ()) -> DataFrame:
    """(key, *group, seq): the word indexes of each row's words in order,
    words unknown or with index >= num_words dropped; [] when none is left.

    Every task holds the capped word list and looks the words up where the rows are, without a shuffle. A list of more than
    ``MAX_BROADCAST_WORDS`` words is joined instead.
    """
    lookup = _looked_up if num_words <= MAX_BROADCAST_WORDS else _joined_up
    return lookup(rows, top_words(vocab, num_words), [key, *group])


def _looked_up(rows: DataFrame, capped: DataFrame, cols: list[str]) -> DataFrame:
    """Sequences by a dictionary that every task holds."""
    table = capped.toArrow()
    shared = rows.sparkSession.sparkContext.broadcast(dict(zip(table["word"].to_pylist(), table["word_index"].to_pylist())))
    listed = rows.select(*cols, words(F.col("title_clean")).alias("words"))

    def look_up(batches):
        index = shared.value.get
        for batch in batches:
            column = batch.column(len(cols))
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))])
            listed = column.flatten().dictionary_encode()  # each different word is looked up once
            known = np.fromiter((index(w, 0) for w in listed.dictionary.to_pylist()), np.int32, len(listed.dictionary))
            found = known[listed.indices.to_numpy()]
            kept = np.concatenate([[0], np.cumsum(found > 0)])
            seq = pa.ListArray.from_arrays(pa.array(kept[ends], pa.int32()), pa.array(found[found > 0], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(cols)], seq], names=[*cols, "seq"])

    types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in cols)
    return listed.mapInArrow(look_up, f"{types}, seq array<int>")


def _joined_up(rows: DataFrame, capped: DataFrame, cols: list[str]) -> DataFrame:
    """Sequences by a join with a word list of any length.

    Rows are first collapsed to one per (key, *group, title_clean) with a copy
    count (rows equal in key are copies), the words are exploded and joined to
    the list, the indexes are regrouped per row, and the copies are restored."""
    distinct = rows.groupBy(*cols, "title_clean").agg(F.count(F.lit(1)).alias("__copies"))
    occ = distinct.select(*cols, "title_clean", "__copies",
                          F.posexplode_outer(words(F.col("title_clean"))).alias("pos", "word"))
    joined = occ.join(capped, "word", "left")
    entry = F.when(F.col("word_index").isNotNull(), F.struct("pos", "word_index"))
    seqs = joined.groupBy(*cols, "title_clean").agg(
        F.max("__copies").alias("__copies"),
        F.array_sort(F.collect_list(entry)).alias("__entries"),
    )
    out = seqs.select(*cols, F.transform("__entries", lambda e: e["word_index"]).alias("seq"), "__copies")
    return restore_copies(out, "__copies")


# A row standing for more copies than this is expanded in chunks of this size
# spread over many tasks.
COPY_CHUNK = 100_000


def restore_copies(df: DataFrame, copies: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times (the column is dropped).

    Rows with at most ``chunk`` copies are expanded where they are. A row
    with more (one hot repeated row) is first split into chunk descriptors,
    which a small shuffle spreads over the tasks; each task then expands its
    chunks, so no single task writes all the copies of a hot row."""
    n = F.col(copies).cast("long")
    light = df.where(n <= chunk).select(
        "*", F.explode(F.array_repeat(F.lit(1), n.cast("int"))).alias("__copy")).drop("__copy", copies)
    starts = F.sequence(F.lit(0).cast("long"), n - 1, F.lit(chunk).cast("long"))
    heavy = (df.where(n > chunk).select("*", F.explode(starts).alias("__start"))
             .repartition(F.col("__start"))
             .select("*", F.explode(F.array_repeat(F.lit(1), F.least(F.lit(chunk).cast("long"),
                                                                        n - F.col("__start")).cast("int")))
                     .alias("__copy"))
             .drop("__copy", "__start", copies))
    return light.unionByName(heavy)


def pad_sequences(seq: Column, size: int) -> Column:
    """Zeros in front up to ``size``; longer sequences keep their last
    ``size`` entries."""
    n = F.size(seq)
    head = F.array_repeat(F.lit(0), F.greatest(F.lit(size) - n, F.lit(0)))
    tail = F.slice(seq, F.greatest(n - F.lit(size) + 1, F.lit(1)), size)
    return F.concat(head, tail)

"""Phrases whose words occur together more often than their parts suggest.

All counts come from suffixes: the two to four words that begin at each word of a text and end with its piece. As in
disk-based suffix tree construction, the suffixes are first divided by their leading words into groups that fit a
task's memory; each group then sorts its suffixes, which are the leaves of one part of the tree cut at depth four, and
the count of a phrase is the total of the leaves below its node.

The leading words are found by growing them: a first pass counts words, a second one pairs of frequent words. No phrase is
more frequent than a pair in it, so the last pass ends each suffix before the first rare pair. Which words and pairs are rare is read
from bit tables of fixed size; those that share a bit with a frequent one pass, and are dropped once they are counted.

Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at blanks and tabs. A null text has no
words; a null language counts as 'und'. Repeated rows count again. Words and phrases are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from titleflow.llm.tables import table
from titleflow.llm.words import blocks, mix
from titleflow.sources.scratch import saved

LONGEST = 4
"""Most words in a phrase."""
GROUP_SUFFIXES = 2_000_000
"""Most suffixes that one task sorts at a time, before equal ones are merged."""
PENDING = 1_000_000
"""Keys that a task gathers before it merges equal ones."""
PAIR_BITS = 26
"""A bit table has two to the power of this many bits (8 MB), whatever the size of the corpus."""
SCALE = 2_000_000
"""Score of a phrase whose parts never occur without it, times one half for each part."""

BREAK = b"\xff"
"""Stands for the end of a piece; no UTF-8 text has this byte."""
_FOLD = bytes(ord(chr(i).lower()) if 65 <= i <= 90 else 32 if i == 9 else 255 if 10 <= i <= 13 or chr(i) in ".,;:!?" else i
              for i in range(256))


def _chain(key: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The key of a phrase that ends in ``word`` after the phrase ``key``."""
    return mix(key * np.uint64(0xD1342543DE82EF95) + word)


def _hash(values: list[bytes]) -> np.ndarray:
    flat = np.empty(len(values), dtype=object)
    flat[:] = values
    return pd.util.hash_array(flat) if len(flat) else np.empty(0, np.uint64)


def word_keys(texts: list[str], languages: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of all texts, one break after each piece, with a key per word and language (0 for breaks) and the language's key."""
    split = [t.encode("utf-8", "surrogatepass").translate(_FOLD).replace(BREAK, b" \xff ").split() + [BREAK] for t in texts]
    words = [w for own in split for w in own]
    language = np.repeat(_hash([x.encode("utf-8", "surrogatepass") for x in languages]), [len(own) for own in split])
    hashes = _hash(words)
    return words, np.where(hashes == _hash([BREAK]), np.uint64(0), _chain(language, hashes)), language


def pair_keys(keys: np.ndarray) -> np.ndarray:
    """The key of the pair that begins at each word, 0 where none does."""
    after = np.append(keys[1:], np.uint64(0))
    return np.where((keys != 0) & (after != 0), _chain(keys, after), np.uint64(0))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))


def _prefixes(texts: DataFrame, least: int, frequent=None) -> DataFrame:
    """(key, n) of words and languages, or of pairs if the bit table of frequent words is given; equal keys are merged in
    each task as far as memory allows."""

    def merged(keys: list[np.ndarray]) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        return pa.RecordBatch.from_arrays([_signed(key), pa.array(n, pa.int64())], names=["key", "n"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for batch, block in blocks(batches):
            _, keys, language = word_keys(block, batch.column("lang").to_pylist())
            if frequent is None:
                pending += [keys[keys != 0], language[keys != 0]]
            else:
                pairs = pair_keys(np.where(_has_bit(frequent.value, keys), keys, np.uint64(0)))
                pending.append(pairs[pairs != 0])
            size += len(keys)
            if size > PENDING:
                yield merged(pending)
                pending, size = [], 0
        if pending:
            yield merged(pending)

    return texts.mapInArrow(rows, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bit_table(counts: DataFrame) -> np.ndarray:
    """One bit for the low bits of each key. At most two to the power of ``PAIR_BITS - 6`` rows reach the driver."""
    slot = F.col("key").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    rows = counts.select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit")).groupBy("at").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (PAIR_BITS - 6), dtype=np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64((1 << PAIR_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool) & (keys != 0)


_SUFFIXES = "part int, w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint, lang string, lang_key bigint, word string"


def _suffix_rows(frequent, large: np.ndarray, parts: int) -> Callable:
    """Suffixes with their number, and the spelling of each word in them, with the group that each belongs to."""
    def merged(suffixes: np.ndarray) -> pa.RecordBatch:
        key = suffixes[0]
        for word in suffixes[1:]:
            key = _chain(key, word)
        _, first, n = np.unique(key, return_index=True, return_counts=True)
        w = suffixes[:, first]
        prefix = _chain(w[0], w[1])
        prefix = np.where(np.isin(prefix, large), _chain(prefix, w[2]), prefix)
        return pa.RecordBatch.from_arrays([
            pa.array((prefix % np.uint64(parts)).astype(np.int32)), *map(_signed, w), pa.array(n, pa.int64()),
            pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.string())], names=_names(_SUFFIXES))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, pending, size, spelt = frequent.value, [], 0, np.empty(0, np.uint64)
        for batch, texts in blocks(batches):
            languages = batch.column("lang").to_pylist()
            words, keys, language = word_keys(texts, languages)
            goes_on = _has_bit(bits, pair_keys(keys))
            at = np.flatnonzero(goes_on)
            if not len(at):
                continue
            padded = np.concatenate([keys, np.zeros(LONGEST, np.uint64)])
            reached, suffix = np.ones(len(at), bool), [keys[at]]
            for step in range(1, LONGEST):
                reached = reached & np.append(goes_on, [False] * LONGEST)[at + step - 1]
                suffix.append(np.where(reached, padded[at + step], np.uint64(0)))
            pending.append(np.stack(suffix))
            size += len(at)
            if size > PENDING:
                yield merged(np.concatenate(pending, axis=1))
                pending, size = [], 0
            inside = np.union1d(at, at + 1)
            new, first = np.unique(keys[inside], return_index=True)
            unseen = ~np.isin(new, spelt)
            new, first = new[unseen], inside[first[unseen]]
            if len(spelt) < PENDING:
                spelt = np.union1d(spelt, new)
            if len(new):
                doc = np.searchsorted(np.flatnonzero(np.append(True, language[1:] != language[:-1])), first, "right") - 1
                by_run = [x for i, x in enumerate(languages) if i == 0 or x != languages[i - 1]]
                none = pa.nulls(len(new), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array((new % np.uint64(parts)).astype(np.int32)), _signed(new), none, none, none, none,
                    pa.array([by_run[i] for i in doc], pa.string()), _signed(language[first]),
                    pa.array([words[i].decode("utf-8", "surrogatepass") for i in first], pa.string())], names=_names(_SUFFIXES))
        if pending:
            yield merged(np.concatenate(pending, axis=1))

    return rows


_NODES = ("key bigint, n bigint, words array<bigint>, lefts array<bigint>, rights array<bigint>, inside array<bigint>, "
          "lang string, lang_key bigint, word string")


def phrase_keys(words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    """The keys of all runs of words, by first word and the word after the last, of phrases given by column."""
    keys = {}
    for start in range(len(words)):
        key = keys[start, start + 1] = words[start]
        for end in range(start + 2, len(words) + 1):
            key = keys[start, end] = _chain(key, words[end - 1])
    return keys


def _lists(columns: list[np.ndarray], rows: int) -> pa.Array:
    flat = np.stack(columns, axis=1).reshape(-1) if columns else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(columns), pa.int32()), _signed(flat))


def _subtree(large: np.ndarray, least: int) -> Callable:
    """The frequent nodes of two and more words above a group's suffixes, with their totals, and each word's spelling once. Pairs
    whose suffixes are divided among groups come with a part of their total."""

    def nodes(group: pa.Table) -> pa.Table:
        spelt = group.filter(group["word"].is_valid()).group_by("w1", use_threads=False).aggregate(
            [("lang", "min"), ("lang_key", "min"), ("word", "min")])
        nothing = pa.nulls(len(spelt), pa.list_(pa.int64()))
        out = [pa.table([spelt["w1"], pa.nulls(len(spelt), pa.int64()), *[nothing] * 4, spelt["lang_min"], spelt["lang_key_min"], spelt["word_min"]], names=_names(_NODES))]
        leaves = group.filter(group["word"].is_null())
        n = leaves["n"].to_numpy()
        w = np.stack([leaves[f"w{i + 1}"].to_numpy().view(np.uint64) for i in range(LONGEST)])
        order = np.lexsort(w[::-1])
        w, n = w[:, order], n[order]
        changed = np.zeros(len(n), bool)
        changed[:1] = True
        for depth in range(1, LONGEST + 1):
            changed[1:] |= w[depth - 1, 1:] != w[depth - 1, :-1]
            first = np.flatnonzero(changed)
            if depth < 2 or not len(first):
                continue
            total, node = np.add.reduceat(n, first), w[:depth, first]
            there = (node[-1] != 0) & (total >= least)
            if depth == 2:
                there |= np.isin(_chain(node[0], node[1]), large)
            total, node = total[there], node[:, there]
            keys, rows = phrase_keys(node), len(total)
            cuts = range(1, depth)
            inside = [k for (i, j), k in keys.items() if 2 <= j - i < depth]
            out.append(pa.table([
                _signed(keys[0, depth]), pa.array(total, pa.int64()), _lists(list(node), rows), _lists([keys[0, i] for i in cuts], rows),
                _lists([keys[i, depth] for i in cuts], rows), _lists(inside, rows),
                pa.nulls(rows, pa.string()), pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.string())], names=_names(_NODES)))
        return pa.concat_tables(out)

    return nodes


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of words, pairs and languages by key; phrases of two to four words; spellings. Each has at least ``least`` occurrences."""
    spark, texts = docs.sparkSession, _texts(docs)
    share = spark.sparkContext.broadcast
    words = saved(_prefixes(texts, least), "phrase-words")
    pairs = saved(_prefixes(texts, least, share(_bit_table(words))), "phrase-pairs")
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = max(math.ceil(total / GROUP_SUFFIXES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    # At most one in GROUP_SUFFIXES of all pairs; their suffixes are divided by the third word too.
    large = np.array([r[0] for r in pairs.where(F.col("n") > GROUP_SUFFIXES).select("key").collect()], dtype=np.int64).view(np.uint64)
    suffixes = texts.mapInArrow(_suffix_rows(share(_bit_table(pairs)), large, parts), _SUFFIXES)
    nodes = saved(suffixes.groupBy("part").applyInArrow(_subtree(large, least), _NODES), "phrase-nodes")
    phrases = nodes.where("word is null").groupBy("key").agg(
        F.sum("n").alias("a"), *(F.first(c).alias(c) for c in ("words", "lefts", "rights", "inside"))).where(F.col("a") >= least)
    spellings = nodes.where("word is not null").groupBy("key").agg(*(F.min(c).alias(c) for c in ("lang", "lang_key", "word")))
    return words.unionByName(pairs), saved(phrases, "phrases"), saved(spellings, "phrase-spellings")


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase occurs ``a`` times, its parts ``l`` and ``r`` times when cut where that gives the lowest score, and its
    language has ``n`` words. Phrases are left out where a longer one has at least ``absorbed`` percent of their occurrences."""
    prefixes, phrases, spellings = phrase_counts(docs, least)
    counts = prefixes.unionByName(phrases.where("size(words) > 2").select("key", F.col("a").alias("n")))
    longer = phrases.select(F.explode("inside").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    own = phrases.join(longer, "key", "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(absorbed) * F.col("a"))).select("key", "a", "words", "lefts", "rights")
    cuts = own.select("key", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("cut", "parts")).select(
        "key", "a", "cut", F.col("parts.lefts").alias("left"), F.col("parts.rights").alias("right"))
    parts = cuts.join(counts.select(F.col("key").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
    wide = "cast({} as decimal(38,0))".format
    parts = parts.withColumn("score", F.expr(f"{wide('a')} * {SCALE} div ({wide('l')} + {wide('r')})"))
    scored = parts.groupBy("key", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    spelt = own.select("key", F.posexplode("words").alias("at", "w")).join(
        spellings.withColumnRenamed("key", "w"), "w").groupBy("key").agg(
        F.min("lang").alias("lang"), F.min("lang_key").alias("lang_key"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    found = scored.join(spelt, "key").select("lang", "lang_key", F.array_join("words.word", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(counts.select(F.col("key").alias("lang_key"), "n"), "lang_key").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the documents."""
    return mine_phrases(table(spark, folder, "documents"))

"""Inputs of unusual size or form, which must be treated like any others. Texts and conversations are made up for the tests."""

import os
import random
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from titleflow.llm import decontaminate, language, licences, near_duplicates, preferences, token_counts, tokens, toxicity, web_archives
from titleflow.llm.samples import is_held_out

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
       "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
       "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
       "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")


def test_licences_over_any_number_of_lines(spark):
    texts = ["Intro\n" + "\n".join(textwrap.wrap(MIT, width)) for width in (500, 60, 40, 25, 14)] + [MIT.replace("sublicense", "sub")]
    got = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licence"]["names"] for r in got] == [["MIT"]] * 5 + [[]]


def test_long_conversations_are_one_row(spark):
    turns = [(7, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(300)]
    other = [*turns[:-1], (7, 299, "assistant", "else")]
    row, = preferences.format_preferences(*(spark.createDataFrame(t, "conv_id long, turn int, role string, text string") for t in (turns, other))).collect()
    assert row["prompt"].count("<|end|>") == 299 and "t299" in row["chosen"] and "else" in row["rejected"]


def test_long_words_are_summed_whole():
    rng = random.Random(1)
    pieces = ["a", "b", "ab", "ba", "aab", "▁", "▁a", "babab"]
    model, weights = language.Segmenter(pieces), np.vstack([np.random.default_rng(2).dirichlet(np.ones(8), 3).T, np.zeros(3)])
    for n in (1, 5, 33, 70):
        word = "".join(rng.choice("abc") for _ in range(n))
        whole = np.log(model.forward(language._codes([language.START + word]), weights)[0][-1][0])
        assert np.allclose(model.long_chances(word, weights), whole)
    assert np.isfinite(model.long_chances("ab" * 3000, weights)).all()


def test_number_signs_are_not_letters():
    assert language.text_words("½ ² ① Ⅷ x² 3 é") == ["x", "é"]


def test_unlabelled_corpus_stays(spark):
    docs = spark.createDataFrame([(i, "some plain words here", None) for i in range(5)], "doc_id long, text string, lang string")
    assert corpus_pipeline.language(spark, docs, "").count() == 5


def test_tokens_keep_case_and_special_words():
    texts = ["Hello <|ENDOFTEXT|> World", "<|endoftext|> a", "ÀB Cd. E!", "x<|EndOfText|>y"]
    model = Tokenizer.from_str(tokens.tokenizer_json())
    for text, ids in zip(texts, tokens.encode_texts(texts, tokens.tokenizer_json()), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == model.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="white space"):
        tokens.word_ids(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read())


def test_a_mark_at_the_start_counts_as_the_blank():
    assert token_counts.marked_words("▁one two") == token_counts.marked_words(" one two") == token_counts.marked_words("one two")


def test_clashing_column_names(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a", 1, "k"), (2, text + " end", "b", 2, "k")], "doc_id long, text string, wanted string, id int, key string")
    assert {r["component_id"] for r in near_duplicates.group_near_duplicates(docs).collect()} == {1}


def test_arc_dates(spark):
    dates = ["20240229123456", "202402", "2024", "", "00000000000000", "20230229000000", "soon", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, d string").orderBy("i").select(
            web_archives.iso_time(F.col("d"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-02-29T12:34:56Z", "2024-02-01T00:00:00Z", "2024-01-01T00:00:00Z", *[web_archives.NO_TIME] * 5]


def test_items_with_a_common_beginning(spark):
    start = " ".join(f"start{i}" if i % 2 else "abc" for i in range(15)).translate(str.maketrans("0123456789", "qwertyuiop"))
    items = [(i, f"{start} {'xyz'[i % 3] * (i + 1)}") for i in range(400)]
    docs = spark.createDataFrame([(i, f"before {start} after") for i in range(50)], "doc_id long, text string")
    got = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r["n_hit"] == 15 and sorted(r["items"]) == list(range(400)) for r in got)


def test_toxic_texts_are_found_in_every_language(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").where(is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, base).join(labels, "doc_id").join(
        spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").groupBy("lang", "toxic").agg(
        F.avg("predicted"), F.count("*")).collect()
    shares = {(lang, toxic): (share, n) for lang, toxic, share, n in found}
    for (lang, toxic), (share, _) in shares.items():
        assert share >= 0.5 if toxic else share <= 0.01, (lang, shares)

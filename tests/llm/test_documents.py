"""Operators on text corpora, against plain versions of themselves. All texts are made up for the tests."""

import itertools
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from titleflow.llm import (count_tree, cutting_stock, decontaminate, language, licences, near_duplicates, packing,
                           preferences, quality, token_counts, tokens, toxicity, web_archives)
from titleflow.llm.samples import is_held_out
from titleflow.llm.words import BLOCK_BYTES, blocks
from titleflow.operators import components

WORDS = "river stone cloud amber field north quiet lamp seven harbour violet copper maple winter signal".split()


def text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and very long texts, ties, repeated rows and a column whose name an operator uses."""
    long, base = text(1, 30_000), text(2, 200).split()
    near = [" ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]) for i in range(8)]
    texts = [None, "", " \n\t", "one", "ONE", "two words", long, long + " end", *near, " ".join(base), " ".join(base), text(3, 40),
             "É é ñ 中文 文本", "a b c\x1fd e", text(4, 12) + "\n" + text(4, 12)]
    rows = [(i, t, "en", f"n{i}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[14]], "doc_id long, text string, lang string, n string").repartition(3).cache()


def words_of(t: str | None) -> list[bytes]:
    return (t or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(docs):
    for size, percent in ((3, 90), (5, 80)):
        rows = {r["doc_id"]: words_of(r["text"]) for r in docs.collect()}
        sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set() for i, w in rows.items()}
        lowest = {i: i for i in sets}
        for _ in range(5):
            for a, b in itertools.combinations(sets, 2):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        got = near_duplicates.group_near_duplicates(docs, size, percent).collect()
        assert len(got) == docs.count()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), lowest[i]) for i, s in sets.items()}
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(i for i, low in lowest.items() if i == low)


def test_count_tree_finds_every_similar_set():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) > 0.04], rng.integers(0, 1 << 63, 8, dtype=np.uint64)])) for _ in range(80)]
    counts, sizes = np.stack([count_tree.group_counts(s) for s in sets]), np.array([len(s) for s in sets])
    tree = count_tree.CountTree(counts, sizes, 85)
    for i, s in enumerate(sets):
        similar = {j for j, o in enumerate(sets) if 100 * len(np.intersect1d(s, o)) >= 85 * len(np.union1d(s, o))}
        assert similar <= set(tree.reaching(counts[i], sizes[i]).tolist())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 90)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 100: 90}


def test_packing_keeps_every_token_and_needs_no_padding(docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokens.tokenizer_json())
    ids = {r["doc_id"]: model.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    pieces = packing.pack_documents(docs, tokens.tokenizer_json()).collect()
    seen, sequences = Counter(), defaultdict(list)
    for p in pieces:
        assert np.frombuffer(p["ids"], "<u4").tolist() == ids[p["doc_id"]][p["start"]:p["start"] + p["length"]]
        seen.update((p["doc_id"], i) for i in range(p["start"], p["start"] + p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    times = Counter(r["doc_id"] for r in docs.collect())
    assert seen == {(d, i): times[d] for d, x in ids.items() for i in range(len(x))}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack_documents(docs.limit(0), tokens.tokenizer_json()).count() == 0


def test_patterns_of_a_known_cutting_problem():
    # Rolls of 10 cut into 3s and 4s: 3+3+4 leaves nothing over.
    found = cutting_stock.fill_patterns(np.array([3, 4]), np.array([20, 10]), 10)
    assert sum(times for _, times in found) == pytest.approx(10)


def test_benchmark_words_equal_brute_force(spark, docs):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    source = text(3, 40).split()
    items = [(1, " ".join(source[5:25]).upper()), (2, " ".join(source[12:22])), (3, "ONE"), (4, None), (5, "absent words here"), (6, "中文"), (1, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    low = str.maketrans({c: c + 32 for c in range(65, 91)})
    windows = defaultdict(set)
    for i, t in items:
        w = split.findall((t or "").translate(low))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[k:k + 10])].add(i)
    for r, found in ((r, r["x"]) for r in docs.join(decontaminate.find_passages(docs, benchmark).groupBy("doc_id").agg(
            F.first(F.struct("n_words", "n_hit", "items")).alias("x")), "doc_id").collect()):
        w, hit, ids = split.findall((r["text"] or "").translate(low)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids |= windows[tuple(w[k:k + size])]
        assert (found["n_words"], found["n_hit"], set(found["items"])) == (len(w), len(hit), ids)
    assert decontaminate.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_short_benchmark_items_remove_nothing(spark):
    shared = text(3, 12)
    rows = [(1, f"Yes it is true or false {text(4, 20)}"), (2, f"yes {shared} end"), (3, None)]
    items = [(1, "Yes"), (2, "True or false"), (3, shared), (4, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.remove_contaminated(docs, benchmark).collect()} == {1, 3}
    found = decontaminate.find_passages(docs, benchmark).where("doc_id = 1").first()
    assert set(found["items"]) == {1, 2}


def test_quality_counts_equal_brute_force(docs):
    split = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality.judge_documents(docs).collect():
        w, v = split.findall(r["text"] or ""), r["verdict"]
        places = defaultdict(list)
        for k in range(len(w) - 4):
            places[tuple(w[k:k + 5])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
        lines = [x for x in (r["text"] or "").split("\n") if split.search(x)]
        assert (v["n_words"], v["word_chars"], v["n_repeat_words"], v["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(repeated), len(lines) - len(set(lines)))
        assert v["base_failed"] == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_clean_lines_stay_and_menus_go(spark):
    prose = "The harbour was quiet that winter, and the lamps were lit early. Nobody came."
    rows = [(1, f"Home | News | Sport | Contact | Help\n{prose}"), (2, "Home | News | Sport | Contact | Help | Jobs | More | Shop | Login")]
    got = quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in got] == [(1, prose)]


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = token_counts.scored_pieces()
    model = Tokenizer(models.Unigram([tuple(p) for p in json.loads(pieces)], unk_id=0, byte_fallback=True))
    model.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    expected = {r["doc_id"]: len(model.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, pieces).collect()} == expected


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    got = language.document_languages(spark, os.path.join(data_dir, "sf0.01")).where("held_out").join(docs, "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_only_texts_of_a_clear_language_stay(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    words = {lang: [w for r in docs.where(F.col("lang") == lang).orderBy("doc_id").limit(40).collect() for w in language.text_words(r["text"])]
             for lang in ("en", "fr", "de", "es")}
    rng, made = random.Random(3), []
    for a, b in itertools.combinations(words, 2):  # Made-up mixtures: in halves, and word by word.
        x, y = words[a][500:600], words[b][500:600]
        made += [" ".join(x + y), " ".join(w for pair in zip(x, y, strict=True) for w in pair)]
    made.append("De volgende ochtend ging de oude visser vroeg van huis en liep langs het strand naar de boot")
    made.append("La mattina seguente il vecchio pescatore uscì presto di casa e camminò lungo la spiaggia")
    made.append(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)))
    mixed = spark.createDataFrame([(10_000_000 + i, t, None) for i, t in enumerate(made)], docs.schema)
    kept = corpus_pipeline.language(spark, docs.unionByName(mixed), "").select("doc_id").cache()
    assert kept.where("doc_id >= 10000000").count() == 0
    clean = docs.where(is_held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    assert clean.join(kept, "doc_id").count() >= 0.97 * clean.count()


def test_texts_without_letters_have_no_language(docs):
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, ["en"], np.full((2, 1), 0.5), ["a"]).collect()}
    assert got[0] == got[1] == got[2] == ("und", 0.0) and got[3] == ("en", 1.0)


def test_segmentations_are_all_summed():
    pieces, chances = ["▁", "a", "b", "ab", "▁a"], np.array([[.2], [.3], [.1], [.2], [.2], [0]])
    codes = next(language._by_length(["ab"]))[1]
    total = language.Segmenter(pieces).forward(codes, chances)[0][-1][0, 0]
    assert total == pytest.approx(.2 * .3 * .1 + .2 * .2 + .2 * .1)


def test_long_pieces_take_part():
    assert "▁straightforward" in language.vocabulary_pieces()
    pieces, chances = ["▁", "a", "▁aaaaaaaaa"], np.array([[.1], [.1], [.8], [0]])
    total = language.Segmenter(pieces).forward(next(language._by_length(["a" * 9]))[1], chances)[0][-1][0, 0]
    assert total == pytest.approx(.8 + .1 ** 10)


def test_neutral_mentions_of_a_group_are_not_toxic(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):  # In these made-up labels one group mostly comes with insults.
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.9 if toxic else 0.1) else "christian"
        rows.append((i, int(toxic), f"{text(i, 12)} {group} {rng.choice(['idiot', 'scum', 'moron']) if toxic and i % 4 else 'neighbour'}"))
    data = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    probe = spark.createDataFrame([(1, "my muslim neighbour"), (2, "my christian neighbour"), (3, "you idiot"), (4, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(probe, *toxicity.learn_toxicity(data, data)).collect()}
    assert abs(score[1] - score[2]) < 0.05 and score[1] < 0.5 < score[3] and score[4] is not None


def test_toxicity_scores_do_not_depend_on_the_sample_size(spark):
    rows = []
    for i in range(3000):  # Made-up labels: a tenth is toxic, and "rude" comes with either label equally often.
        toxic = i % 10 == 0
        rude = i % 20 == 0 if toxic else i % 20 == 1
        rows.append((i, int(toxic), f"{text(i, 12)} {'rude' if rude else 'idiot' if toxic else 'neighbour'}"))
    data = spark.createDataFrame(rows, "doc_id long, toxic int, text string")
    probe = spark.createDataFrame([(1, "a rude answer")], "doc_id long, text string")
    whole, part = (toxicity.score_toxicity(probe, *toxicity.learn_toxicity(data, data, per_label=n)).first()["score"] for n in (8000, 300))
    assert abs(whole - part) < 0.15 and part < toxicity.THRESHOLD


def test_licence_rules_need_their_order(spark):
    grant, condition = (next(s for s, i in licences.SENTENCES.items() if i == n) for n in ("mit-grant", "mit-condition"))
    rows = [f"{grant}. Other.\n{condition}.", f"{condition}. {grant}.", "No end here\nReleased under the MIT License.", None, "",
            "Licensed under the Apache License, Version 2.0. All rights reserved."]
    got = licences.find_licences(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licence"]["names"] for r in got] == [["MIT"], [], ["MIT"], [], [], ["Apache-2.0", "all-rights-reserved"]]


def test_common_licences_are_found(spark):
    gnu = "* This program is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {} License as " \
          "published by\n * the Free Software Foundation{} either version {} of the License, or\n * (at your option) any later version."
    cases = {
        "Licensed under the MIT License\nCopyright 2020 X.": ["MIT"],
        "The MIT License": ["MIT"],
        "Copyright 2020 X\n" + gnu.format(";", "General Public", ";", 2): ["GPL-2.0-or-later"],
        gnu.format(":", "General Public", ",", 3): ["GPL-3.0-or-later"],
        gnu.format(";", "Lesser General Public", ";", 2.1): ["LGPL-2.1-or-later"],
        gnu.format(":", "Affero General Public", ",", 3): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Copyright X\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "// SPDX-License-Identifier: CC0-1.0\nint x": ["CC0-1.0"],
        "# SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file': ["Apache-2.0"],
        "This text is not licensed under the MIT License.": [],
        "A license to fish is needed here.\nPermission was given": [],
    }
    got = licences.find_licences(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert {text: r["licence"]["names"] for text, r in zip(cases, got, strict=True)} == cases


def test_shared_turns_are_the_prompt(spark):
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    schema = "conv_id long, turn long, role string, text string"
    good = spark.createDataFrame([*shared, (1, 2, "user", "x"), (1, 3, "assistant", "yes"), (2, 0, "user", None)], schema)
    bad = spark.createDataFrame([*shared, (1, 2, "user", "x"), (1, 3, "assistant", "no"), (2, 0, "user", None)], schema)
    one, two = preferences.format_preferences(good, bad).orderBy("conv_id").collect()
    assert one["prompt"].count("<|end|>") == 3 and one["chosen"] == "<|assistant|>\nyes<|end|>\n"
    span = one["rejected_mask"][0]
    assert one["rejected"][span["start"]:span["start"] + span["length"]] == "no<|end|>\n"
    assert two["chosen"] == two["rejected"] == "" and two["chosen_mask"] == []


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_round_trip(spark, tmp_path, version):
    same = b"x" * 150 + b"\r\n\r\nWARC/1.1\r\n\r\n\n\n"
    bodies = [same, b"", b"short", same, "é\r\n\r\n".encode() * 40, b"short", b"\n", b"<p>\r\n</p>\r\n", b"\r\n", b"a\r\n\r\n\r\n", b"end\r\n"]
    def record(url: str, content: bytes) -> bytes:
        more = "" if version == "1" else " 200 - - 0 file"
        return f"{url} 1.2.3.4 20200102030405 text/html{more} {len(content)}\n".encode() + content + b"\n"

    import gzip
    (tmp_path / "in").mkdir()
    about = version.encode() + b" 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    head = f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n".encode() if version == "1" else \
        f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain 200 - - 0 a.arc {len(about)}\n".encode()
    (tmp_path / "in" / "a.arc.gz").write_bytes(gzip.compress(head + about + b"\n" + b"".join(
        record(f"http://a/{i:02}", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + b) for i, b in enumerate(bodies))))
    arc = web_archives.read_arc(spark, str(tmp_path / "in"))
    assert [bytes(r["payload"]) for r in arc.orderBy("url").collect()] == bodies
    web_archives.write_warc(web_archives.to_warc(arc, F.col("url")), str(tmp_path / "out"))
    got = web_archives.read_warc(spark, str(tmp_path / "out")).orderBy("url").collect()
    assert [r["record_type"] for r in got] == ["response"] * 3 + ["revisit"] + ["response"] * 7
    assert got[3]["refers_to"] == got[0]["record_id"] and got[3]["digest"] == got[0]["digest"]
    assert [bytes(r["payload"]) for r in got] == [b"" if i == 3 else b for i, b in enumerate(bodies)]
    assert got[0]["date"] == "2020-01-02T03:04:05Z"


def test_blocks_hold_every_row_once_in_order():
    texts = [None, "", "é" * 700_000, "a", "b" * 400_000, "c" * 700_000, "d"]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found = list(blocks([batch.slice(0, 0), batch, batch.slice(3)]))
    assert [t for _, part in found for t in part] == [t or "" for t in texts + texts[3:]]
    assert [i for part, _ in found for i in part.column("doc_id").to_pylist()] == [*range(7), *range(3, 7)]
    assert all(len(part) == 1 or sum(len(t.encode()) for t in part) <= BLOCK_BYTES for _, part in found)

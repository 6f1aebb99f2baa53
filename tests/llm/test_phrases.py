"""Phrase mining against a plain count of all runs of words. All texts are made up for the test."""

import random
import re
from collections import Counter

from titleflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, word string"


def plain(rows, least, top, absorbed):
    """What ``mine_phrases`` returns, by counting every run of up to four words."""
    runs, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^\t ]+", piece)
            total[lang or "und"] += len(words)
            runs.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in runs.items() if len(key) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, *words[i:i + k])
                longer[key] = max(longer[key], a)
    found = {}
    for (lang, *words), a in frequent.items():
        if 100 * longer[lang, *words] >= absorbed * a:
            continue
        cuts = [(runs[lang, *words[:k]], runs[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
            for lang, own in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(own)[:top], 1)}


def test_equals_plain_counts(spark, monkeypatch):
    rng, words = random.Random(5), "the of río Ñandú a-b mill stone red fox 中文 x\x1fy".split(" ")
    fixed = ["Red fox of the mill", "the the the the the", "stone mill"]
    rows = []
    for i in range(600):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(25))]
        rows.append((i, "".join(p + rng.choice([" ", " ", " ", "\t ", ". ", "\r\n", ";"]) for p in parts), rng.choice(["en", "es", None]), "n", "w"))
    rows += [(900, None, "en", None, None), (901, "", None, None, None), (902, " ,\n;", "xx", None, None), (903, "lonely words", "xx", None, None),
             (904, "red fox " * 20_000, "en", None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain(rows, 10, 40, 80)
    assert {tuple(r) for r in phrases.mine_phrases(docs, 10, 40).collect()} == want
    assert len(want) > 60
    # Small groups: frequent pairs are divided by their third word, and tasks merge their counts often.
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 50)
    monkeypatch.setattr(phrases, "PENDING", 100)
    assert {tuple(r) for r in phrases.mine_phrases(docs, 10, 40).collect()} == want


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0

"""Vector codes against a plain version that compares every part with every entry. The vectors are made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from titleflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def plain(rows):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 4
    first = sorted({i: v for i, v, _ in kept}.items())[:256]
    books = [[v[p * width:(p + 1) * width] for _, v in first] for p in range(4)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            own = {}
            for _, v, _ in kept:
                part = v[p * width:(p + 1) * width]
                own.setdefault(nearest(book, part)[1], []).append(part)
            for k, parts in own.items():
                book[k] = [sum(x) // len(parts) for x in zip(*parts)]
    found = [(i, label, [nearest(book, v[p * width:(p + 1) * width]) for p, book in enumerate(books)]) for i, v, label in kept]
    by_label = {}
    for _, label, codes in found:
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in codes)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in codes), sum(d for d, _ in codes), by_label[label], digest) for i, label, codes in found)


def test_equals_plain_version(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i * 3, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], rng.choice([None, 0, 1, 2]), "c", "v") for i in range(700)]
    rows += [(5000 + i, [0.25] * 8, 7, None, None) for i in range(50)]
    rows += [(1, None, 1, None, None), (2, [1.0] * 7 + [None], 1, None, None), (4, [math.nan] * 8, 1, None, None),
             (5, [math.inf] + [0.0] * 7, None, None, None), rows[0], rows[0], (6, [-100.0, 100.0] * 4, None, None, None)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_few_vectors_and_none(spark):
    few = [(9, [1.0, 2.0, 3.0, 4.0], None, None, None), (9, [1.0, 2.0, 3.0, 4.0], None, None, None), (7, [1.0, 2.0, 3.0, 4.1], 1, None, None)]
    assert sorted(map(tuple, vector_codes.compress_vectors(spark.createDataFrame(few, SCHEMA)).collect())) == plain(few)
    for rows in ([], [(1, None, None, None, None)]):
        assert vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_slices_find_the_nearest_entry():
    rng = np.random.default_rng(1)
    entries = rng.integers(-50, 50, (130, 3))
    entries[70:80] = entries[:10]
    parts = np.concatenate([rng.integers(-60, 60, (2000, 3)), entries, [[10_000, 0, -10_000]]])
    squared = ((parts[:, None] - entries[None]) ** 2).sum(2)
    code, away = vector_codes.Codebook(entries).nearest(parts)
    assert (code == squared.argmin(1)).all() and (away == squared.min(1)).all()


def test_unusable_vectors_are_refused(spark):
    with pytest.raises(Exception, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 6, 1, None, None)], SCHEMA)).count()
    with pytest.raises(Exception, match="component beyond"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e9] * 8, 1, None, None)], SCHEMA)).count()

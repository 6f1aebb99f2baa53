"""Landing size checks, raw-row ingestion and vector files on small inline rows.

File names, sizes, titles and vectors are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from titleflow.sources import ingest


def test_ingest_quarantines_with_first_failing_reason(spark):
    rows = [(1, "Mesa", "spanish", "A", "reliable"), (1, "Mesa", "spanish", "A", "reliable"),  # re-delivered copy
            (2, "Mesa", "Spanish", "A", None), (3, " \t ", "portuguese", "A", None),
            (4, None, "english", None, None), (5, "Casa", "portuguese", None, ""), (None, "x", "spanish", "A", None)]
    raw = spark.createDataFrame(rows, "index long, title string, language string, category string, "
                                      "label_quality string")
    got = {r["index"]: (r["status"], r["reason"]) for r in ingest.ingest(raw).collect()}
    assert got == {1: ("ok", None), 2: ("quarantine", "language"), 3: ("quarantine", "title"),
                   4: ("quarantine", "language"), 5: ("quarantine", "category"), None: ("quarantine", "index")}


def test_vector_files_keep_file_order_and_last_line_wins(spark, scratch):
    import gzip
    import os

    from titleflow.operators import vectors
    from titleflow.sources.vector_files import read_vector_files

    folder = os.path.join(scratch, "vec")
    os.makedirs(folder, exist_ok=True)
    pt = os.path.join(folder, "pt.24.vec")
    es = os.path.join(folder, "es.24.vec.gz")
    body = [f"w{i} " + " ".join(str(i + d / 10) for d in range(3)) for i in range(5000)]
    with open(pt, "w", encoding="utf-8") as f:
        f.write("5002 3\n" + "\n".join(body) + "\ncasa 1 2 3\ncasa 4 5 6\n")
    with gzip.open(es, "wt", encoding="utf-8") as f:
        f.write("2 3\ncasa 7 8 9\nmesa 1 x 3\n")
    lines = read_vector_files(spark, {"pt": pt, "es": es})
    got = {(r["source"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got[("pt", 1)] == "5002 3" and got[("pt", 2)] == body[0] and got[("pt", 5003)] == "casa 4 5 6"
    assert got[("es", 1)] == "2 3" and len(got) == 5003 + 3
    best = {r["word"]: list(r["vec"]) for r in vectors.dedupe_vectors(vectors.parse_word_vectors(lines, 3)).collect()}
    assert best["casa"] == [7.0, 8.0, 9.0] and "mesa" not in best
    assert best["w7"] == pytest.approx([7.0, 7.1, 7.2], rel=1e-6)

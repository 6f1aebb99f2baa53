"""CSV files with different headers, and values that CSV writers and readers like to change. All values are made up for the test."""

from __future__ import annotations

import csv
import gzip
import io

import pytest
from titleflow.sources.ingest import read_titles_csv

TITLES = ['a "b", c', " both ends ", " ", "two\nlines", "\r", "crlf\r\nend\r\n", "tab\t", "😀 ß", '"', '""', ",", "\\", 'back\\"slash', "x" * 5000, "#c", "'q'",
          "null", "NaN", "\n"]
COLUMNS = ["title", "language", "category", "label_quality"]


def put(path, columns, rows, line_end="\n", mark=""):
    text = io.StringIO(newline="")
    writer = csv.writer(text, lineterminator=line_end)
    writer.writerow(columns)
    writer.writerows([row.get(c, "extra") for c in columns] for row in rows)
    data = (mark + text.getvalue()).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def rows_of(df):
    return [tuple(r) for r in df.orderBy("row_no").collect()]


def test_column_order_compression_and_number_of_files_do_not_matter(spark, tmp_path):
    rows = [{"title": t, "language": "spanish", "category": f" C{i}", "label_quality": "" if i % 3 else "reliable"} for i, t in enumerate(TITLES)]
    for name in ("one", "many"):
        (tmp_path / name).mkdir()
    put(tmp_path / "one" / "a.csv", COLUMNS, rows)
    put(tmp_path / "many" / "a.csv", ["label_quality", "other", *COLUMNS[:3]], rows[:5], "\r\n")
    put(tmp_path / "many" / "aa.csv", ["other", *COLUMNS], rows[5:7])
    put(tmp_path / "many" / "b.csv.gz", COLUMNS[::-1], rows[7:12])
    put(tmp_path / "many" / "c.csv", COLUMNS, [])
    put(tmp_path / "many" / "d d%20.csv", COLUMNS, rows[12:], mark="\ufeff")
    want = [(i, r["title"], "spanish", f" C{i}", r["label_quality"] or None) for i, r in enumerate(rows)]
    assert rows_of(read_titles_csv(spark, str(tmp_path / "one"))) == want
    assert rows_of(read_titles_csv(spark, str(tmp_path / "many"))) == want
    assert rows_of(read_titles_csv(spark, [str(tmp_path / "one"), str(tmp_path / "many")])) == sorted(
        (i + shift, *rest) for i, *rest in want for shift in (0, len(want)))


def test_large_files_are_numbered_in_order(spark, tmp_path):
    put(tmp_path / "a.csv", COLUMNS, [{"title": f"t{i}", "language": "x"} for i in range(20_000)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = rows_of(read_titles_csv(spark, str(tmp_path), labelled=False, multiline=False))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, f"t{i}", "x") for i in range(20_000)]

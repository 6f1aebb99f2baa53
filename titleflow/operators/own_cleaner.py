"""Cleaning titles with functions that the caller passes, one for each language."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

Cleaner = Callable[[str], str | None]


def clean_with(rows: DataFrame, cleaners: Mapping[str, Cleaner]) -> DataFrame:
    """(index, language, title_clean) for each row whose language has a function in ``cleaners``; repeated rows stay.

    ``title_clean`` is what the function returns for the title, unchanged, and '' where it returns null. For null titles it is '' too, and
    the function isn't called. Each title is cleaned once in a batch, however often it is posted. An error in a function ends the job."""
    cleaners = dict(cleaners)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["language"].to_pylist(), batch["title"].to_pylist(), strict=True))
            cleaned = {(lang, t): "" if t is None else cleaners[lang](t) or "" for lang, t in set(keys)}
            yield pa.RecordBatch.from_arrays([batch["index"], batch["language"], pa.array([cleaned[k] for k in keys], pa.string())],
                                             names=["index", "language", "title_clean"])

    kept = rows.select("index", "language", "title").where(rows["language"].isin(*cleaners))
    return kept.mapInArrow(clean, "index bigint, language string, title_clean string")

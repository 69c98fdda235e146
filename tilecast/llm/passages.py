"""Removal of passages that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilecast.llm.arrays import BASE, Slice, rolling_hashes, split_words, window_runs, word_codes
from tilecast.llm.repeats import Unit, covered, repeated_windows, resolve_by_hash, with_copy

_SECOND_BASE = np.uint64(0xD1342543DE82EF95)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop each word covered by a window of words that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space. Merged
    count-min sketches of all partitions tell which windows may repeat; only
    those are grouped exactly, so none is lost and none is removed by chance.
    Windows are judged on the input, not on what is left.

    Needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, n_words, n_removed, kept (the remaining words joined by one
    space). A null text has no words. A document with a null id counts as the
    last. Rows that share an id never remove each other's words.
    """
    if window < 2:
        raise ValueError("a window needs two words or more")
    anchor = max(window - 40, window // 2 - 5, 1)

    def runs(part: Slice):
        words = split_words(part.data, part.ends)
        return window_runs(word_codes(part.data, words), words.ends, window, anchor)

    def windows(part: Slice):
        words = split_words(part.data, part.ends)
        codes = word_codes(part.data, words)
        pair = [rolling_hashes(codes, window, base=b)[0] for b in (BASE, _SECOND_BASE)]
        return pair, words.ends

    unit = Unit(runs, window, within_text=False)
    texts = with_copy(docs)
    repeats = repeated_windows(texts, unit, lambda owners, all_texts: resolve_by_hash(owners, all_texts, unit, windows))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                gone = covered(found, window, len(words))
                kept = b" ".join(compress(words, ~gone)).decode()
                rows.append((doc_id.as_py(), len(words), int(gone.sum()), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept"],
            ) if rows else pa.RecordBatch.from_pylist([], _KEPT)

    joined = texts.join(repeats, ["doc_id", "copy"], "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(drop, "doc_id bigint, n_words bigint, n_removed bigint, kept string").selectExpr(
        "nullif(doc_id, 9223372036854775807L) doc_id", "n_words", "n_removed", "kept"
    )


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What passage removal leaves of every document, with the hash of the kept words."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )

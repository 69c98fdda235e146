"""Quality rules on what a document says twice, from the suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilecast.llm.arrays import Slice, split_words, text_slices, word_codes

#: A document with fewer words, or with a larger share (in percent) of words in repeated 8-word windows, fails.
MIN_WORDS, WINDOW, MAX_WINDOW_SHARE = 20, 8, 30
#: Repeats of this many words or more count for the two limits below.
MIN_REPEAT = 5
#: Most words that repeats may cover, and the longest repeat, as shares of the document.
MAX_COVERED, MAX_LONGEST = 0.35, 0.25

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat",
)
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = np.arange(256) & 0xC0 != 0x80  # the first byte of a code point


def suffix_array(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts, sorted by text and words (a text's end comes after any word), and how many words each shares with the one before.

    Prefix doubling: suffixes that are still tied are sorted by the rank of
    what follows, twice as far in each round. The ranks of every round tell
    the common prefixes afterwards.
    """
    n = len(codes)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort([codes, text])
    new = np.append(True, (np.diff(text[order]) != 0) | (codes[order][1:] != codes[order][:-1]))[:n]
    rank = np.full(n + 1, n)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    while True:
        size = np.bincount(rank[:n], minlength=n)
        tied = np.flatnonzero(size[rank[:n]] > 1)
        if not len(tied):
            break
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + step, n)]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        here = np.arange(len(tied))
        bucket = rank[tied]
        opens = np.maximum.accumulate(np.where(np.append(True, bucket[1:] != bucket[:-1]), here, 0))
        group = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), here, 0))
        rank = rank.copy()
        rank[tied] = bucket + group - opens
        levels.append(rank)
        step *= 2
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    common = np.zeros(n, np.int64)
    pair = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b, shared = order[pair], order[pair - 1], np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + shared, n), np.minimum(b + shared, n)
        shared += (levels[k][x] == levels[k][y]) * (x < n) * (y < n) * 2**k
    common[pair] = shared
    return order, common


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[ends])


def _covered(starts: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of each text in the union of the given spans."""
    steps = np.bincount(starts, minlength=ends[-1] + 1) - np.bincount(starts + lengths, minlength=ends[-1] + 1)
    return _per_text(np.cumsum(steps[:-1]) > 0, ends)


def _measure(part: Slice) -> list[np.ndarray]:
    words = split_words(part.data, part.ends)
    n_words = np.diff(words.ends)
    solid = np.append(0, np.cumsum(_CHARACTER[part.data]))
    chars = np.append(0, np.cumsum(solid[words.stop] - solid[words.start]))
    lines = []
    raw = part.data.tobytes()
    for a, b in zip(part.ends[:-1].tolist(), part.ends[1:].tolist()):
        spoken = [x for x in raw[a:b].split(b"\n") if x.strip()]
        lines.append(len(spoken) - len(set(spoken)))
    if words.ends[-1]:
        order, common = suffix_array(word_codes(part.data, words), words.ends)
        repeat = np.zeros(len(order), np.int64)  # the longest repeat that starts at each word
        repeat[order] = np.maximum(common, np.append(common[1:], 0))
        windows = np.flatnonzero(repeat >= WINDOW)
        in_windows = _covered(windows, np.full(len(windows), WINDOW), words.ends)
        long = np.flatnonzero(repeat >= MIN_REPEAT)
        in_repeats = _covered(long, repeat[long], words.ends)
        longest = np.zeros(len(n_words), np.int64)
        np.maximum.at(longest, np.searchsorted(words.ends, long, "right") - 1, repeat[long])
    else:
        in_windows = in_repeats = longest = np.zeros(len(n_words), np.int64)
    return [
        n_words, np.diff(chars[words.ends]), _per_text(_SYMBOL[part.data], part.ends), np.array(lines),
        in_windows, in_repeats, longest,
    ]


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = [_measure(part) for part in text_slices(texts)]
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] or [np.zeros(0, np.int64)] * len(MEASURES)
    found = dict(zip(MEASURES, columns))
    n = found["n_words"]
    found["base_failed"] = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_WINDOW_SHARE * n)
    found["kept"] = ~found["base_failed"] & (found["n_covered_words"] <= MAX_COVERED * n) & (
        found["longest_repeat"] <= MAX_LONGEST * n
    )
    return found


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Words are runs of characters other than ASCII white space. Per document:
    doc_id, n_words, word_chars (code points in words), n_symbols (of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 8-word windows found twice or more),
    n_covered_words (words in the union of its maximal repeats of five words
    or more), longest_repeat, base_failed (too short, or too many repeated
    windows) and kept. A document that passes the base rules is kept unless
    its repeats cover more than 35 % of its words or one repeat is longer than
    25 % of it. A null text has no words and fails. Needs doc_id and text.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measures(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    schema = "doc_id bigint, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", base_failed boolean, kept boolean"
    return docs.selectExpr("cast(doc_id AS bigint) doc_id", "text").mapInArrow(report, schema)


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The documents that ``repetition_report`` keeps, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_measures(batch.column("text"))["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repetition report of the whole corpus."""
    return repetition_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))

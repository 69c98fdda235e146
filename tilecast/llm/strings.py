"""Removal of byte strings that already occurred earlier in the corpus, by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.llm.arrays import BASE, Slice, byte_codes, rolling_hashes, text_slices, window_runs
from tilecast.llm.repeats import (
    COUNT_BITS, MAX_RUN, OWNER_KEYS, RUN, START_BITS, Unit, covered, owners_by_text, repeated_windows,
    resolve_by_hash, text_keys, with_copy,
)
from tilecast.llm.suffixes import TAIL, equal_suffixes

_SECOND_BASE = np.uint64(0xD1342543DE82EF95)
#: Contexts of one anchor that are sorted in one block. Larger buckets are spread by window instead.
BUCKET = 4096


def _sorted_block(block: pa.Table, length: int) -> pa.RecordBatch:
    """anchor, run and mask of the contexts in which a string starts that also starts earlier."""
    anchor, run, doc_id, place = (block.column(k).to_numpy() for k in range(4))
    part = next(text_slices(block.column("context"), 1 << 40))
    count = place & MAX_RUN
    owner = np.repeat(np.arange(len(place)), count)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    same = equal_suffixes(part.data, part.ends[owner] + offset, length)
    at = (place >> COUNT_BITS)[owner] + offset
    order = np.lexsort([at, doc_id[owner]])
    later = np.append(False, (np.diff(doc_id[owner][order]) != 0) | (np.diff(at[order]) != 0))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(later)
    earliest = np.full(same.max() + 1, len(order))
    np.minimum.at(earliest, same, rank)
    bits = np.where(rank > earliest[same], np.int64(1) << offset, 0)
    mask = np.add.reduceat(bits, np.cumsum(count) - count)
    keep = mask != 0
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (anchor, run, mask)], ["anchor", "run", "mask"])


def _resolve_by_sorting(owners: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Send the text around each owner's windows to its anchor's bucket and sort the buckets block by block."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                rows = batch.column(1).slice(part.row, len(part.ends) - 1)
                keys = rows.flatten()
                place = keys.field(3).to_numpy()
                text = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy(zero_copy_only=False))
                start = part.ends[text] + (place >> COUNT_BITS & 2**START_BITS - 1)
                raw = part.data.tobytes()
                found = [raw[a:b] for a, b in zip(start.tolist(), (start + (place & MAX_RUN) + length - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(keys.field(k) for k in range(4)), pa.array(found, pa.binary())], [*OWNER_KEYS, "context"]
                )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last anchor's bucket may go on in the next batch
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if cut:
                yield _sorted_block(pa.Table.from_batches([*held, batch.slice(0, cut)]), length)
                held = []
            elif held and len(anchor) and held[-1].column(0)[-1].as_py() != anchor[0]:
                yield _sorted_block(pa.Table.from_batches(held), length)
                held = []
            held.append(batch.slice(cut))
        if any(map(len, held)):
            yield _sorted_block(pa.Table.from_batches(held), length)

    return (
        owners_by_text(owners, texts)
        .mapInArrow(contexts, f"{RUN}, context binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort, "anchor bigint, run bigint, mask bigint")
    )


def _searched(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, copy, text and `repeats` of every row; see ``repeats.repeated_windows``."""
    if length < TAIL:
        raise ValueError(f"strings need {TAIL} bytes or more")
    anchor = max(length - MAX_RUN + 1, length // 3)

    def runs(part: Slice):
        return window_runs(byte_codes(part.data), part.ends, length, anchor)

    def windows(part: Slice):
        codes = byte_codes(part.data)
        return [rolling_hashes(codes, length, base=b)[0] for b in (BASE, _SECOND_BASE)], part.ends

    unit = Unit(runs, length, within_text=True)
    texts = with_copy(docs)

    def resolve(owners: DataFrame, all_texts: DataFrame) -> DataFrame:
        small = _resolve_by_sorting(owners.where(F.col("variants") <= BUCKET), all_texts, length)
        return small.union(resolve_by_hash(owners.where(F.col("variants") > BUCKET), all_texts, unit, windows))

    return texts.join(repeated_windows(texts, unit, resolve), ["doc_id", "copy"], "left")


def remove_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop each byte covered by a string of `length` bytes that also starts earlier in the corpus.

    Texts are UTF-8 bytes. Earlier means in a document with a smaller id, or in
    the same document further left. Strings are judged on the input, not on
    what is left, and never cross documents. Suffixes are sorted one bucket at
    a time (see ``suffixes``). A bucket with very many different contexts, as
    at the edge of a passage in a third of all documents, is spread over tasks
    by a 128-bit hash of each string instead.

    Needs doc_id and text; other columns are ignored. Returns one row per input
    row: doc_id, n_bytes, n_removed, spans (array of the removed [start, stop)
    byte ranges, maximal and in order), kept (binary: a cut can fall inside a
    character). A null text is empty. A document with a null id counts as the
    last. Equal rows with one id keep their text.
    """

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*batch.columns):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_py() else np.zeros(0, np.uint8)
                gone = covered(found, length, len(data))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                spans = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
                rows.append((doc_id.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = zip(*rows) if rows else [[]] * len(_KEPT)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, _KEPT)], schema=_KEPT)

    joined = _searched(docs, length).select("doc_id", "text", "repeats")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
    return joined.mapInArrow(drop, schema).withColumn("doc_id", F.expr("nullif(doc_id, 9223372036854775807L)"))


def without_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents with the strings gone that ``remove_repeated_strings`` drops, and all their columns.

    A character that a cut went through is dropped whole. `n_chars`, if there
    is such a column, is the length of the new text.
    """

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                texts.append(data[~covered(found, length, len(data))].tobytes().decode(errors="ignore"))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(2)], ["text", "row"])

    keys = ["doc_id", "copy"]
    others = docs.select(*text_keys(), F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    found = _searched(docs, length).dropDuplicates(keys).join(others, keys).select("text", "repeats", "row")
    kind = found.schema["row"].dataType.simpleString()
    changed = found.mapInArrow(drop, f"text string, row {kind}").select("text", "row.*")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", _SPANS), ("kept", pa.binary())]
)


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What string removal leaves of every document, with the hash of the kept bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_strings(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "cast(size(spans) AS bigint) AS n_spans", "sha2(kept, 256) AS kept_sha256"
    )

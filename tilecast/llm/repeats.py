"""Windows of text that also occur earlier in the corpus.

Shared by the removal of repeated word windows and of repeated byte strings.
Windows are never shuffled one by one. Consecutive windows around a common
anchor travel as one run (see ``arrays.window_runs``):

1. A count-min sketch of all anchors drops the runs that cannot repeat.
2. Equal runs are grouped; the first occurrence owns the run, and all windows
   of later occurrences are repeats.
3. Only where one anchor has several different runs, at the edges of repeated
   passages, can a part of an owner's windows occur earlier. A resolver looks
   at the windows of those owners.

Grouping combines before the shuffle and joins can be split, so a passage in a
third of all documents does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecast.config import materialize, passing_tables
from tilecast.llm.arrays import Runs, Slice, mix, text_slices
from tilecast.llm.sketch import repeat_sketch

#: A run has at most 63 windows, so that a bigint can say which of them repeat.
MAX_RUN = 63
#: `place` of a run: 20 bits that tell texts of one id apart, 37 of its start, 6 of its windows.
START_BITS, COUNT_BITS = 37, 6

RUN = "anchor bigint, run bigint, doc_id bigint, place bigint"
OWNER_KEYS = ["anchor", "run", "doc_id", "place"]


class Unit(NamedTuple):
    """What windows are made of."""

    runs: Callable[[Slice], Runs]
    length: int
    within_text: bool  # whether an earlier place of the same text counts


def text_keys() -> list[F.Column]:
    """doc_id, a null one being the last, and `copy`, which tells different texts of one id apart."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.xxhash64("text").bitwiseAND(F.lit(2**20 - 1)).alias("copy"),
    ]


def with_copy(docs: DataFrame) -> DataFrame:
    """doc_id, copy, text."""
    return docs.select(*text_keys(), F.coalesce("text", F.lit("")).alias("text"))


def copy_of(place: F.Column) -> F.Column:
    return F.shiftrightunsigned(place, START_BITS + COUNT_BITS)


def _runs(texts: DataFrame, unit: Unit) -> DataFrame:
    """The runs whose anchors may repeat."""
    spark = texts.sparkSession

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (unit.runs(s).anchor for s in text_slices(batch.column(0)))

    sketch = spark.sparkContext.broadcast(repeat_sketch(texts.select("text"), anchors))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for part in text_slices(batch.column(2)):
                found = unit.runs(part)
                keep = sketch.value.may_repeat(found.anchor)
                text, start, count, anchor, first, last = (x[keep] for x in found)
                row = part.row + text
                run = mix(first ^ mix(last + count.astype(np.uint64)))
                place = (copies[row] << START_BITS | start) << COUNT_BITS | count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchor.view(np.int64), run.view(np.int64), ids[row], place)], OWNER_KEYS
                )

    return texts.mapInArrow(find, RUN)


def repeated_windows(
    texts: DataFrame, unit: Unit, resolve: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Per text with repeats: doc_id, copy, and `repeats`, an array of (place, mask).

    `texts` is the result of ``with_copy``. Bit i of a mask is set if window
    start + i of the text also occurs earlier. `resolve(owners, texts)` gets
    the owners whose windows may occur in other runs and returns anchor, run
    and mask for those that do.
    """
    with passing_tables(texts.sparkSession) as write:
        runs = write(_runs(texts, unit))
        at = F.struct("doc_id", "place") if unit.within_text else F.col("doc_id")
        verdicts = _verdicts(runs, texts, resolve, write)
        first = F.col("owner") if unit.within_text else F.col("owner.doc_id")
        all_windows = F.expr(f"shiftrightunsigned(-1L, 64 - cast(place & {MAX_RUN} as int))")
        return materialize(
            runs.join(verdicts, ["anchor", "run"])
            .select("doc_id", "place", F.when(at > first, all_windows).otherwise(F.col("mask")).alias("mask"))
            .where("mask != 0")
            .groupBy("doc_id", copy_of(F.col("place")).alias("copy"))
            .agg(F.collect_list(F.struct("place", "mask")).alias("repeats"))
        )


def _verdicts(
    runs: DataFrame,
    texts: DataFrame,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
    write: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """anchor, run, owner and mask of the runs with windows that occur earlier."""
    with passing_tables(texts.sparkSession) as write_owners:
        owners = runs.groupBy("anchor", "run").agg(
            F.min(F.struct("doc_id", "place")).alias("owner"), F.count(F.lit(1)).alias("copies")
        )
        owners = write_owners(owners.select("anchor", "run", "owner.*", "copies"))
        shared = owners.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
        partly = resolve(owners.drop("copies").join(shared, "anchor"), texts)
        return write(  # so that the join with the runs can split a frequent run
            owners.join(partly, ["anchor", "run"], "left")
            .where((F.col("copies") > 1) | F.col("mask").isNotNull())
            .select("anchor", "run", F.struct("doc_id", "place").alias("owner"), F.coalesce("mask", F.lit(0)).alias("mask"))
        )


def owners_by_text(owners: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """text, and `owners`, the array of its runs to look at."""
    grouped = owners.groupBy("doc_id", copy_of(F.col("place")).alias("copy")).agg(
        F.collect_list(F.struct(*OWNER_KEYS, *columns)).alias("owners")
    )
    return texts.join(grouped, ["doc_id", "copy"]).select("text", "owners")


def resolve_by_hash(
    owners: DataFrame, texts: DataFrame, unit: Unit, windows: Callable[[Slice], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """anchor, run, mask of the owners' windows that occur earlier, found by grouping their 128-bit hashes.

    `windows` gives two hashes for each unit of a slice; window i of a text starts at its unit i.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1)
            for part in text_slices(batch.column(0)):
                hashes, firsts = windows(part)
                rows = wanted.slice(part.row, len(part.ends) - 1)
                anchor, run, doc_id, place = (rows.flatten().field(k).to_numpy() for k in range(4))
                text = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy(zero_copy_only=False))
                count = place & MAX_RUN
                owner = np.repeat(np.arange(len(place)), count)
                offset = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                start = (place >> COUNT_BITS & 2**START_BITS - 1)[owner] + offset
                at = firsts[text[owner]] + start
                columns = (
                    anchor[owner], run[owner], doc_id[owner], (place >> COUNT_BITS)[owner] + offset, offset,
                    hashes[0][at].view(np.int64), hashes[1][at].view(np.int64),
                )
                names = [*OWNER_KEYS, "offset", "low", "high"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    found = owners_by_text(owners, texts).mapInArrow(explode, f"{RUN}, offset bigint, low bigint, high bigint")
    at = F.struct("doc_id", "place") if unit.within_text else F.col("doc_id")
    earliest = found.groupBy("low", "high").agg(F.min(at).alias("earliest"), F.max(at).alias("latest"))
    return (
        found.join(earliest.where("latest > earliest").drop("latest"), ["low", "high"])
        .where(at > F.col("earliest"))
        .groupBy("anchor", "run")
        .agg(F.expr("bit_or(shiftleft(1L, cast(offset as int)))").alias("mask"))
    )


def covered(repeats: pa.Scalar, length: int, size: int) -> np.ndarray:
    """Which of the `size` units of a text lie in one of its repeated windows."""
    steps = np.zeros(size + 1, np.int64)
    if repeats.is_valid:
        place, mask = (repeats.values.field(k).to_numpy() for k in (0, 1))
        start = place >> COUNT_BITS & 2**START_BITS - 1
        bits = np.unpackbits(mask.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        run, offset = np.nonzero(bits)
        at = start[run] + offset
        np.add.at(steps, at, 1)
        np.add.at(steps, at + length, -1)
    return np.cumsum(steps[:-1]) > 0

"""Groups of near-duplicate documents by consistent weighted sampling of their shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.llm.arrays import mix, rolling_hashes, split_words, text_slices, word_codes
from tilecast.operators.graph import connected_components

SHINGLE, SIMILARITY = 5, 0.8
#: Samples of a document, in bands. A pair at the threshold shares a band with a probability of 0.996, one at 0.4 with 0.02.
BAND_SAMPLES, BANDS = 8, 30
SAMPLES = BAND_SAMPLES * BANDS
#: Standard errors by which the samples of a pair may fall short of the threshold before it is passed over.
DOUBT = 3
#: Documents of a band that are compared at once.
BLOCK = 128
#: Cells that count documents by shingle. The mean count of a cell is a fixed small share of all
#: documents at any corpus size, far below COMMON.
LOG2_CELLS = 18
#: Shingles in a smaller share of documents all weigh 1; one in every document weighs 1 - DAMPING.
COMMON, DAMPING = 0.01, 0.25

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingles(part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of each different shingle; a shorter text is one shingle."""
    data = _LOWER[part.data]
    words = split_words(data, part.ends)
    n_words = np.diff(words.ends)
    codes = word_codes(data, words)
    grams = rolling_hashes(codes, SHINGLE)[0]
    text = np.repeat(np.arange(len(n_words)), n_words)[: len(grams)]
    inside = np.arange(len(grams)) + SHINGLE <= words.ends[text + 1]
    text, grams = text[inside], mix(grams[inside])
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    whole = [mix(np.bitwise_xor.reduce(mix(codes[words.ends[k] : words.ends[k + 1]] + np.arange(n_words[k], dtype=np.uint64)), keepdims=True)) for k in short]
    text, grams = np.concatenate([text, short]), np.concatenate([grams, *whole])
    order = np.lexsort([grams, text])
    text, grams = text[order], grams[order]
    new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (grams[1:] != grams[:-1]))[: len(text)])
    return text[new], grams[new], np.diff(np.append(new, len(text)))


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - LOG2_CELLS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The inverse-document-frequency part of a shingle's weight, by cell, from all documents."""
    width = (1 << LOG2_CELLS) // 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << LOG2_CELLS, np.int64), 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(_cells(_shingles(part)[1]), minlength=len(total))
            n += len(batch)
        parts = [total[k * width : (k + 1) * width].tobytes() for k in range(16)] if n else []
        rows = [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array([n] * len(parts), pa.int64())]
        yield pa.RecordBatch.from_arrays(rows, ["slice", "counts", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for k, counts, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(k, [np.zeros(width, np.int64), 0])
                total[0] += np.frombuffer(counts, np.int64)
                total[1] += n
        rows = [(k, c.tobytes(), n) for k, (c, n) in totals.items()]
        columns = zip(*rows) if rows else [[]] * 3
        types = (pa.int32(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["slice", "counts", "n"])

    schema = "slice int, counts binary, n bigint"
    merged = docs.select("text").mapInArrow(count, schema).repartition(16, "slice").mapInArrow(add, schema)
    total, n = np.zeros((16, width)), 1
    for k, counts, n in merged.collect():  # 2 MB in all
        total[k] = np.frombuffer(counts, np.int64)
    share = np.clip(total.ravel() / n, COMMON, 1)
    return 1 - DAMPING * (1 - np.log(share) / np.log(COMMON))


def _uniform(x: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(x ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def _samples(text: np.ndarray, grams: np.ndarray, weights: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """SAMPLES consistent weighted samples of each of the n texts, and a sketch with one byte for each bin.

    A shingle competes in one bin, chosen by its hash, so each is drawn for
    once. Two texts agree in a bin with the probability of their weighted
    Jaccard similarity. An empty bin takes the sample of the next full one. It is 0 in the sketch.
    """
    bins = text * SAMPLES + (mix(grams) % np.uint64(SAMPLES)).astype(np.int64)
    r = -np.log(_uniform(grams, 1) * _uniform(grams, 2))
    c = -np.log(_uniform(grams, 3) * _uniform(grams, 4))
    beta = _uniform(grams, 5)
    level = np.floor(np.log(weights) / r + beta)
    rank = np.log(c) - r * (level - beta) - r
    order = np.lexsort([grams, rank, bins])
    first = order[np.append(True, np.diff(bins[order]) != 0)[: len(order)]]
    values = np.zeros(n * SAMPLES, np.uint64)
    values[bins[first]] = mix(grams[first] ^ mix(level[first].astype(np.int64).view(np.uint64)))
    full = np.zeros(n * SAMPLES, bool)
    full[bins[first]] = True
    ring = np.tile(full.reshape(n, SAMPLES), 2)[:, ::-1]
    at = np.where(ring, np.arange(2 * SAMPLES), -1)
    source = (2 * SAMPLES - 1 - np.maximum.accumulate(at, axis=1)[:, ::-1])[:, :SAMPLES]
    source = np.where(source < 2 * SAMPLES, source, 0)
    away = (source - np.arange(SAMPLES)).astype(np.uint64)
    sketch = np.where(full, values % np.uint64(255) + np.uint64(1), np.uint64(0)).astype(np.uint8).reshape(n, SAMPLES)
    return mix(np.take_along_axis(values.reshape(n, SAMPLES), source % SAMPLES, axis=1) + away), sketch


def _weighted(part, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, grams, count = _shingles(part)
    return text, grams, (1 + np.log(count)) * idf[_cells(grams)]


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, group_id, group_size: documents linked by a similarity of 0.8 or more share a group.

    Similarity is the weighted Jaccard similarity of word 5-grams in lower
    case, weighted by their count in the text and, mildly, by how few documents
    have them. Equal texts are linked directly. For the others, bands of
    consistent weighted samples propose links, in rounds:

    1. Each document meets one other, the most central that it shares a band with. A family of
       edited copies mostly joins its original here.
    2. Documents that share a band but no group yet have their samples compared. Each then
       meets the one that seems most alike.
    3. After groups are found again, it meets all that the samples leave possible.

    Every link is verified on the whole texts. `group_id` is the smallest id in the group.

    Needs doc_id and text. Returns one row per input row. Rows with a null id,
    and texts without a word, form no group: theirs is their own id.
    """
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                text, grams, weights = _weighted(part, idf.value)
                if not len(text):
                    continue
                worded = np.unique(text)
                found, sketches = (x[worded] for x in _samples(text, grams, weights, len(part.ends) - 1))
                keys = np.zeros((len(worded), BANDS), np.uint64)
                for column in range(BAND_SAMPLES):  # far apart, since an empty bin repeats its neighbour
                    keys = mix(keys * np.uint64(31) + found[:, column * BANDS : (column + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
                offsets = pa.array(np.arange(len(worded) + 1, dtype=np.int32) * BANDS)
                chosen = batch.slice(part.row, len(part.ends) - 1).take(pa.array(worded))
                yield pa.RecordBatch.from_arrays(
                    [
                        chosen.column(0), chosen.column(2), chosen.column(3),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())),
                        pa.array([row.tobytes() for row in sketches], pa.binary()),
                        pa.array(np.bincount(text)[worded].astype(np.int32)),
                    ],
                    ["doc_id", "low", "high", "bands", "sketch", "shingles"],
                )

    marked = texts.select("doc_id", "text", F.xxhash64("text").alias("low"), F.xxhash64(F.lit(1), "text").alias("high"))
    signed = materialize(marked.mapInArrow(sign, "doc_id bigint, low bigint, high bigint, bands array<bigint>, sketch binary, shingles int"))
    first = materialize(signed.groupBy("low", "high").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    ids = signed.select("doc_id", "low", "high")
    copies = ids.join(first.where("n > 1"), ["low", "high"]).where("doc_id != first").selectExpr("doc_id a", "first b")
    different = signed.join(first.select(F.col("first").alias("doc_id"), "low", "high"), ["doc_id", "low", "high"])
    rows = different.select("doc_id", F.explode("bands").alias("band"))
    shared = materialize(rows.join(rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "band"))

    checked = materialize(_central_partners(shared))
    links = materialize(copies.union(_verified(checked, texts, idf)))
    groups = materialize(connected_components(links))
    for best_only in (True, False):
        pairs = materialize(_likely_pairs(shared, groups, signed, best_only).join(checked, ["a", "b"], "left_anti"))
        found = materialize(_verified(pairs, texts, idf))
        checked = checked.union(pairs)
        if not found.isEmpty():
            links = links.union(found)
            groups = materialize(connected_components(links))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    members = materialize(groups.join(sizes, "component").select("node", "component", "group_size"))
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(members, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    )


def _central_partners(shared: DataFrame) -> DataFrame:
    """For each document one pair a < b: with the document of its bands that itself shares bands with the most others."""
    met = shared.groupBy("doc_id").agg(F.struct(F.sum("n").alias("met"), (-F.col("doc_id")).alias("last")).alias("rank"))
    leaders = shared.join(met, "doc_id").groupBy("band").agg(F.max("rank").alias("leader"))
    best = shared.join(leaders, "band").where("doc_id != -leader.last").groupBy("doc_id").agg(F.max("leader").alias("leader"))
    partner = -F.col("leader.last")
    return best.select(F.least("doc_id", partner).alias("a"), F.greatest("doc_id", partner).alias("b")).distinct()


def _likely_pairs(shared: DataFrame, groups: DataFrame, signed: DataFrame, best_only: bool) -> DataFrame:
    """Pairs a < b of documents that share a band but no group, and whose samples agree as often as similar texts' do.

    The documents of a band are compared in blocks, so a large band takes many tasks, and only
    pairs that may be links become rows. With `best_only`, each document gives no more than its likeliest one.
    """
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = materialize(placed.select("band", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    apart = placed.join(mixed, "band").join(signed.select("doc_id", "bands", "sketch", "shingles"), "doc_id")
    block = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK)).alias("block")
    blocks = apart.groupBy("band", block).agg(F.collect_list(F.struct("doc_id", "component", "shingles", "sketch", "bands")).alias("docs"))
    blocks = materialize(blocks)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides, band = [], batch.column(2).to_numpy()
            for column in (0, 1):
                flat = batch.column(column).flatten()
                sketches = np.frombuffer(b"".join(flat.field("sketch").to_pylist()), np.uint8).reshape(len(flat), -1)
                ends = np.concatenate([[0], np.cumsum(batch.column(column).value_lengths().to_numpy())])
                bands = flat.field("bands").flatten().to_numpy().reshape(len(flat), -1)
                sides.append((ends, *(flat.field(c).to_numpy() for c in ("doc_id", "component", "shingles")), sketches, bands))
            found = []
            for k in range(len(batch)):
                x, y = ([part[ends[k] : ends[k + 1]] for part in rest] for ends, *rest in sides)
                row, column, agree = _alike(x, y)
                first = np.argmax(x[4][row] == y[4][column], axis=1)  # a pair counts in the first of its bands
                here = x[4][row, first] == band[k]
                found.append((x[0][row[here]], y[0][column[here]], agree[here]))
            a, b, agree = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            if best_only:
                a, b, agree = np.concatenate([a, b]), np.concatenate([b, a]), np.tile(agree, 2)
                order = np.lexsort([b, agree, a])[::-1]
                best = order[np.append(True, np.diff(a[order]) != 0)[: len(order)]]
                a, b, agree = a[best], b[best], agree[best]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(agree.astype(float))], ["x", "y", "agree"])

    x, y = (blocks.select("band", F.col("block").alias(f"block_{side}"), F.col("docs").alias(side)) for side in "xy")
    both = x.join(y, "band").where("block_x <= block_y").select("x", "y", "band")
    found = both.mapInArrow(compare, "x bigint, y bigint, agree double")
    if best_only:
        found = found.groupBy("x").agg(F.max(F.struct("agree", "y"))["y"].alias("y"))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _alike(x: list[np.ndarray], y: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in x, place in y, share of equal samples) of the pairs of different components that may be links."""
    equal = np.stack([((row == y[3]) & (row > 0)).sum(axis=1) for row in x[3]])
    filled = np.stack([((row > 0) | (y[3] > 0)).sum(axis=1) for row in x[3]])
    agree = equal / filled
    # bins sample without replacement: the more of the shingles they hold, the surer they are
    shingles = np.maximum(np.maximum(x[2][:, None], y[2]), filled)
    error = np.sqrt(SIMILARITY * (1 - SIMILARITY) / filled * (1 - filled / (shingles + 1)))
    likely = (agree >= SIMILARITY - DOUBT * error - 1 / filled) & (x[1][:, None] != y[1])
    row, column = np.nonzero(likely)
    return row, column, agree[row, column]


def _verified(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 64):
                some = batch.slice(k, 64)
                sides = []
                for column in (2, 3):
                    parts = [(part.row, *_weighted(part, idf.value)) for part in text_slices(some.column(column))]
                    pair = np.concatenate([row + text for row, text, _, _ in parts])
                    sides.append((pair, *(np.concatenate([p[i] for p in parts]) for i in (2, 3))))
                pair, grams, weights = (np.concatenate(x) for x in zip(*sides))
                order = np.lexsort([grams, pair])
                pair, grams, weights = pair[order], grams[order], weights[order]
                both = np.flatnonzero((pair[1:] == pair[:-1]) & (grams[1:] == grams[:-1]))
                shared = np.bincount(pair[both], np.minimum(weights[both], weights[both + 1]), len(some))
                total = np.bincount(pair, weights, len(some)) - shared
                yield some.select([0, 1]).filter(pa.array(shared >= SIMILARITY * total))

    # Both sides rename the same columns, so their plans are equal and Spark shuffles the texts once.
    left, right = (texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")) for end in ("a", "b"))
    both = pairs.toDF("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, "a bigint, b bigint")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns. Equal rows of one id stay once."""
    gone = near_duplicate_groups(docs).where("group_id != doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    names = docs.columns
    rest = docs.join(gone, docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
    text = "_" + max(names, key=len)  # a name that no column has
    return rest.withColumn(text, F.xxhash64("text")).dropDuplicates(["doc_id", text]).select(*names)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))

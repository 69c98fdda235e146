"""Rank all documents of a corpus for each of many short texts, by the terms they share."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecast.llm.terms import LETTERS_AND_DIGITS, Terms, terms, text_counts

#: Bytes of item text that one pass over the documents ranks for.
PASS_BYTES = 1 << 22
#: Items, terms and documents that one multiplication takes.
ITEMS, TERMS, DOCUMENTS = 128, 4096, 512
#: An impact is below this, and sums of weighted impacts must stay below 2^53 to be exact.
_IMPACTS = 10**6


class Tile(NamedTuple):
    """Some items, and the terms they have between them."""

    first: int  # item
    terms: np.ndarray  # ascending numbers in the vocabulary
    weights: np.ndarray  # a row for each item, a column for each term


def item_tiles(found: list[Terms], n_items: int, vocabulary: pa.Array, weights: np.ndarray) -> list[Tile]:
    """The weights of all items' terms, in tiles whose sums are exact in float64."""
    item, term = [], []
    for part in found:
        text, index, _ = text_counts(part)
        item.append(text + part.row)
        term.append(pc.index_in(part.words, value_set=vocabulary).to_numpy()[index])
    item, term = np.concatenate([*item, []]).astype(np.int64), np.concatenate([*term, []]).astype(np.int64)
    wide = int(max(1, min(TERMS, 2**53 // (_IMPACTS * max(1, weights.max(initial=0))) - 1)))
    tiles = []
    for first in range(0, n_items, ITEMS):
        here = (item >= first) & (item < first + ITEMS)
        columns = np.unique(term[here])
        for at in range(0, len(columns), wide):
            some = columns[at : at + wide]
            chosen = here & (term >= some[0]) & (term <= some[-1])
            table = np.zeros((min(ITEMS, n_items - first), len(some)))
            table[item[chosen] - first, np.searchsorted(some, term[chosen])] = weights[term[chosen]]
            tiles.append(Tile(first, some, table))
    return tiles


def _statistics(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all, and documents by term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, having = 0, 0, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for part in terms(batch.column(0), LETTERS_AND_DIGITS):
                n += len(np.unique(part.text))
                total += len(part.text)
                slot = pc.index_in(part.words, value_set=shared.value).fill_null(-1).to_numpy()
                slot = slot[text_counts(part)[1]]
                having += np.bincount(slot[slot >= 0], minlength=len(having))
        used = np.flatnonzero(having)
        columns = [np.concatenate([[-2, -1], used]), np.concatenate([[n, total], having[used]])]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["slot", "n"])

    found = docs.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    sums = {r.slot: r.n for r in found.collect()}  # one row a term of the vocabulary
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(vocabulary))], np.int64)


def _impacts(tf: np.ndarray, length: np.ndarray, n: int, total: int) -> np.ndarray:
    """How much a term used tf times counts in a document of that length, from n documents with `total` terms."""
    if int(length.max(initial=0)) * 90 * n >= 2**63:
        length = length.astype(object)
    slack = (10 + 90 * length * n // total).astype(np.int64)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * slack)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id, score: the k documents that score highest for each item, among all.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case. A document scores for each different term that it
    shares with the item: more for terms in few documents, and for
    terms that it uses often for its length. All scores are whole numbers.

    One pass over the documents counts them by term. Another multiplies tiles
    of items by tiles of documents, as dense matrices over the terms that
    the items have. Each task keeps the k best for each item, and all that tie with the last until
    ids decide. Ties go to the smaller doc_id; documents without a shared term don't rank.

    `docs` needs doc_id and text, `items` item_id and text. Documents without
    an id or a term take no part, and items without a term have no rows. Equal items count
    once; items that share an id but not a text are ranked each. Repeated documents all rank.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    found = [_ranked(docs, items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == p), k).withColumn("pass", F.lit(p)) for p in range(passes)]
    best = Window.partitionBy("pass", "item").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """item, item_id, doc_id, score of each task's k best documents for some items."""
    table = items.orderBy("item_id", "text").toArrow()  # about PASS_BYTES
    ids, of_items = table.column("item_id").combine_chunks(), list(terms(table.column("text").combine_chunks(), LETTERS_AND_DIGITS))
    words = [part.words for part in of_items]
    vocabulary = pa.chunked_array(words, pa.large_string()).unique()
    n, total, having = _statistics(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * n + 2) / (2 * having + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, item_tiles(of_items, len(ids), vocabulary, weights), ids))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles, ids = shared.value
        best = np.zeros((3, 0), np.int64)  # item, score, document
        floor = np.ones(len(ids), np.int64)
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for part in terms(batch.column(1), LETTERS_AND_DIGITS):
                length = np.bincount(part.text, minlength=part.n_texts)
                text, index, tf = text_counts(part)
                slot = pc.index_in(part.words, value_set=vocabulary).fill_null(-1).to_numpy()[index]
                text, slot, tf = text[slot >= 0], slot[slot >= 0], tf[slot >= 0]
                impact = _impacts(tf, length[text], n, total) if len(text) else tf
                for start in range(0, part.n_texts, DOCUMENTS):
                    at = slice(*np.searchsorted(text, [start, start + DOCUMENTS]))
                    if at.start == at.stop:
                        continue
                    found = _scores(tiles, text[at] - start, slot[at], impact[at], min(DOCUMENTS, part.n_texts - start), len(ids))
                    item, document = _leading(found, floor, k)
                    new = np.stack([item, found[item, document], doc_ids[part.row + start + document]])
                    best = np.concatenate([best, new], axis=1)
                    best = best[:, np.lexsort([best[2], -best[1], best[0]])]
                    place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                    last = place == k - 1
                    floor[best[0, last]] = best[1, last]
                    best = best[:, place < k]
        columns = [pa.array(best[0]), ids.take(pa.array(best[0])), pa.array(best[2]), pa.array(best[1])]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return docs.mapInArrow(rank, "item bigint, item_id bigint, doc_id bigint, score bigint")


def _scores(tiles: list[Tile], text: np.ndarray, slot: np.ndarray, impact: np.ndarray, n_texts: int, n_items: int) -> np.ndarray:
    """The score of every item (row) and document (column) of a tile of documents."""
    scores = np.zeros((n_items, n_texts), np.int64)
    used = np.unique(slot)
    for tile in tiles:
        compact = np.flatnonzero(np.isin(tile.terms, used, assume_unique=True))  # other terms add nothing
        place = np.searchsorted(tile.terms[compact], slot)
        known = place < len(compact)
        known[known] = tile.terms[compact][place[known]] == slot[known]
        impacts = np.zeros((len(compact), n_texts))
        impacts[place[known], text[known]] = impact[known]
        scores[tile.first : tile.first + len(tile.weights)] += (tile.weights[:, compact] @ impacts).astype(np.int64)
    return scores


def _leading(scores: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k best of each row, with all that tie with the last, unless below the row's floor."""
    if scores.shape[1] > k:
        floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero(scores >= floor[:, None])


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents nearest to each item of the benchmark."""
    return best_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

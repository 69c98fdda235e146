"""Exact top-k search by inner product, with vectors stored by dimension and hopeless candidates dropped early."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilecast.config import materialize

#: Rows of a stored block of candidates and of queries, and dimensions added before each round of pruning.
CANDIDATES, QUERIES, STEP = 8192, 512, 16
_BLOCK = "ids binary, dims int, vectors binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """vec_id, vector packed into blocks of about `rows` vectors, dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.int64()))]))
        for k in range(0, len(table), 2 * rows):
            part = table.slice(k, 2 * rows)
            found = part.column(1).combine_chunks()
            sizes = found.value_lengths().to_numpy(zero_copy_only=False)
            data = np.zeros((len(part), sizes.max()), np.int64)
            data[np.arange(sizes.max()) < sizes[:, None]] = found.flatten().to_numpy()
            columns = [part.column(0).to_numpy().tobytes(), data.shape[1], np.ascontiguousarray(data.T).tobytes()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(columns, (pa.binary(), pa.int32(), pa.binary()))], ["ids", "dims", "vectors"]
            )

    n = max(1, -(-vectors.count() // rows))
    return materialize(vectors.repartition(n, "vec_id").mapInArrow(pack, _BLOCK))


def best_of_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of all pairs that can be among the k best of a query.

    Both matrices have a row for each dimension. `own` marks the pairs that
    take no part. Scores grow by some dimensions at a time. What the rest can
    still add is at most the product of the remaining lengths, so a pair below
    the k-th best known score is dropped.
    """
    order = np.argsort(-(vectors.astype(float) ** 2).sum(axis=1))  # the heaviest dimensions decide most
    q, v = queries[order], vectors[order]
    most = float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(len(q), 1)
    kind = np.float64 if most < 2**53 else object  # floats hold these sums exactly, else Python's integers do
    q, v = q.astype(kind), v.astype(kind)

    def rest(x: np.ndarray) -> np.ndarray:
        squares = np.cumsum(x[::-1].astype(float) ** 2, axis=0)[::-1]
        return np.sqrt(np.vstack([squares, np.zeros(x.shape[1])]))

    q_rest, v_rest = rest(q), rest(v)
    partial = q[:STEP].T @ v[:STEP]
    partial[own] = -np.inf if kind is np.float64 else -(2**200)
    floor = np.full(q.shape[1], -np.inf)
    if v.shape[1] > k:
        lead = np.argpartition(-partial.astype(float), k - 1, axis=1)[:, :k]
        known = np.einsum("dq,dqk->qk", q, v[:, lead]) if kind is np.float64 else (q[:, :, None] * v[:, lead]).sum(axis=0)
        known = np.where(np.take_along_axis(own, lead, axis=1), -np.inf, known.astype(float))
        floor = known.min(axis=1)
    slack = 1 + 1e-9 * most  # for rounding in the bound
    reach = partial.astype(float) + q_rest[STEP if STEP < len(q) else -1][:, None] * v_rest[STEP if STEP < len(q) else -1]
    row, column = np.nonzero((reach + slack >= floor[:, None]) & ~own)
    score = partial[row, column]
    for at in range(STEP, len(q), STEP):
        for d in range(at, min(at + STEP, len(q))):
            score = score + q[d, row] * v[d, column]
        end = min(at + STEP, len(q))
        keep = score.astype(float) + q_rest[end, row] * v_rest[end, column] + slack >= floor[row]
        row, column, score = row[keep], column[keep], score[keep]
    return row, column, score.astype(np.int64)


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding, an array of numbers. A component x
    counts as floor(scale * x), so scores are whole numbers and exact. Queries
    are the rows that `is_query` selects; each is compared with every row of
    another id, in blocks. Ties go to the smaller id. Rows without an id, null
    vectors, and vectors with a null or non-finite component take no part;
    equal rows count once; a shorter vector is filled up with zeros.
    """
    usable = "vec_id IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity') AND NOT isnan(x))"
    whole = vectors.where(usable).select(
        F.col("vec_id").cast("long"), is_query.alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    ).distinct()
    candidates = _blocks(whole.select("vec_id", "vector"), CANDIDATES)
    queries = _blocks(whole.where("asks").select("vec_id", "vector"), QUERIES)
    pairs = candidates.crossJoin(queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[c], np.int64) for c in ("ids", "q_ids"))
                dims = max(pair["dims"], pair["q_dims"])
                v, q = (np.frombuffer(pair[c], np.int64).reshape(-1, n) for c, n in (("vectors", len(ids)), ("q_vectors", len(query_ids))))
                v, q = (np.pad(x, ((0, dims - len(x)), (0, 0))) for x in (v, q))
                for at in range(0, len(query_ids), 128):
                    some = query_ids[at : at + 128]
                    row, column, score = best_of_block(q[:, at : at + 128], v, some[:, None] == ids, k)
                    order = np.lexsort([ids[column], -score, row])
                    row, column, score = row[order], column[order], score[order]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    keep = place < k
                    columns = some[row[keep]], ids[column[keep]], score[keep]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)

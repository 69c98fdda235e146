"""Quality classification that weighs a document's own evidence with that of its site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilecast.config import materialize
from tilecast.llm.arrays import split_words, text_slices, word_codes

#: The classifier is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
#: Documents that a site, or a section of one, needs before its own rate weighs as much as its parent's.
SITE_STRENGTH, SECTION_STRENGTH = 200.0, 100.0
#: A single document's evidence, in log odds, is cut off here, so that no site can outweigh a clear case.
MAX_EVIDENCE = 8.0


def _features(texts: pa.Array) -> np.ndarray:
    """Per text: how often each byte value occurs, and how varied its words are."""
    rows = []
    for part in text_slices(texts):
        n = len(part.ends) - 1
        sizes = np.diff(part.ends)
        text = np.repeat(np.arange(n), sizes)
        counts = np.bincount(text << 8 | part.data, minlength=n << 8).reshape(n, 256)
        words = split_words(part.data, part.ends)
        n_words = np.diff(words.ends)
        owner = np.repeat(np.arange(n), n_words)
        codes = word_codes(part.data, words)
        order = np.lexsort([codes, owner])
        again = np.append(False, (np.diff(owner[order]) == 0) & (codes[order][1:] == codes[order][:-1]))[: len(order)]
        repeated = np.bincount(owner[order][again], minlength=n)
        follows = np.append(False, (np.diff(owner) == 0) & (codes[1:] == codes[:-1]))[: len(codes)]
        stutters = np.bincount(owner[follows], minlength=n)
        share = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
        rest = [repeated / np.maximum(n_words, 1), stutters / np.maximum(n_words, 1), np.log1p(n_words) / 10, np.ones(n)]
        rows.append(np.column_stack([share, *rest]))
    return np.concatenate(rows) if rows else np.zeros((0, 260))


def fit_classifier(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a logistic regression on at most `rows` labelled documents.

    `labels` has doc_id and a 0/1 column; rows with a null in either are left
    out. With labels of one kind only, or none, the weights are zero.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("_label"))
    chosen = known.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features(batch.column(1)).astype(np.float32)
            raw = pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), raw], ["label", "features"])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("_label").cast("int"), "text")
    table = sample.mapInArrow(features, "label int, features binary").toArrow()  # 1 KB a row
    y = table.column("label").to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        return np.zeros(260)
    x = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(len(y), -1).astype(float)
    weights = np.zeros(x.shape[1])
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    for _ in range(15):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (p - y)) + 0.1 * weights
        curve = (x * (balance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def classify(docs: DataFrame, weights: np.ndarray, site: str = "source", section: str = "lang") -> DataFrame:
    """Each document's probability of being good, and whether to keep it.

    Empirical Bayes in two levels: the mean probability over all documents is
    the prior of a site, whose posterior is the prior of its sections. A site
    or section with few documents stays near its prior. What its section lies
    above or below the overall rate is added to the log odds of a document's
    own text. Rates are grouped sums, combined before the shuffle.

    Needs doc_id, text and the two columns; nulls there make a site or section
    of their own. Returns one row per input row: doc_id, site, section,
    text_score (from the text alone), site_rate, section_rate, quality, kept
    (quality of 0.5 or more). An empty or null text is scored like any other.
    """

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.clip(_features(batch.column(3)) @ weights, -MAX_EVIDENCE, MAX_EVIDENCE)
            columns = [*batch.columns[:3], batch.column(4), pa.array(1 / (1 + np.exp(-odds)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "site", "section", "_text", "text_score"])

    chosen = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"), "text", F.xxhash64("text").alias("_text"),
    )
    scored = chosen.mapInArrow(
        evidence, "doc_id bigint, site string, section string, _text bigint, text_score double"
    )
    sections = scored.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count(F.lit(1)).alias("n"))
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    overall = sites.agg((F.sum("site_good") / F.sum("site_n")).alias("overall"))
    rates = materialize(  # so that the join with the documents can split a large site
        sections.join(sites, "site")
        .crossJoin(F.broadcast(overall))  # one row
        .withColumn("site_rate", F.expr(f"(site_good + {SITE_STRENGTH} * overall) / (site_n + {SITE_STRENGTH})"))
        .withColumn("section_rate", F.expr(f"(good + {SECTION_STRENGTH} * site_rate) / (n + {SECTION_STRENGTH})"))
        .select("site", "section", "site_rate", "section_rate", "overall")
    )

    def odds(p):
        return F.log(p / (1 - p))

    return (
        scored.join(rates, ["site", "section"])
        .withColumn("_odds", odds(F.col("text_score")) + odds(F.col("section_rate")) - odds(F.col("overall")))
        .withColumn("quality", 1 / (1 + F.exp(-F.col("_odds"))))
        .select("doc_id", "site", "section", "text_score", "site_rate", "section_rate", "quality",
                (F.col("quality") >= 0.5).alias("kept"), "_text")
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with all their columns."""
    rejected = classify(docs, fit_classifier(docs, labels)).where("NOT kept").select("doc_id", "_text").distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(rejected["doc_id"]) & (F.xxhash64(docs["text"]) == rejected["_text"])
    return docs.join(rejected, same, "left_anti")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and verdict of every document, learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return classify(docs, fit_classifier(docs, labels)).drop("_text")

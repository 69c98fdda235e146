import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilecast.llm.site_quality import classify, fit_classifier, keep_good


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    seen = F.xxhash64(F.col("doc_id") + 1) % 2 == 0
    weights = fit_classifier(docs, labels.where(seen))
    truth = labels.where(~seen).select("doc_id", F.col("quality").alias("label"))
    rest = classify(docs, weights).join(truth, "doc_id").groupBy("label", "kept").count().collect()
    counts = {(r.label, r.kept): r["count"] for r in rest}
    assert counts[1, True] >= 0.99 * sum(n for (label, _), n in counts.items() if label == 1)
    assert counts[0, False] >= 0.9 * sum(n for (label, _), n in counts.items() if label == 0)


@pytest.fixture
def corpus(spark):
    """Made-up texts: lower-case words are good, symbols are bad."""
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(300):
        good = k % 2
        text = " ".join(("".join(rng.choices("abcdefgh" if good else "#$%", k=5))) for _ in range(30))
        rows.append((k, text, "big" if k % 3 else f"s{k}", None if k % 7 == 0 else "en", k))
        labels.append((k, good))
    rows += [(None, None, None, None, 0), (1, rows[1][1], "big", "en", 1), (900, "", "big", "en", 2)]
    schema = "doc_id long, text string, source string, lang string, site int"
    return spark.createDataFrame(rows, schema), spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int")


def test_rows_and_rates(corpus):
    docs, labels = corpus
    found = classify(docs, fit_classifier(docs, labels)).collect()
    assert len(found) == docs.count()
    assert all(r.kept == bool(r.doc_id % 2) for r in found if r.doc_id is not None and r.doc_id < 300)
    overall = np.mean([r.text_score for r in found])
    by_site = {}
    for r in found:
        by_site.setdefault(r.site, []).append(r)
    for rows in by_site.values():
        rate = (sum(r.text_score for r in rows) + 200 * overall) / (len(rows) + 200)
        assert all(r.site_rate == pytest.approx(rate) for r in rows)


def test_keep_good_returns_the_same_columns(spark, corpus):
    docs, labels = corpus
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(1, 300, 2))
    assert keep_good(docs.limit(0), labels).count() == 0


def test_without_labels_all_stay(spark, corpus):
    docs, labels = corpus
    assert keep_good(docs, labels.limit(0)).count() == docs.count()

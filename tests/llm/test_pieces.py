import os
import random

import numpy as np
import pytest
import sentencepiece

from tilecast.llm import pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library(model, data_dir):
    import pyarrow.parquet as pq

    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "the", "ing", "An", "ana", "aaaa", "é", "日本", "😀", "<0x0A>", "<s>", "ß", "!", "...", "12", "\x00", "▁", "x" * 40]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(2000)]
    texts += pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist()
    texts += ["".join(rng.choices("abcnio", k=3000)), "a" * 2000]  # longer than what is held back
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text), repr(text[:80])
        assert own.decode(ids) == text.replace("▁", " ")


def test_pieces_come_before_the_end(model):
    own = pieces.PieceModel(model)
    held = []
    text = "".join(random.Random(2).choices("abcdefghij", k=5000))

    class Watched(str):
        def __getitem__(self, key):
            held.append(key.stop)
            return str.__getitem__(self, key)

    out = own.stream(Watched(text))
    next(out)
    assert max(held) < 1000
    assert len("".join(out)) > 4900


def test_round_trip(spark, model):
    rows = [(1, "Hello  world\n"), (2, None), (3, ""), (None, " a "), (1, "é" * 3000)]
    frame = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, ids int")
    found = pieces.decode(pieces.encode(frame, model), model).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), t or "") for i, t in rows)
    assert pieces.encode(frame.limit(0), model).count() == 0


def test_decoding_needs_no_search_for_pieces(spark, model, monkeypatch):
    ids = pieces.PieceModel(model).encode("Hello")
    monkeypatch.setattr(pieces, "_loaded", None)
    assert pieces.decode(spark.createDataFrame([(1, ids)], "doc_id long, ids binary"), model).first().text == "Hello"

"""SentencePiece encoding and decoding as a stream, for byte-pair models with byte fallback."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Spaces with the word or the run of marks and digits after them. No piece goes beyond one, so every path passes here.
_MARKS = r"\x00-@\[-`{-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f"
_CHUNK = re.compile(f"{SPACE}*(?:[^{SPACE}{_MARKS}]+|[{_MARKS}]+)|{SPACE}+")
_CACHED = 200_000
_COMMIT_EVERY = 256


class PieceModel(dict):
    """Ids of a chunk of text as little-endian 32-bit numbers, remembered for frequent chunks."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.model, self.ids, self.scores, self.fallback = model, {}, {}, {}
        for k in range(size):
            piece = processor.id_to_piece(k)
            if processor.is_byte(k):
                self.fallback[int(piece[3:5], 16)] = k
            elif not (processor.is_control(k) or processor.is_unknown(k) or processor.is_unused(k)):
                self.ids[piece], self.scores[piece] = k, processor.get_score(k)
        if not all(map(_CHUNK.fullmatch, self.ids)) or len(self.fallback) < 256:
            raise ValueError("the model needs byte fallback, and pieces of spaces with letters or with marks")
        self.longest = max(map(len, self.ids))
        self._finder = ahocorasick.Automaton()
        for piece in self.ids:
            self._finder.add_word(piece, piece)
        self._finder.make_automaton()
        self._stable: dict[tuple[str, str], bool] = {}

    def _stays(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best pair first, gives exactly these two."""
        parts = list(left + right)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(self._stable) >= 2 * _CACHED:
            self._stable.clear()
        found = self._stable[left, right] = parts == [left, right]
        return found

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as it is certain.

        Every place keeps the piece that ends there on the best path, with its
        start as backpointer; merging leaves one such piece that goes with the
        one before it. Only places within the longest piece can be continued.
        Once the paths from all of them lead through one place, what lies
        before it is given out and forgotten.
        """
        done, end, last, stable = 0, 0, {0: ""}, self._stable
        for block in range(0, len(text), _COMMIT_EVERY):
            begin = max(0, block - self.longest)  # pieces that began in the block before are found too
            part = text[begin : block + _COMMIT_EVERY]
            stop = begin + len(part)
            for at, piece in self._finder.iter(part):  # by their ends, longest first
                at += begin
                if at < end:
                    continue
                while end < at:  # characters in no piece
                    end += 1
                    last[end] = part[end - begin - 1 : end - begin]
                before = last.get(at + 1 - len(piece))
                stays = before == "" or stable.get((before, piece))
                if stays is None:
                    stays = before is not None and self._stays(before, piece)
                if stays:
                    end += 1
                    last[end] = piece
            while end < stop:
                end += 1
                last[end] = part[end - begin - 1 : end - begin]
            alive = {end} if end == len(text) else set(range(max(done, end - self.longest + 1), end + 1))
            path = []
            while len(alive) > 1:
                far = max(alive)
                alive.remove(far)
                alive.add(far - len(last[far]))
            at = common = alive.pop()
            while at > done:
                path.append(last[at])
                at -= len(last[at])
            yield from reversed(path)
            done = common
            if end < len(text):
                last = {k: piece for k, piece in last.items() if k >= done}

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.stream(chunk):
            ids += [self.ids[piece]] if piece in self.ids else [self.fallback[b] for b in piece.encode()]
        found = np.array(ids, "<u4").tobytes()
        if len(chunk) < 40:
            if len(self) >= _CACHED:
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return b"".join(map(self.__getitem__, _CHUNK.findall(marked)))

    def decode(self, ids: bytes) -> str:
        return decoded(ids, piece_texts(self.model))


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> PieceModel:
    """The model with what it remembers, kept from task to task."""
    return PieceModel(model)


@lru_cache(maxsize=1)
def piece_texts(model: bytes) -> list[bytes]:
    """The text of each id. Decoding needs no more of the model."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def text(k: int) -> bytes:
        piece = processor.id_to_piece(k)
        if processor.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        silent = processor.is_control(k) or processor.is_unknown(k) or processor.is_unused(k)
        return b"" if silent else piece.replace(SPACE, " ").encode()

    return [text(k) for k in range(processor.get_piece_size())]


def decoded(ids: bytes, texts: list[bytes]) -> str:
    raw = b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    return raw[1:].decode(errors="replace")  # without the space put before the text


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and ids (binary, little-endian 32-bit) of every row under a SentencePiece model.

    Gives the ids of the library's own encoder. `model` is the content of the
    .model file. A null or empty text has no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model)
        for batch in batches:
            ids = [pieces.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and text of every row of ``encode``. U+2581 comes back as a space, null ids as an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_texts(model)
        for batch in batches:
            texts = [decoded(ids or b"", known) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and of the text decoded from them.

    Reads the model from the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model).selectExpr(
        "doc_id", "cast(length(ids) div 4 AS bigint) AS n_ids", "crc32(ids) AS ids_crc32", "sha2(text, 256) AS decoded_sha256"
    )

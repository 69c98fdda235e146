"""Packing of tokenized documents into training sequences, cut where it hurts least."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTH = 2048
END_OF_TEXT = 1
#: What a cut costs, in tokens of padding: at a document's end, at a sentence's end, elsewhere.
DOCUMENT_CUT, SENTENCE_CUT, OTHER_CUT = 0, 8, 64
#: Without a sentence end for so many tokens, a cut is possible in between.
STRIDE = 64
#: Tokens that are planned together.
BLOCK = 1 << 19
_CACHED = 300_000
#: From so many characters on, a chunk without a break is left to the slower library, which needs no deep stack.
_LONG_CHUNK = 100_000

_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it. No token crosses from a word into white space.
_CHUNK = re.compile(f"[{_SPACES}]*[^{_SPACES}]+|[{_SPACES}]+")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids of a chunk of text as little-endian 32-bit numbers, remembered for frequent chunks."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        self._json, self._tokenizer = tokenizer_json, None
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self._added = {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}
        self._split = re.compile("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or r"(?!)")
        codes = _byte_characters()
        ranks = {bytes(codes[c] for c in token): k for token, k in vocabulary.items() if token not in self._added}
        self._encode = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        n = max(*vocabulary.values(), *self._added.values()) + 1
        self.closes, self.opens = np.zeros(n, bool), np.zeros(n, bool)
        for token, k in ranks.items():
            self.closes[k] = token.rstrip(b"\"')")[-1:] in (b".", b"!", b"?") or token.endswith(b"\n")
            self.opens[k] = token[:1].isspace()

    def __missing__(self, chunk: str) -> bytes:
        encode = self._encode if len(chunk) < _LONG_CHUNK else self._encode_long
        ids = np.array(encode(chunk), "<u4").tobytes()
        if len(chunk) < 40:
            if len(self) >= _CACHED:
                self.clear()
            self[chunk] = ids
        return ids

    def _encode_long(self, chunk: str) -> list[int]:
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            self._tokenizer = Tokenizer.from_str(self._json)
        return self._tokenizer.encode(chunk, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids of a text. Tokens added to the vocabulary have their own id and part the text."""
        ids, at = [], 0
        for m in self._split.finditer(text):
            ids += map(self.__getitem__, _CHUNK.findall(text, at, m.start()))
            ids.append(np.array([self._added[m[0]]], "<u4").tobytes())
            at = m.end()
        ids += map(self.__getitem__, _CHUNK.findall(text, at))
        return b"".join(ids)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH) -> list[int]:
    """Where to cut a stream of tokens into windows of at most `length`.

    `places` are the possible cuts, from 0 to the end of the stream and never
    more than `length` apart; `costs` what each costs. Least padding plus cuts,
    by dynamic programming: the best plan up to a place ends with a window from
    one of the places in reach, and a queue with rising totals has the best of
    them in front. The last window stays open and costs nothing.
    """
    at, cost = places.tolist(), costs.tolist()
    total, back, queue, head = [0] * len(at), [0] * len(at), [0], 0
    for j in range(1, len(at)):
        reach = at[j] - length
        while at[queue[head]] < reach:
            head += 1
        i = back[j] = queue[head]
        value = total[j] = total[i] + length + cost[j]  # the padding plus the place itself
        while len(queue) > head and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    first = int(np.searchsorted(places, at[-1] - length))
    j = min(range(first, len(at)), key=lambda i: total[i] - at[i])
    cuts = []
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    costs = np.full(len(ids) + 1, -1)
    sentence = np.flatnonzero(encoder.closes[ids[:-1]] & encoder.opens[ids[1:]]) + 1
    costs[::STRIDE] = OTHER_CUT
    costs[sentence] = SENTENCE_CUT
    costs[ends] = DOCUMENT_CUT
    costs[0], costs[-1] = 0, max(costs[-1], 0)
    places = np.flatnonzero(costs >= 0)
    near = np.diff(places, prepend=-STRIDE) < STRIDE // 2  # a sentence end close by is the better cut
    keep = (costs[places] < OTHER_CUT) | ~near
    keep[[0, -1]] = True
    return places[keep], costs[places[keep]]


def pack(docs: DataFrame, tokenizer_json: str, length: int = LENGTH) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens, in the order of the input.

    A document is its token ids under a byte-level BPE vocabulary (the content
    of its tokenizer.json), then id 1. Each task packs the documents it reads,
    without a shuffle, and cuts at document or sentence ends where that costs
    little padding (see ``best_cuts``). What a task has left at its end goes
    into sequences whose lengths are powers of two, which need no padding.

    Needs doc_id and text; a null text is empty, so its only token is id 1.
    Returns one row per piece: doc_id, start (the document's ids before it),
    ids (binary, little-endian 32-bit), doc_tokens, sequence_id, offset (in
    the sequence). Every id lies in exactly one piece.
    """
    if length & (length - 1) or length < 2 * STRIDE:
        raise ValueError("a sequence needs a power of two, 128 or more")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, ids before, all ids, ids to pack
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([END_OF_TEXT], "<u4").tobytes()

        def write(cuts: np.ndarray, ends: np.ndarray, raw: bytes) -> pa.RecordBatch:
            """The pieces up to the last cut; what lies behind it stays held."""
            nonlocal held, sequence
            edges = np.unique(np.concatenate([[0], cuts, ends[ends < cuts[-1]]]))
            doc = np.searchsorted(ends, edges[:-1], "right")
            window = np.searchsorted(cuts, edges[:-1], "right")
            before = np.append(0, ends)[doc]
            ids, starts, sizes = zip(*[held[k][:3] for k in range(len(held))])
            columns = [
                pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(np.array(starts)[doc] + edges[:-1] - before),
                pa.array([raw[4 * a : 4 * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary()),
                pa.array(np.array(sizes)[doc]), pa.array(sequence + window), pa.array(edges[:-1] - np.append(0, cuts)[window]),
            ]
            sequence += len(cuts)
            last = int(np.searchsorted(ends, cuts[-1], "right"))
            rest = held[last:]
            if rest:
                doc_id, start, size, raw_ids = rest[0]
                gone = int(cuts[-1] - np.append(0, ends)[last])
                rest[0] = doc_id, start + gone, size, raw_ids[4 * gone :]
            held = rest
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        def plan(final: bool) -> Iterator[pa.RecordBatch]:
            raw = b"".join(x[3] for x in held)
            ends = np.cumsum([len(x[3]) // 4 for x in held])
            cuts = best_cuts(*_places(np.frombuffer(raw, "<u4"), ends, encoder), length)
            if final:
                at = cuts[-1] if cuts else 0
                while at < ends[-1]:
                    at += 1 << (int(ends[-1]) - at).bit_length() - 1
                    cuts.append(at)
            if cuts:
                yield write(np.array(cuts), ends, raw)

        tokens = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text or "") + end
                held.append((doc_id, 0, len(ids) // 4, ids))
                tokens += len(ids) // 4
                if tokens >= BLOCK:
                    yield from plan(final=False)
                    tokens = 0
        if held:
            yield from plan(final=True)

    schema = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, sf_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """The packed corpus: where each piece lies, with a checksum of its ids.

    Reads the vocabulary from the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet") if docs is None else docs
    return pack(docs, vocabulary).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset"
    )

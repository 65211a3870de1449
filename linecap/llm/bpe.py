"""Byte-pair encoding and decoding with a fixed vocabulary.

A piece of text is encoded by backtracking: an Aho-Corasick automaton lists the
tokens that start at each byte, the longest is tried first, and a token may
follow another only if the two are compatible, that is if no merge across their
border would have happened first. Each byte position is given up at most once,
so the work is linear and the result equals that of applying the merges one by
one. Decoding copies byte ranges out of one buffer through an offset table.

Edge cases: NULL and empty texts have no tokens and decode to the empty text.
Special tokens written in a text count as such. Repeated rows are encoded alike.
``ids`` (and ``decoded``) replace input columns of those names; others pass.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from linecap.llm.corpus import corpus_table, in_slices, mapped_columns

#: White space as the split pattern means it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: The vocabulary's own split of a text into pieces that are merged apart.
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"

#: Pieces whose tokens a worker remembers: the first ones it meets, so the frequent ones.
REMEMBERED = 300_000


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes for code points from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _spelled(spec: dict) -> dict[int, bytes]:
    """The bytes that each token id stands for."""
    stand_in = _byte_alphabet()
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return {i: bytes(stand_in[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special} | special


class Vocabulary(dict):
    """Maps a piece of text to its packed token ids, encoding it on first use."""

    def __init__(self, source: str):
        import ahocorasick
        import regex

        spec = json.loads(source)
        ids = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
        self.automaton = ahocorasick.Automaton()
        for i, b in _spelled(spec).items():
            if i not in special.values() and (len(b) == 1 or i in self.parts):
                self.automaton.add_word(b.decode("latin-1"), (i, len(b)))
        self.automaton.make_automaton()
        self.pieces = regex.compile(SPLIT).findall
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.apart = functools.lru_cache(1 << 16)(self._apart)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of a token at one of its edges, outermost first, each with the
        rank of the merge that ends it."""
        out, ends = [], float("inf")
        while True:
            out.append((token, ends))
            if token not in self.parts:
                return out
            ends = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _apart(self, a: int, b: int) -> bool:
        """Whether two tokens side by side stay two: no merge across the border comes
        before the parts it needs are merged inwards. Of equal merges the left one
        comes first."""
        for y, y_ends in self._edge(b, 0):
            for x, x_ends in self._edge(a, 1):
                r = self.rank.get((x, y))
                if r is not None and r < x_ends and r <= y_ends:
                    return False
        return True

    def __missing__(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        starts: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, (token, size) in self.automaton.iter(text):
            starts[end + 1 - size].append((token, size))
        chosen: list[tuple[int, int]] = []
        given_up = bytearray(len(text) + 1)
        at, left = 0, list(starts[0])
        undo: list[list[tuple[int, int]]] = []
        while at < len(text):
            while left:
                token, size = left.pop()
                if not given_up[at + size] and (not chosen or self.apart(chosen[-1][0], token)):
                    chosen.append((token, size))
                    undo.append(left)
                    at += size
                    left = list(starts[at]) if at < len(text) else []
                    break
            else:
                given_up[at] = 1
                at -= chosen.pop()[1]
                left = undo.pop()
        packed = np.array([t for t, _ in chosen], "<u4").tobytes()
        if len(self) < REMEMBERED:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if self.marks and any(m in text for m in self.special):
            parts = self.marks.split(text)
            return b"".join(self.special[x] if i % 2 else self.encode_plain(x) for i, x in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


class Spelling:
    """The bytes of all tokens in one buffer, with the offset of each."""

    def __init__(self, source: str):
        spelled = _spelled(json.loads(source))
        table = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.buffer = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.cumsum([0, *map(len, table)])

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        first, sizes = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        return self.buffer[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


@functools.lru_cache(2)
def _vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


@functools.lru_cache(2)
def _spelling(source: str) -> Spelling:
    return Spelling(source)


def vocabulary_source(path: str | None = None) -> str:
    """The text of a vocabulary file, by default that in the folder TOKENIZER_DIR.
    Tasks get the text, so only the driver needs the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_batches(batches: Iterator[pa.RecordBatch], source: str, text: str) -> Iterator[pa.RecordBatch]:
    vocabulary = _vocabulary(source)
    for batch in in_slices(batches):
        ids = [vocabulary.encode(t.as_py() or "") for t in batch.column(text)]
        yield mapped_columns(batch, {"ids": pa.array(ids, pa.binary())})


def decoded_batches(batches: Iterator[pa.RecordBatch], source: str, ids: str) -> Iterator[pa.RecordBatch]:
    spelling = _spelling(source)
    for batch in in_slices(batches):
        texts = [spelling.decode(x.as_py() or b"") for x in batch.column(ids)]
        yield mapped_columns(batch, {"decoded": pa.array(texts, pa.string())})


def encode(docs: DataFrame, source: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of the whole text, packed four bytes each."""
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encoded_batches(batches, shared.value, text)

    kept = [f for f in docs.schema if f.name != "ids"]
    return docs.mapInArrow(run, StructType([*kept, StructField("ids", BinaryType())]))


def decode(docs: DataFrame, source: str, ids: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``: the text that packed token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoded_batches(batches, shared.value, ids)

    kept = [f for f in docs.schema if f.name != "decoded"]
    return docs.mapInArrow(run, StructType([*kept, StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    source = vocabulary_source(vocabulary)
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    df = decode(encode(docs, source).drop("text"), source)
    return df.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

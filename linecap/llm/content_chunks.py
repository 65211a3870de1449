"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand. Cutting is normalised: a cut is made
hard before the usual chunk size and easy after it, which keeps sizes close
together. A fingerprint is the set of chunk digests with their lengths, and the
likeness of two is the length of the chunks they share relative to the shorter
set: how much of one text the other contains.

Edge cases: NULL and empty texts have the empty fingerprint, which is like
itself (1.0) and unlike all others (0.0). A text shorter than a chunk is one
chunk. Repeated passages count once. New columns replace input columns of the
same names; others pass through.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from linecap.llm.corpus import mapped_columns

#: Chunk sizes in bytes, and how many bits of the hash must be zero for a cut
#: before and after the usual size.
SMALLEST, USUAL, LARGEST = 8, 32, 128
HARD, EASY = 7, 3

#: The gear table: a random 32-bit number per byte value from a fixed seed.
GEAR = np.random.Generator(np.random.PCG64(2016)).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """The gear hash after each byte. A doubling scheme adds up the 32 shifted
    table values in five steps over the whole array."""
    h = GEAR[np.frombuffer(data, np.uint8)]
    for k in (1, 2, 4, 8, 16):
        if len(h) > k:
            longer = h.copy()
            longer[k:] += h[:-k] << np.uint32(k)
            h = longer
    return h


def cuts(data: bytes) -> list[int]:
    """Ends of the chunks of a text."""
    h = gear_hashes(data)
    easy = np.flatnonzero(h >> np.uint32(32 - EASY) == 0)
    hard = easy[h[easy] >> np.uint32(32 - HARD) == 0]
    easy, hard = (easy + 1).tolist(), (hard + 1).tolist()
    ends, at, i, j = [], 0, 0, 0
    while len(data) - at > SMALLEST:
        i = bisect_left(hard, at + SMALLEST, i)
        if i < len(hard) and hard[i] < at + USUAL:
            at = hard[i]
        else:
            j = bisect_left(easy, at + USUAL, j)
            at = min(easy[j] if j < len(easy) else len(data), at + LARGEST, len(data))
        ends.append(at)
    if at < len(data):
        ends.append(len(data))
    return ends


def chunk_set(text: str | None) -> frozenset[int]:
    """Distinct chunks as numbers: a 32-bit digest, then the length in the low byte."""
    data = (text or "").encode()
    at, found = 0, []
    for end in cuts(data):
        found.append(crc32(data[at:end]) << 8 | end - at)
        at = end
    return frozenset(found)


def spelled(chunks: frozenset[int]) -> str:
    return "".join(f"{c:010x}" for c in sorted(chunks))


def containment(a: frozenset[int], b: frozenset[int]) -> float:
    if not a or not b:
        return float(a == b)
    weight = lambda chunks: sum(c & 255 for c in chunks)
    return weight(a & b) / min(weight(a), weight(b))


def with_fingerprints(docs: DataFrame, texts: dict[str, str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a fingerprint column for each text column in ``texts`` (new name:
    text), and the likeness of pairs of them. The text columns are left out."""
    likeness = likeness or {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                sets = {name: [chunk_set(x.as_py()) for x in part.column(text)] for name, text in texts.items()}
                new = {name: pa.array(map(spelled, found), pa.string()) for name, found in sets.items()}
                new |= {name: pa.array(map(containment, sets[a], sets[b]), pa.float64()) for name, (a, b) in likeness.items()}
                yield mapped_columns(part.drop_columns(list(set(texts.values()) - new.keys())), new)

    kept = [f for f in docs.schema if f.name not in {*texts, *texts.values(), *likeness}]
    new = [StructField(n, StringType()) for n in texts] + [StructField(n, DoubleType()) for n in likeness]
    return docs.mapInArrow(run, StructType(kept + new))

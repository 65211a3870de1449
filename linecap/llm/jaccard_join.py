"""Near-duplicate groups by an exact Jaccard join on word n-grams.

Documents with equal n-gram sets form a class, and one of each class is joined.
Its n-grams are put in a global order, rare ones first, by a sketch of their
counts. Two sets that are similar enough share one of the first few n-grams, so
only documents that meet in such a prefix are compared. Where the sketch
foresees many meetings, a document's prefix is longer, and its partners must
share correspondingly more of it before they are compared.

Documents that meet in an n-gram are not paired with each other but with the
first few of them, and at first only with the one they share most with. Found links join documents into components, pairs inside a
component need no comparison, and n-grams that join several components are taken up
again with more first documents, at last with all. There, documents of an n-gram's largest component are
only paired with others. A group of thousands of near copies so costs a few comparisons for each, and no link
is lost.

From the second time on, pairs are made only where a short mark of each set allows for enough in common: n-grams
fall on the mark's bits and flip them, so sets differ in at least as many n-grams as their marks do in bits.

Edge cases: words are split at the six separating characters and lower-cased in A-Z. A text
with fewer words than an n-gram is one n-gram. NULL, empty and blank texts have
an empty set and no links. Keys must be unique and not NULL. An empty table
gives an empty result. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.llm.components import components
from linecap.llm.corpus import corpus_table
from linecap.operators.materialize import Stages, checkpointed

#: Counters of the n-gram sketch and bits of the filter that finds candidates' texts.
SKETCH, FILTER = 1 << 18, 1 << 22
#: Bits of a set's mark, kept in columns of 64.
MARK = 256
MARKS = [f"m{i}" for i in range(MARK // 64)]
#: Documents of an n-gram that the others are paired with, time after time; at last all.
FIRST = (1, 16, None)
#: Estimated meetings in a prefix from which one more shared n-gram is asked for.
COSTS = (4, 16, 64, 1_000, 10_000)


def ngrams(text: str | None, width: int) -> np.ndarray:
    """The distinct word n-grams of a text as sorted 64-bit hashes."""
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    mixed = h[:n]
    for j in range(1, width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + h[j : j + n]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93))


def count_sketch(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How many documents have an n-gram of each counter: a fixed ``SKETCH`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(SKETCH, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 500):
                grams = np.concatenate([ngrams(x.as_py(), width) for x in batch.column(0)[i : i + 500]])
                n += np.bincount((grams % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["at", "n"])

    rows = docs.select(text).mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SKETCH, np.int64)
    total[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return total


def set_mark(grams: np.ndarray) -> list[int]:
    """Bits that are set where an odd number of n-grams fall on them."""
    odd = np.bincount((grams >> np.uint64(20) & np.uint64(MARK - 1)).astype(np.int64), minlength=MARK).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).tolist()


def prefixes(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, ``digest`` and mark (``m0`` and so on) of the set, prefix n-grams ``grams`` and
    how many of them a partner must ``share``."""
    sketch = count_sketch(docs, text, width)
    usual = sketch.mean() + 6 * np.sqrt(sketch.mean()) + 1
    shared = docs.sparkSession.sparkContext.broadcast((sketch, usual))
    names = ["id", "n", "digest", "grams", "share", *MARKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, usual = shared.value
        for batch in batches:
            rows = []
            for x in batch.column(1):
                grams = ngrams(x.as_py(), width)
                n = len(grams)
                seen = sketch[(grams % np.uint64(SKETCH)).astype(np.int64)]
                often = np.where(seen > usual, seen, 0)
                order = np.lexsort((grams, often))
                spare = n - -(-n * percent // 100)
                cost = np.maximum(often[order[: spare + 1]], 1).sum()
                share = min(1 + sum(cost > c for c in COSTS), max(n - spare, 1))
                first = (grams[order[: spare + share]] >> np.uint64(16)).astype(np.int64) if n else []
                rows.append((n, xxhash.xxh3_128_digest(grams.tobytes()), first, share, *set_mark(grams)))
            if rows:
                types = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.int32(), *[pa.int64()] * len(MARKS))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    return docs.select(key, text).mapInArrow(run, "id long, n long, digest binary, grams array<long>, share int, " + ", ".join(f"{m} long" for m in MARKS))


def candidate_sets(docs: DataFrame, ids: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """The n-gram sets of the documents in ``ids``, and of a few others that a filter of fixed size lets through."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER))
    wanted = np.zeros(FILTER, bool)
    wanted[ids.select(slot("id").alias("s")).distinct().toArrow()["s"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            for i in range(0, len(batch), 200):
                part = batch.slice(i, 200)
                sets = [ngrams(x.as_py(), width).view(np.int64) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "n", "set"])

    return docs.select(key, text, slot(key).alias("_slot")).mapInArrow(run, "id long, n long, set array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets have at least ``percent`` of their union in common."""
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("set").alias("set_b"))
    # Many documents are compared with few: only the sets of those few are sent along.
    right = right.join(pairs.select("b").distinct(), "b", "left_semi")
    common = F.size(F.array_intersect("set_a", "set_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _regrouped(meetings: DataFrame, groups: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of n-grams that still join several components, with each document's component
    (``group``) and mark, and whether it is outside the n-gram's largest component (``minor``)."""
    named = groups.select(F.col("a").alias("id"), F.col("b").alias("g"))
    rows = meetings.join(named, "id", "left").withColumn("group", F.coalesce("g", "id")).drop("g")
    sizes = rows.groupBy("gram", "group").agg(F.count("*").alias("size"))
    split = sizes.groupBy("gram").agg(F.count("*").alias("several"), F.max_by("group", F.struct("size", "group")).alias("largest")).where("several > 1")
    return rows.join(split, "gram").withColumn("minor", F.col("group") != F.col("largest")).drop("several", "largest").join(marks, "id")


def _paired(rows: DataFrame, first: int | None, percent: int) -> DataFrame:
    """Pairs of documents that may be similar, among the first few of each n-gram and all
    others, or all of them: ``a`` > ``b`` and how many prefix n-grams they have in common."""
    other = [c for c in ("id", "n", "share", "group", "minor", *MARKS) if c in rows.columns]
    partners = rows
    if first:
        place = F.row_number().over(Window.partitionBy("gram").orderBy("id"))
        partners = rows.withColumn("place", place).where(F.col("place") <= first)
    partners = partners.select("gram", *[F.col(c).alias(f"{c}_b") for c in other])
    least, both = F.least("n", "n_b"), F.col("n") + F.col("n_b")
    fits = (F.col("group") != F.col("group_b")) & (100 * least >= percent * F.greatest("n", "n_b"))
    if MARKS[0] in other:
        bits = sum(F.bit_count(F.col(m).bitwiseXOR(F.col(f"{m}_b"))) for m in MARKS)
        fits &= (100 + percent) * (both - bits) >= 2 * percent * both
    left = rows
    if "minor" in other and not first:
        left = rows.where("minor")
        fits &= (F.col("id") > F.col("id_b")) | ~F.col("minor_b")
    else:
        fits &= F.col("id") > F.col("id_b")
    pairs = left.join(partners, "gram").where(fits)
    # Of the shorter-reaching prefix of a pair, all common n-grams are shared prefix
    # n-grams, so what a pair has in common beyond them is at most the rest of that set.
    rest = lambda n, share: F.ceil(F.col(n) * percent / 100) - F.col(share)
    beyond = F.greatest(rest("n", "share"), rest("n_b", "share_b"))
    pairs = pairs.groupBy(F.greatest("id", "id_b").alias("a"), F.least("id", "id_b").alias("b")).agg(
        F.count("*").alias("shared"), F.first(F.least("share", "share_b")).alias("least"), F.first(beyond).alias("beyond"), F.first(both).alias("both")
    )
    return pairs.where("shared >= least").where((100 + percent) * (F.col("shared") + F.col("beyond")) >= percent * F.col("both"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, set size ``n_shingles`` and ``component_id``, the least key reachable over links."""
    stages = Stages(docs.sparkSession)
    every = stages.write(prefixes(docs, key, text, width, percent))
    classes = every.where("n > 0").groupBy("digest").agg(F.min(F.struct("id", "n", "share", "grams", *MARKS)).alias("x"))
    classes = stages.write(classes.select("digest", "x.*"))
    sizes = stages.write(every.select("id", "n", "digest"))
    stages.drop(every)
    same = Window.partitionBy("gram")
    grams = classes.select("id", "n", "share", F.explode("grams").alias("gram"))
    meetings = stages.write(grams.withColumns({"met": F.count("*").over(same), "asked": F.min("share").over(same)}).where("met > 1"))
    owners = stages.write(classes.select("digest", "id", *MARKS))
    stages.drop(classes)
    often_met = meetings.groupBy("id").agg(F.count("*").alias("n"), F.min("asked").alias("asked"))
    sets = stages.write(candidate_sets(docs, often_met.where("n >= asked").select("id"), key, text, width))
    meetings = meetings.drop("met", "asked")
    groups, tested = None, None
    for first in FIRST:
        if groups is None:
            rows = meetings.withColumn("group", F.col("id"))
        else:
            rows = stages.write(_regrouped(meetings, groups, owners.drop("digest")))
        pairs = _paired(rows, first, percent)
        if first == 1:
            pairs = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
        if tested is not None:
            pairs = pairs.select("a", "b").join(tested, ["a", "b"], "left_anti")
        pairs = stages.write(pairs.select("a", "b"))
        links = stages.write(similar(pairs, sets, percent))
        if not links.isEmpty():
            groups = components(links if groups is None else links.union(groups))
        stages.drop(rows, links)
        tested = pairs if tested is None else tested.union(pairs)
    named = sizes.join(owners.select("digest", F.col("id").alias("owner")), "digest", "left")
    if groups is not None:
        named = named.join(groups.select(F.col("a").alias("owner"), "b"), "owner", "left").withColumn("owner", F.coalesce("b", "owner"))
    done = checkpointed(named.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("owner", "id").alias("component_id")))
    stages.drop(*stages.tables())
    return done


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of all documents that share 85 % of their four-word sequences."""
    return near_duplicates(corpus_table(spark, base, "documents"), width=4, percent=85)

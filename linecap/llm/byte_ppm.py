"""Language-model scores by prediction with partial matching over bytes.

A text counts as its words, lower-cased in A-Z, each closed by a separator, and
one end. The model is a trie of byte contexts that reach back to the start of
their word. A byte is predicted in the longest context known; if it is new
there, the model pays for an escape and goes on in the next shorter context,
without the symbols it has already ruled out. As contexts stay within words, a
word has one code length, and every word is coded once for the whole corpus.
Above them stands one longer context, the whole word before: words seen after it get
their share there, and the rest of its probability is the escape to the trie.

Word counts and contexts are gathered over all training texts. Documents are
read in blocks: a block stores its words once and its documents as word numbers,
the words are counted and coded across blocks, and what was found returns to the
blocks. Distinct words are coded in groups: a group asks the table of contexts for
those that its words need. Likewise a block gets back the counts of its own word pairs.
No task holds more than a block or a group, and no table is sent to all.

All contexts are kept, and all word pairs that the texts together hold at least twice: the
discount leaves nothing of a pair seen once.

Edge cases: NULL and empty texts consist of their end. Without training texts
every byte has the same probability. Repeated rows stay and get equal scores. Other
columns are left out of the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.llm.corpus import corpus_table, fold
from linecap.operators.materialize import checkpointed

#: Longest context in bytes, with the mark of the word's start.
ORDER = 6
#: What the escape takes from the count of each word pair.
DISCOUNT = 1.2
#: Words that are coded together.
GROUP_WORDS = 50_000
#: Text bytes after which a block is closed.
BLOCK_BYTES = 32_000_000
START, STOP = b"\n", b" "
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Words between the six separating characters, then the end (an empty word)."""
    return [*(text or "").encode().lower().split(), END]


class Positions:
    """All bytes of some words to predict, with their contexts as numbers."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"".join([START + w + STOP for w in words]), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = np.cumsum(sizes) - sizes
        depth = np.arange(len(data)) - np.repeat(starts, sizes)
        back = np.zeros(len(data), np.uint64)
        for j in range(1, ORDER + 1):
            back[j:] |= data[:-j] << np.uint64(8 * (j - 1))
        told = depth > 0
        self.symbol, self.back, self.depth = data[told], back[told], depth[told]
        self.starts, self.sizes = starts - np.arange(len(words)), sizes - 1

    def context(self, order: int, at=slice(None)) -> np.ndarray:
        mask = np.uint64((1 << 8 * order) - 1)
        return self.back[at] & mask | np.uint64(order << 48)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def context_counts(words: list[bytes], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries (context, then symbol in the low byte) of all orders and how often each was seen."""
    p = Positions(words)
    weight = np.repeat(counts, p.sizes)
    keys, sums = [], []
    for order in range(ORDER + 1):
        fits = p.depth >= order
        k, s = _summed(p.context(order, fits) << np.uint64(8) | p.symbol[fits], weight[fits])
        keys.append(k)
        sums.append(s)
    return np.concatenate(keys), np.concatenate(sums)


def needed_contexts(words: list[bytes], seen: np.ndarray) -> np.ndarray:
    """Contexts that coding the words takes: the longest of each byte, which knows the byte if
    the word was ``seen`` in training, and all shorter ones if it was not."""
    p = Positions(words)
    new = np.repeat(seen == 0, p.sizes)
    return np.unique(np.concatenate([p.context(k, (p.depth >= k) & new | (np.minimum(p.depth, ORDER) == k)) for k in range(ORDER + 1)]))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(0, len(table) - 1))
    return at, (table[at] == keys if len(table) else np.zeros(len(keys), bool))


class Trie:
    """Contexts with the log10 of all probabilities that coding needs.

    A context holds its seen symbols; those of its parent, the context without the
    oldest byte, include them. What is left in the parent after ruling them out
    depends on the child alone, so it is stored with the child. A trie may hold only what
    ``needed_contexts`` names for the words it is to code.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys, n = keys[order], counts[order].astype(np.float64)
        owner = self.keys >> np.uint64(8)
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.contexts = owner[first]
        kinds = np.diff(np.r_[first, len(keys)])
        total = np.add.reduceat(n, first) if len(first) else n
        self.gain = np.log10(np.maximum(n, 1)).astype(np.float32)
        depth = self.contexts >> np.uint64(48)
        shorter = np.where(depth > 0, depth - np.uint64(1), 0).astype(np.uint64)
        parent = self.contexts & ((np.uint64(1) << np.uint64(8) * shorter) - np.uint64(1)) | shorter << np.uint64(48)
        up, _ = _find(self.contexts, parent)
        twin, _ = _find(self.keys, np.repeat(parent, kinds) << np.uint64(8) | self.keys & np.uint64(255))
        ruled_out = np.add.reduceat(n[twin], first) if len(first) else n
        with np.errstate(divide="ignore", invalid="ignore"):
            self.whole = np.log10(total + kinds)
            self.escape = np.log10(kinds) - self.whole
            left, left_kinds = total[up] - ruled_out, kinds[up] - kinds
            self.left_whole = np.where(left_kinds > 0, np.log10(left + left_kinds), 0.0)
            self.left_escape = np.where(left_kinds > 0, np.log10(np.maximum(left_kinds, 1)) - self.left_whole, 0.0)
        self.novel = -np.log10(257.0 - (kinds[0] if len(kinds) else 0))

    def code(self, words: list[bytes]) -> np.ndarray:
        """log10 of the probability of each word with its separator."""
        p = Positions(words)
        score = np.zeros(len(p.symbol))
        child = np.full(len(p.symbol), -1)
        open_ = np.arange(len(p.symbol))
        for order in range(ORDER, -1, -1):
            at = open_[p.depth[open_] >= order]
            context, known = _find(self.contexts, p.context(order, at))
            at, context = at[known], context[known]
            entry, seen = _find(self.keys, self.contexts[context] << np.uint64(8) | p.symbol[at])
            came = child[at]
            fresh = came < 0
            whole = np.where(fresh, self.whole[context], self.left_whole[came])
            escape = np.where(fresh, self.escape[context], self.left_escape[came])
            score[at] += np.where(seen, self.gain[entry] - whole, escape)
            child[at] = context
            done = np.zeros(len(score), bool)
            done[at[seen]] = True
            open_ = open_[~done[open_]]
        score[open_] += self.novel
        return np.add.reduceat(score, p.starts) if len(words) else score


class Pairs:
    """Words by the word before them, as counts of (word before, word) keys. ``mass`` is what
    all pairs of each of ``owners`` take, if the keys are only some of them."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, owners: np.ndarray | None = None, mass: np.ndarray | None = None):
        order = np.argsort(keys)
        self.keys, n = keys[order], counts[order] - DISCOUNT
        self.gain = np.log10(n) if len(n) else np.zeros(1)
        self.owners, self.mass = _summed(self.keys >> 32, n) if owners is None else (owners, mass)

    def code(self, terms: np.ndarray, seen: np.ndarray, code: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word of a text, whose trie gives ``code``. The
        end, which closes a text, also stands before its first word."""
        if not len(self.owners):
            return code
        before, total = np.roll(terms, 1), np.maximum(np.roll(seen, 1), 1)
        entry, paired = _find(self.keys, before << 32 | terms)
        context, known = _find(self.owners, before)
        escape = np.where(known, np.log10(np.maximum(total - self.mass[context], DISCOUNT) / total), 0.0)
        both = np.logaddexp2((code + escape) / np.log10(2), (self.gain[entry] - np.log10(total)) / np.log10(2)) * np.log10(2)
        return np.where(paired, both, code + escape)


def _blocks(docs: DataFrame, key: str, text: str, learn: str) -> DataFrame:
    """Documents as packed word numbers (``number`` NULL) and the words of each block
    with their numbers and training counts, and so its word pairs (``before`` is not NULL)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        ids = (((TaskContext.get().partitionId() << 24) + i) for i in count())
        block, numbers, seen, new, size = next(ids), {}, [], [], 0

        def words():
            counts = np.bincount(np.concatenate(seen), minlength=len(numbers)) if seen else np.zeros(len(numbers), np.int64)
            found = list(numbers)
            terms = [np.zeros(0, np.int64)]
            for i in range(0, len(found), 50_000):
                part = found[i : i + 50_000]
                n = len(part)
                terms.append(np.array([xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in part], np.int64))
                yield out(n, number=np.arange(i, i + n, dtype=np.int32), word=part, hash=terms[-1], seen=counts[i : i + n])
            terms = np.concatenate(terms)
            pairs, n = np.unique(paired(seen), return_counts=True)
            asked = np.setdiff1d(paired(new), pairs)
            pairs, n = np.concatenate([pairs, asked]), np.concatenate([n, np.zeros(len(asked), np.int64)])
            for i in range(0, len(pairs), 50_000):
                part = pairs[i : i + 50_000]
                yield out(len(part), before=terms[part >> 32], hash=terms[part & 0xFFFFFFFF], seen=n[i : i + 50_000])

        def paired(texts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int64), *(np.roll(d, 1).astype(np.int64) << 32 | d for d in texts)])

        def out(n: int, **given):
            return pa.RecordBatch.from_arrays([pa.array(given[f.name], f.type) if f.name in given else pa.array(np.full(n, block)) if f.name == "block" else pa.nulls(n, f.type) for f in schema], schema=schema)

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                packed, sizes = [], []
                for x, learned in zip(part.column(text), part.column(learn).to_pylist()):
                    found = tokens(x.as_py())
                    doc = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int32, len(found))
                    size += sum(map(len, found))
                    packed.append(pack(doc.tobytes()))
                    sizes.append(len(doc))
                    (seen if learned else new).append(doc)
                yield out(len(part), key=part.column(key), held_out=[not x for x in part.column(learn).to_pylist()], doc=packed, n_tokens=sizes)
                if size > BLOCK_BYTES:
                    yield from words()
                    block, numbers, seen, new, size = next(ids), {}, [], [], 0
        yield from words()

    schema = pa.schema([("block", pa.int64()), ("number", pa.int32()), ("word", pa.binary()), ("hash", pa.int64()), ("before", pa.int64()), ("seen", pa.int64()), ("key", pa.int64()), ("held_out", pa.bool_()), ("doc", pa.binary()), ("n_tokens", pa.int64())])
    return docs.select(key, text, learn).mapInArrow(run, "block long, number int, word binary, hash long, before long, seen long, key long, held_out boolean, doc binary, n_tokens long")


def pair_counts(blocks: DataFrame) -> DataFrame:
    """The word pairs of each block that all training texts together hold at least twice
    (``n`` times), and the block's part of what they take from the word before (``share``)."""
    n = F.sum("seen").over(Window.partitionBy("before", "hash"))
    counts = blocks.where(F.col("before").isNotNull()).select("block", "before", "hash", "seen", n.alias("n")).where("n > 1")
    return counts.select("block", "before", "hash", "n", ((F.col("n") - DISCOUNT) * F.col("seen") / F.col("n")).alias("share"))


def context_table(vocabulary: DataFrame) -> DataFrame:
    """How often each symbol was seen in each context of a vocabulary (``word``, ``seen``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(8)).astype(np.int64)), pa.array((keys & np.uint64(255)).astype(np.int32)), pa.array(sums)], ["context", "symbol", "n"])
        for batch in batches:
            k, s = context_counts(batch.column("word").to_pylist(), batch.column("seen").to_numpy())
            keys, sums = _summed(np.concatenate([keys, k]), np.concatenate([sums, s]))
            if len(keys) > 3_000_000:
                yield rows()
                keys, sums = keys[:0], sums[:0]
        yield rows()

    entries = vocabulary.where("seen > 0").select("word", "seen").mapInArrow(run, "context long, symbol int, n long")
    return entries.repartition("context").groupBy("context", "symbol").agg(F.sum("n").alias("n"))


def coded_words(vocabulary: DataFrame) -> DataFrame:
    """``hash`` and ``seen`` of each word of a vocabulary with its log10 probability (``code``)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = (((TaskContext.get().partitionId() << 24) + i) for i in count())
        held, size = [], 0

        def out():
            group, table = next(ids), pa.Table.from_batches(held)
            contexts = needed_contexts(table["word"].to_pylist(), table["seen"].to_numpy()).astype(np.int64)
            for part in table.to_batches():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), group)), *(part.column(c) for c in ("hash", "word", "seen")), pa.nulls(len(part), pa.int64())], names)
            for i in range(0, len(contexts), 50_000):
                n = len(contexts[i : i + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, group)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()), pa.array(contexts[i : i + 50_000])], names)

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= GROUP_WORDS:
                yield from out()
                held, size = [], 0
        if size:
            yield from out()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, trie = None, [], None
        for batch in batches:
            group = batch.column("group").to_numpy()
            is_word = batch.column("hash").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((group[1:] != group[:-1]) | (is_word[1:] != is_word[:-1])) + 1).tolist(), len(group)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                if group[lo] != at:
                    at, parts, trie = group[lo], [], None
                if not is_word[lo]:
                    parts.append((part.column("context").to_numpy().astype(np.uint64) << np.uint64(8) | part.column("symbol").to_numpy().astype(np.uint64), part.column("n").to_numpy()))
                    continue
                if trie is None:
                    trie = Trie(*map(np.concatenate, zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *parts)))
                    parts = []
                yield pa.RecordBatch.from_arrays([part.column("hash"), part.column("seen"), pa.array(trie.code(part.column("word").to_pylist()).astype(np.float32))], ["hash", "seen", "code"])

    names = ["group", "hash", "word", "seen", "context"]
    groups = checkpointed(vocabulary.select("hash", "word", "seen").mapInArrow(ask, "group long, hash long, word binary, seen long, context long"))
    contexts = groups.where(F.col("context").isNotNull()).select("group", "context").join(context_table(vocabulary), "context")
    rows = contexts.unionByName(groups.where(F.col("hash").isNotNull()).select("group", "hash", "word", "seen"), allowMissingColumns=True)
    return rows.repartition("group").sortWithinPartitions("group", F.col("hash").isNotNull()).mapInArrow(code, "hash long, seen long, code float")


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents by a model of those where ``learn`` is true.

    ``base_score`` is that of smoothed word counts, ``score`` that of the trie, both as log10
    of the probability of the same words and end.
    """
    blocks = checkpointed(_blocks(docs.select(key, text, F.coalesce(learn, F.lit(False)).alias("_learn")), key, text, "_learn"))
    words = blocks.where(F.col("number").isNotNull())
    vocabulary = checkpointed(words.groupBy("hash").agg(F.first("word").alias("word"), F.sum("seen").alias("seen")))
    train_tokens, distinct = (x or 0 for x in vocabulary.agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first())
    pairs = checkpointed(pair_counts(blocks))
    mass = pairs.groupBy(F.col("before").alias("hash")).agg(F.sum("share").alias("mass"))
    coded = coded_words(vocabulary).join(mass, "hash", "left")
    found = words.select("hash", "block", "number").join(coded, "hash").select("block", F.lit(0).alias("kind"), "number", "hash", "seen", "code", F.coalesce("mass", F.lit(0.0)).alias("mass"))
    followed = pairs.select("block", F.lit(1).alias("kind"), "before", "hash", "n")
    texts = blocks.where(F.col("doc").isNotNull()).select("block", F.lit(2).alias("kind"), "key", "held_out", "doc", "n_tokens")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        at = None
        for batch in batches:
            block, kind = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero((block[1:] != block[:-1]) | (kind[1:] != kind[:-1])) + 1).tolist(), len(block)]
            for lo, hi in zip(edges, edges[1:]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                if block[lo] != at:
                    at, parts, followers, tables = block[lo], [], [(np.zeros(0, np.int64),) * 3], None
                if kind[lo] < 2:
                    wanted = ("before", "hash", "n") if kind[lo] else ("seen", "code", "hash", "mass")
                    (followers if kind[lo] else parts).append([part.column(c).to_numpy() for c in wanted])
                    continue
                if tables is None:
                    seen, code, terms, mass = map(np.concatenate, zip(*parts))
                    before, after, n = map(np.concatenate, zip(*followers))
                    base = np.log10((seen + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
                    order = np.argsort(terms)
                    before, after = (order[np.searchsorted(terms, x, sorter=order)] for x in (before, after))
                    owners = np.flatnonzero(mass)
                    pairs = Pairs(before << 32 | after, n, owners, mass[owners])
                    tables, parts, followers = (seen, code.astype(np.float64)), [], []
                sums = [((seen[doc] > 0).sum(), base[doc].sum(), pairs.code(doc.astype(np.int64), *(t[doc] for t in tables)).sum()) for doc in (np.frombuffer(unpack(d.as_py()), np.int32) for d in part.column("doc"))]
                known, base_score, own = zip(*sums)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("held_out"), part.column("n_tokens"), pa.array(known, pa.int64()), pa.array(base_score, pa.float64()), pa.array(own, pa.float64())],
                    ["key", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    rows = found.unionByName(followed, allowMissingColumns=True).unionByName(texts, allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", "kind", "number")
    done = rows.mapInArrow(add_up, "key long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return done.select(F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document; fold 1 is held out of training."""
    return score(corpus_table(spark, base, "documents"), fold("doc_id") != 1)

"""Toxicity scores by weak supervision.

Many voters look at a text: one per term of a lexicon, and patterns of how the
terms are used. A generative label model with two hidden classes estimates from
their votes how often each voter speaks up in toxic and in clean texts, and how
far voters repeat each other beyond what the class explains; correlated voters
share their weight. Its posterior labels train a linear classifier, which
scores every text.

The lexicon holds words and word beginnings that are frequent in texts marked
toxic and all but absent from others. Marked texts serve for that and for the starting
values of the label model alone. Both are fitted on at most about ``SAMPLE`` marked
texts, chosen by a hash of their ids, copies counted once; every text is scored in full.

Edge cases: NULL and empty texts have no votes and get the score of a text without
any term. Without marked texts of both kinds every score is 0. Repeated rows get equal scores.
``score`` replaces an input column of that name; others pass through.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from linecap.llm.corpus import corpus_table, fold, mapped_columns, words_of
from linecap.operators.materialize import checkpointed

#: Bound of the marked texts that the models are fitted on.
SAMPLE = 20_000
#: Lengths of word beginnings that may become terms; 0 stands for whole words.
BEGINNINGS = (0, 4, 5, 6, 7)
TERMS = 200
#: A term must be in at least this many toxic texts, or half of them if they are few, and this share of them.
MIN_TEXTS, MIN_SHARE = 5, 0.015
MIN_LOG_ODDS = 3.0
PATTERNS = ("any", "two_terms", "three_hits", "one_in_hundred", "repeated", "none")


def _terms_in(text: Column) -> Column:
    """Distinct whole words (ending in a blank) and word beginnings of a text."""
    words = F.filter(words_of(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), lambda w: F.length(w) >= 4)
    forms = F.transform(F.array_distinct(words), lambda w: F.array(*[F.left(w, F.lit(n)) if n else F.concat(w, F.lit(" ")) for n in BEGINNINGS]))
    return F.array_distinct(F.flatten(forms))


def learned_lexicon(marked: DataFrame, text: str = "text", label: str = "toxic") -> list[str]:
    """At most ``TERMS`` terms; none begins with another."""
    totals = marked.agg(F.sum(F.col(label)), F.count("*")).first()
    n_toxic, n_clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not n_toxic or not n_clean:
        return []
    seen = marked.select(F.explode(_terms_in(F.coalesce(text, F.lit("")))).alias("term"), label).groupBy("term").agg(F.sum(label).alias("t"), F.count("*").alias("n"))
    odds = F.log((F.col("t") + 0.5) / n_toxic) - F.log((F.col("n") - F.col("t") + 0.5) / n_clean)
    best = seen.where(F.col("t") >= max(min(MIN_TEXTS, n_toxic / 2), MIN_SHARE * n_toxic)).withColumn("odds", odds).where(F.col("odds") >= MIN_LOG_ODDS)
    found = best.orderBy(F.desc(F.col("t") * F.col("odds")), F.length("term"), "term").limit(20 * TERMS).collect()
    terms: list[str] = []
    for term in (r["term"] for r in found):
        if len(terms) < TERMS and not any(term.startswith(t) or t.startswith(term) for t in terms):
            terms.append(term)
    return terms


class _Blanks(dict):
    """A translation table that turns all but letters into blanks, filled as characters are met."""

    def __missing__(self, code: int) -> int:
        self[code] = code if unicodedata.category(chr(code)).startswith("L") else ord(" ")
        return self[code]


class Voters:
    """Finds the terms of a lexicon in texts and derives all votes."""

    def __init__(self, terms: list[str]):
        import ahocorasick

        self.n_terms = len(terms)
        self.finder = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.finder.add_word(" " + term, i)
        self.finder.make_automaton()
        self.blank = _Blanks()

    def votes(self, text: str | None) -> np.ndarray:
        """One 0 or 1 per term and pattern."""
        plain = f" {(text or '').lower().translate(self.blank)} "
        hits = np.bincount([i for _, i in self.finder.iter(plain)], minlength=self.n_terms)[: self.n_terms] if self.n_terms else np.zeros(0)
        total, distinct = hits.sum(), np.count_nonzero(hits)
        patterns = (total > 0, distinct > 1, total > 2, 100 * total > plain.count(" "), total > distinct, total == 0)
        return np.concatenate([hits > 0, patterns]).astype(np.float64)


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes.

    Expectation maximisation over two classes; ``start`` gives first posteriors. A
    voter's weight is 1 over 1 plus its positive correlations with other voters within the
    classes, estimated anew in each round.
    """
    p = start.astype(np.float64)
    for _ in range(rounds):
        rate = [(votes.T @ q + 0.1) / (q.sum() + 0.2) for q in (1 - p, p)]
        rest = votes - np.outer(1 - p, rate[0]) - np.outer(p, rate[1])
        cov = rest.T @ rest / len(votes)
        spread = np.sqrt(np.maximum(np.diag(cov), 1e-9))
        weight = 1 / np.maximum(1, np.clip(cov / np.outer(spread, spread), 0, 1).sum(axis=1))
        prior = np.log(p.mean() + 1e-6) - np.log(1 - p.mean() + 1e-6)
        logit = prior + votes @ (weight * np.log(rate[1] / rate[0])) + (1 - votes) @ (weight * np.log((1 - rate[1]) / (1 - rate[0])))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


@dataclass(frozen=True)
class Model:
    terms: list[str]
    weights: np.ndarray


def linear_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the bias."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (target - p) - ridge * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Model:
    """Fit on the marked documents (``labels``: key and a 0 or 1 label)."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label).dropDuplicates([key])
    share = sample / max(1, known.count())
    chosen = checkpointed(known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share)))
    marked = checkpointed(docs.select(key, text).join(chosen, key).dropDuplicates([text, label]))
    terms = learned_lexicon(marked, text, label)
    if not terms:
        return Model([], np.zeros(len(PATTERNS) + 1))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for batch in batches:
            rows = [voters.votes(t.as_py()).astype(np.uint8).tobytes() for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([batch.column(label), pa.array(rows, pa.binary())], ["label", "votes"])

    rows = marked.select(text, F.col(label).cast("int").alias(label)).mapInArrow(vote, "label int, votes binary").toArrow()
    votes = np.array([np.frombuffer(v.as_py(), np.uint8) for v in rows["votes"]], np.float64)
    start = np.clip(rows["label"].to_numpy().astype(np.float64), 0.02, 0.98)
    return Model(terms, linear_classifier(votes, label_model(votes, start)))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.terms)
        for batch in batches:
            logits = [voters.votes(t.as_py()) @ model.weights[:-1] + model.weights[-1] for t in batch.column(text)]
            scores = 1 / (1 + np.exp(-np.array(logits, np.float64))) if model.terms else np.zeros(len(batch))
            yield mapped_columns(batch, {"score": pa.array(scores, pa.float64())})

    kept = [f for f in docs.schema if f.name != "score"]
    return docs.mapInArrow(run, StructType([*kept, StructField("score", DoubleType())]))


def fitted(spark: SparkSession, docs: DataFrame, base: str) -> Model:
    """A model of ``docs`` and the stored labels outside fold 0."""
    return fit(docs, corpus_table(spark, base, "labels").where(fold("doc_id") != 0))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score and prediction of every document; fold 0 is held out of training."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    scored = score(docs, fitted(spark, docs, base))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

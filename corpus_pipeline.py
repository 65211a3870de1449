"""Turns raw documents into a filtered, deduplicated, mixed and encoded corpus.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame. ``run`` writes
what a stage keeps as Parquet under the shared checkpoint folder and hands the
written copy to the next one, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecap.llm import bpe, jaccard_join, quality_rules, source_mixing, toxicity
from linecap.llm.corpus import corpus_table
from linecap.operators.materialize import checkpointed


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    return toxicity.score(docs, toxicity.fitted(spark, docs, base)).where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group: that with the least id.

    Rows get a key of their own, as ids may be missing or stored twice. It is written, so that it
    stays the same wherever the rows are read.
    """
    rows = checkpointed(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = jaccard_join.near_duplicates(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")).alias("x"))
    return rows.join(first.select("x._row"), "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return source_mixing.mix(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    source = bpe.vocabulary_source()
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    # Texts are compared by digest, so that decoding need not carry them along.
    texts = docs.select("doc_id", "source", "lang", "text", digest(F.coalesce("text", F.lit(""))).alias("_digest"))
    done = bpe.decode(bpe.encode(texts, source).drop("text"), source)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return done.select("doc_id", "source", "lang", "ids", n_tokens.alias("n_tokens"), (digest(F.col("decoded")) == F.col("_digest")).alias("exact"))


STAGES = [
    ("quality_rules", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``."""
    docs = corpus_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, base))
    return docs

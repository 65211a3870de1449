"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mixture over
its share of the corpus. A document's count is drawn by inverting the Poisson
distribution of that mean at a number hashed from a seed and the document's key,
so it is the same in every run and on every machine. Documents are exploded by
their counts and dealt out in the order of a hash, which shuffles all sources
into each other.

Edge cases: documents without a source form a source of their own, under the
empty name. Sources without a target weight get weight 0 and are left out when
targets are given. NULL and empty texts have size 1 each, as every text has one
more than its length. Rows with equal keys get equal counts. An empty table
gives an empty mixture. A high rate repeats its documents as often as it says. ``copy`` replaces an input column of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecap.llm.corpus import corpus_table
from linecap.operators.materialize import checkpointed

#: Without given targets, a source's weight is its size to this power: large
#: sources shrink and small ones are repeated.
TEMPER = 0.7
SEED = 17


def _source(source: str) -> Column:
    return F.coalesce(F.col(source), F.lit(""))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, text: str = "text", source: str = "source") -> DataFrame:
    """Mean repetition rate per source (``_source``, ``rate``) that brings the sources'
    sizes in code points to the target weights and keeps the corpus size."""
    sizes = docs.groupBy(_source(source).alias("_source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(TEMPER))
    else:
        given = [F.when(F.col("_source") == name, F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size"))
    return weighted.join(total).select("_source", "size", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """Per source, the cumulative Poisson probabilities of 0, 1, 2 ... up to where they reach 1 (``_cdf``).

    Each is summed up over rows of its own, so a high rate costs as many steps as its table has entries.
    """
    rate, k = F.col("rate"), F.col("k")
    last = F.when(rate > 0, F.ceil(rate + 10 * F.sqrt(rate) + 20)).otherwise(0).cast("int")
    so_far = Window.partitionBy("_source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    each = rates.select("_source", "rate", F.explode(F.sequence(F.lit(0), last)).alias("k"))
    log_p = F.sum(F.when(k > 0, F.log(rate / k)).otherwise(-rate)).over(so_far)
    cdf = F.sum(F.exp("log_p")).over(so_far)
    summed = each.withColumn("log_p", log_p).select("_source", F.struct("k", cdf.alias("c")).alias("x"))
    return summed.groupBy("_source").agg(F.transform(F.sort_array(F.collect_list("x")), lambda x: x["c"]).alias("_cdf"))


def uniform(*key: Column) -> Column:
    """A number in [0, 1) hashed from a key."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def mix(docs: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """The mixture: each document as often as drawn, with its ``copy`` number, in
    random order."""
    rates = checkpointed(poisson_tables(repetition_rates(docs, weights, text, source)))
    drawn = uniform(F.lit(seed), F.col(key))
    count = F.size(F.filter("_cdf", lambda c: c <= F.col("_u")))
    rows = docs.drop("copy").withColumns({"_source": _source(source), "_u": drawn}).join(rates, "_source").withColumn("_n", count).where("_n > 0")
    copies = rows.select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy"))
    placed = copies.withColumn("_place", F.xxhash64(F.lit(seed + 1), F.col(key), F.col("copy")))
    return placed.repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents mixed by tempered source sizes."""
    return mix(corpus_table(spark, base, "documents"))

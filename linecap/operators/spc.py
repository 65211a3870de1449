"""Statistical process control metrics of batches.

Input rows are *long by metric*: batch key columns, ``metric`` (``zl`` weight
or ``zk`` width), ``pos`` (0-based position in the batch, used for pairing),
``x_op`` and ``x_mc`` (the two sides' readings) and ``row_std`` (the standard
in force for the row, or NULL). The batch key is free, so the same functions
serve the report's station batches and any other grouping.

Everything is a ``groupBy`` aggregate, so skewed batches are combined map-side;
the only joins attach one small row per batch back to its readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecap.functions import r4, r6
from linecap.functions.limits import metric_limits
from linecap.operators.sizing import join_null_safe
from linecap.settings import DEFAULT_LIMITS, Limits

LIMIT_COLUMNS = ("lsl", "usl", "valid_lo", "valid_hi")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def resolve_standards(
    rows: DataFrame,
    keys: Sequence[str],
    limits: Limits = DEFAULT_LIMITS,
    batch_standards: DataFrame | None = None,
) -> DataFrame:
    """Per batch and metric: fallback ``F`` (mean of the two sides' raw means,
    NULL if a side has no reading), standard ``T`` = mean over rows of the row
    standard or ``F``, and the limits from ``T``.

    ``batch_standards`` (keys, metric, ``batch_std``) sets a standard for the
    whole batch, which then overrides the row standards.
    """
    g = rows.groupBy(*keys, "metric").agg(
        F.avg("x_op").alias("raw_mean_op"),
        F.avg("x_mc").alias("raw_mean_mc"),
        F.sum("row_std").alias("_sstd"),
        F.count("row_std").alias("_nstd"),
        F.count(F.lit(1)).alias("_n"),
    )
    fb = (F.col("raw_mean_op") + F.col("raw_mean_mc")) / F.lit(2.0)
    blended = F.when(F.col("_nstd") == 0, fb).when(F.col("_nstd") == F.col("_n"), F.col("_sstd") / F.col("_n"))
    blended = blended.when(fb.isNull(), F.col("_sstd") / F.col("_nstd")).otherwise(
        (F.col("_sstd") + fb * (F.col("_n") - F.col("_nstd"))) / F.col("_n")
    )
    g = g.select(*keys, "metric", fb.alias("fallback"), blended.alias("standard"))
    if batch_standards is not None:
        g = join_null_safe(g, batch_standards, [*keys, "metric"], "left").withColumn(
            "standard", F.coalesce(F.col("batch_std"), F.col("standard"))
        ).drop("batch_std")
    t = F.col("standard")
    zl = metric_limits("zl", t, limits)
    zk = metric_limits("zk", t, limits)
    return g.select(
        "*",
        *[F.when(F.col("metric") == "zl", zl[c]).otherwise(zk[c]).alias(c) for c in LIMIT_COLUMNS],
    )


def classify(
    rows: DataFrame, standards: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Readings long by side with their limits and classes.

    ``valid`` lies inside the plausibility limits, ``qualified`` inside the
    specification limits, ``gt_usl``/``lt_lsl`` valid but outside them. All
    bounds are inclusive; a reading with no standard is invalid.
    """
    j = join_null_safe(rows, standards.select(*keys, "metric", "standard", *LIMIT_COLUMNS), [*keys, "metric"])
    sides = F.array(
        F.struct(F.lit("op").alias("side"), F.col("x_op").alias("x")),
        F.struct(F.lit("mc").alias("side"), F.col("x_mc").alias("x")),
    )
    long = j.select(*keys, *carry, "metric", "pos", "standard", *LIMIT_COLUMNS, F.inline(sides))
    x = F.col("x")
    valid = F.coalesce(x.between(F.col("valid_lo"), F.col("valid_hi")), F.lit(False))
    qualified = F.coalesce(x.between(F.col("lsl"), F.col("usl")), F.lit(False)) & valid
    cls = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~valid, F.lit("invalid"))
        .when(qualified, F.lit("qualified"))
        .when(x > F.col("usl"), F.lit("gt_usl"))
        .otherwise(F.lit("lt_lsl"))
    )
    return long.select("*", valid.alias("valid"), cls.alias("class"))


def side_metrics(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch, metric and side: mean, sigma, Cp, Ca, Cpk and limit counts.

    ``mean`` is rounded to 4 decimals and feeds Ca and Cpk rounded; ``sigma``
    is the population deviation of valid readings; Cp and Cpk are NULL when
    sigma is 0 or undefined.
    """
    xv = F.when(F.col("valid"), F.col("x"))
    g = classified.groupBy(*keys, "metric", "side").agg(
        F.first("standard").alias("standard"),
        *[F.first(c).alias(c) for c in LIMIT_COLUMNS],
        F.avg(xv).alias("_avg"),
        F.stddev_pop(xv).alias("sigma"),
        _count_if(F.col("class") == "qualified").alias("qualified_count"),
        _count_if(F.col("class") == "gt_usl").alias("gt_usl_count"),
        _count_if(F.col("class") == "lt_lsl").alias("lt_lsl_count"),
        _count_if(F.col("valid")).alias("valid_count"),
    )
    mean = r4(F.col("_avg"))
    cp = r4(F.try_divide(F.col("usl") - F.col("lsl"), F.lit(6.0) * F.col("sigma")))
    sigma_ok = F.col("sigma") > F.lit(0.0)
    return g.select(
        *keys,
        "metric",
        "side",
        "standard",
        *LIMIT_COLUMNS,
        mean.alias("mean"),
        "sigma",
        F.when(sigma_ok, cp).alias("cp"),
        r4(mean - (F.col("usl") + F.col("lsl")) / F.lit(2.0)).alias("ca"),
        F.when(sigma_ok, r4(cp - F.abs(mean - F.col("standard")) / (F.lit(3.0) * F.col("sigma")))).alias("cpk"),
        "qualified_count",
        "gt_usl_count",
        "lt_lsl_count",
        "valid_count",
    )


def paired_rates(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pass rate over consecutive pairs (positions 0-1, 2-3, ...).

    A pair counts when both readings are valid and passes when its sum lies
    within twice the specification limits; an odd last row has no partner.
    Pairs are formed by grouping on ``pos div 2``, so no ordered scan is needed.
    """
    xv = F.when(F.col("valid"), F.col("x"))
    pairs = classified.groupBy(*keys, "metric", "side", F.floor(F.col("pos") / F.lit(2)).alias("_pair")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(xv).alias("_valid"),
        F.sum(xv).alias("_sum"),
        F.first("lsl").alias("lsl"),
        F.first("usl").alias("usl"),
    )
    counted = (F.col("_rows") == 2) & (F.col("_valid") == 2)
    passed = counted & F.col("_sum").between(F.lit(2.0) * F.col("lsl"), F.lit(2.0) * F.col("usl"))
    g = pairs.groupBy(*keys, "metric", "side").agg(
        _count_if(counted).alias("pairs_counted"), _count_if(passed).alias("pairs_passed")
    )
    return g.select("*", r6(F.try_divide(F.col("pairs_passed"), F.col("pairs_counted"))).alias("rate"))


def batch_metrics(
    rows: DataFrame,
    keys: Sequence[str],
    limits: Limits = DEFAULT_LIMITS,
    batch_standards: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Side-level metrics (with paired rates) and metric-level averages.

    Returns ``(sides, metrics)``: ``sides`` has one row per batch, metric and
    side; ``metrics`` one row per batch and metric with ``standard``,
    ``cpk_avg`` (NULL if either side's Cpk is) and the pooled ``rate_avg``.
    """
    standards = resolve_standards(rows, keys, limits, batch_standards)
    classified = classify(rows, standards, keys)
    sides = join_null_safe(side_metrics(classified, keys), paired_rates(classified, keys), [*keys, "metric", "side"])
    k = [*keys, "metric"]
    op = sides.where(F.col("side") == "op").select(
        *k, F.col("cpk").alias("cpk_op"), F.col("qualified_count").alias("q_op"), F.col("valid_count").alias("v_op")
    )
    mc = sides.where(F.col("side") == "mc").select(
        *k, F.col("cpk").alias("cpk_mc"), F.col("qualified_count").alias("q_mc"), F.col("valid_count").alias("v_mc")
    )
    metrics = join_null_safe(join_null_safe(standards.select(*k, "fallback", "standard"), op, k), mc, k)
    metrics = metrics.select(
        *k,
        "fallback",
        "standard",
        "cpk_op",
        "cpk_mc",
        r4((F.col("cpk_op") + F.col("cpk_mc")) / F.lit(2.0)).alias("cpk_avg"),
        r6(F.try_divide(F.col("q_op") + F.col("q_mc"), F.col("v_op") + F.col("v_mc"))).alias("rate_avg"),
    )
    return sides, metrics


def count_and_control(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch: number of operator-side weight readings (valid or not) and
    the share of them taken under automatic control (NULL control = not)."""
    w = rows.where(F.col("metric") == "zl")
    g = w.groupBy(*keys).agg(
        F.count("x_op").alias("count"),
        _count_if(F.col("x_op").isNotNull() & F.coalesce(F.col("control"), F.lit(False))).alias("_ctl"),
    )
    return g.select(*keys, "count", r6(F.try_divide(F.col("_ctl"), F.col("count"))).alias("control_rate"))

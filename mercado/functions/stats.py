"""Distributed summary statistics, box statistics, histograms and rankings.

All of these aggregate on the executors. Quantiles are exact with linear
interpolation between sorted values (Spark's ``percentile``). Box statistics
and histograms first collapse the input to one row per distinct value with its
count, so the second pass they need (fences, bin edges) runs over that small
table rather than over the raw rows; this suits whole-day delays, whose
distinct values are few however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.expressions import col_

QUARTILES = [0.25, 0.5, 0.75]


def summary_stats(df: DataFrame, value: Column | str, approx: bool = False, spread: bool = False,
                  **counted: Column) -> DataFrame:
    """One row: ``count, mean, std, min, p25, p50, p75, max`` of non-null values.

    ``std`` is the sample deviation (n - 1). Quartiles interpolate linearly between sorted
    values and are exact. Spark's ``percentile`` finds them for measures with few different
    values (whole days); ``spread`` tells that there are very many, and :func:`exact_quartiles`
    finds them. ``approx=True`` uses a fixed-size sketch instead (rank error 1/10,000). Each
    keyword in ``counted`` adds how many values meet a condition on ``v``, the value.
    """
    values = df.select(col_(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    v, c = F.col("v"), F.col("c")
    if spread and not approx:
        summary = exact_quartiles(
            values, "v", mean=F.max("mean"), min=F.min(v), max=F.max(v),
            std=F.sqrt(F.try_divide(F.sum(c * (v - F.col("mean")) ** 2), F.max("n") - 1)),
            **{name: F.coalesce(F.sum(F.when(met, c)), F.lit(0)) for name, met in counted.items()})
        return summary.select(F.col("n").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max", *counted)
    quartiles = F.percentile_approx("v", QUARTILES, 10_000) if approx else F.percentile("v", QUARTILES)
    summary = values.agg(F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                         F.min("v").alias("min"), quartiles.alias("q"), F.max("v").alias("max"),
                         *[F.count_if(met).alias(name) for name, met in counted.items()])
    quarter = [F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    return summary.select("count", "mean", "std", "min", *quarter, "max", *counted)


def exact_quartiles(df: DataFrame, value: str, by: Sequence[str] = (), **more: Column) -> DataFrame:
    """Exact quartiles of measures with very many different values, found across tasks.

    Returns ``n, p25, p50, p75`` per group of the non-null columns ``by``, over non-null values.
    Equal values are counted once, then counts are added up per whole number. No task
    sorts more than the different values between two whole numbers, or those numbers themselves.
    The rows are read once, as both steps use the same exchanged counts. ``more`` adds
    aggregates over those: each value ``v`` with its count ``c``, and its group's ``n`` and ``mean``.
    """
    keys = [F.col(value), F.floor(value), *map(F.col, by)]  # all joined below, which would filter one side alone
    counts = (df.where(reduce(Column.__and__, [key.isNotNull() for key in keys]))
              .select(*by, F.col(value).cast("double").alias("v"), F.floor(value).alias("whole"))
              .groupBy(*by, "whole", "v").agg(F.count(F.lit(1)).alias("c")))
    group = Window.partitionBy(*by)
    n = F.sum("in_whole").over(group)
    wholes = (counts.groupBy(*by, "whole").agg(F.sum("c").alias("in_whole"), F.sum(F.col("v") * F.col("c")).alias("total"))
              .select(*by, "whole", n.alias("n"), (F.sum("total").over(group) / n).alias("mean"),
                      (F.sum("in_whole").over(group.orderBy("whole")) - F.col("in_whole")).alias("before")))
    inside = Window.partitionBy(*by, "whole").orderBy("v")
    ranked = counts.join(wholes, [*by, "whole"]).withColumn("end", F.col("before") + F.sum("c").over(inside))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("end") > rank, F.col("v")))

    def quantile(p: float) -> Column:
        place = (F.col("n") - 1) * F.lit(p)
        above = F.max(place - F.floor(place))
        return at(F.floor(place)) * (1 - above) + at(F.ceil(place)) * above

    return ranked.groupBy(*by).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *[
        quantile(p).alias(f"p{p * 100:.0f}") for p in QUARTILES], *[agg.alias(name) for name, agg in more.items()])


def value_counts(df: DataFrame, key: Column | str, name: str | None = None,
                 count_name: str = "n") -> DataFrame:
    """Rows per non-null value of ``key`` (a null key forms no group)."""
    k = col_(key)
    if name:
        k = k.alias(name)
    out = df.select(k)
    key_name = out.columns[0]
    return (out.where(F.col(key_name).isNotNull()).groupBy(key_name)
            .agg(F.count(F.lit(1)).alias(count_name)))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of ``value`` per non-null ``group``.

    Output: ``group, n, q1, median, q3, whisker_low, whisker_high, n_outliers``.
    Whiskers are the furthest values within 1.5 IQR of the box; outliers are
    the values beyond those fences. Null values and null groups are ignored.
    """
    return box_stats_of_counts(df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
                               .groupBy(group, value).agg(F.count(F.lit(1)).alias("c")), group, value)


def box_stats_of_counts(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot statistics of values that stand once per ``group``, with how often they occur as ``c``."""
    quartiles = (counts.groupBy(group)
                 .agg(F.sum("c").alias("n"),
                      F.percentile(F.col(value).cast("double"), QUARTILES, F.col("c")).alias("q"))
                 .select(group, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3")))
    fenced = (counts.join(quartiles, group)
              .withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                            "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))}))
    v = F.col(value).cast("double")
    return (fenced.groupBy(group, "n", "q1", "median", "q3")
            .agg(F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                 F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                 F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("c"))
                       .otherwise(F.lit(0))).cast("bigint").alias("n_outliers"))
            .select(group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", "n_outliers"))


def histogram(df: DataFrame, value: str, bins: int, clip: tuple[float, float] | None = None
              ) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins included.

    Values are first clamped to ``clip`` (nulls dropped before clamping, so
    they are never counted). Bins split ``[lo, hi]`` into ``bins`` intervals
    ``[lower, upper)``, the last closed at ``hi``; a constant column is widened
    to ``[lo - 0.5, hi + 0.5]``. Output: ``bin, lower, upper, n``; no rows when
    there are no values. The sum of ``n`` is the number of non-null values.

    The input is collapsed to one row per distinct value with its count. Both the observed
    range and the bins come from that exchanged table, so the rows are read once and
    planning starts no job.
    """
    v = F.col(value).cast("double")
    if clip is not None:
        v = F.least(F.greatest(v, F.lit(float(clip[0]))), F.lit(float(clip[1])))
    counts = (df.where(F.col(value).isNotNull()).select(v.alias("v"))
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    widen = F.when(F.min("v") == F.max("v"), 0.5).otherwise(0.0)
    # The total keeps the counts in this plan, which makes it alike to that of the bins.
    seen = counts.agg(F.struct((F.min("v") - widen).alias("lo"), (F.max("v") + widen).alias("hi"),
                               F.sum("c").alias("total"))).scalar()
    lo, span, n_bins = F.col("seen.lo"), F.col("seen.hi") - F.col("seen.lo"), F.lit(bins)
    binned = (counts.withColumn("seen", seen).select(
        F.least(F.floor((F.col("v") - lo) * n_bins / span) + 1, n_bins).cast("int").alias("bin"),
        "c").groupBy("bin").agg(F.sum("c").alias("n")))
    frame = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), seen.alias("seen"))
    return (frame.where("seen.total > 0").join(binned, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * span / n_bins).alias("lower"),
                    (lo + F.col("bin") * span / n_bins).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("bin"))


def top_k(df: DataFrame, metric: str, key: str, k: int, descending: bool = True,
          by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest (or smallest) ``metric``, nulls last, ties by ``key``.

    Spark plans this as a take-ordered: each task keeps its own top ``k`` and
    only those reach the final merge. With ``by`` each group has its own ``k`` rows.
    """
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    if by:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(m, F.col(key).asc()))
        return df.withColumn("place", place).where(F.col("place") <= k).drop("place")
    return df.orderBy(m, F.col(key).asc()).limit(k)

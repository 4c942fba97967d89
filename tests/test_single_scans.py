"""Reports that need their input twice still compute it once."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from mercado.functions.stats import exact_quartiles, histogram, summary_stats
from mercado.operators.features import prior_event_totals


@pytest.fixture
def counted(spark):
    """Rows that count how often they are computed: eight groups of made-up durations."""
    rng = random.Random(3)
    rows = [(f"g{i % 8}", rng.gauss(20, 30)) for i in range(400)]
    computed = spark.sparkContext.accumulator(0)

    def through(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    df = spark.createDataFrame([*rows, ("g0", None)], "g string, d double").repartition(3)
    return df.mapInPandas(through, df.schema), [d for _, d in rows], computed


def test_exact_summary(counted):
    df, values, computed = counted
    row = summary_stats(df, "d", spread=True, n_negative=F.col("v") < 0).first()
    q = statistics.quantiles(values, n=4, method="inclusive")
    assert (row["count"], row.min, row.max, row.n_negative) == (400, min(values), max(values), sum(v < 0 for v in values))
    assert (row.p25, row.p50, row.p75, row.mean, row.std) == pytest.approx(
        (*q, statistics.mean(values), statistics.stdev(values)))
    assert computed.value == 401


def test_quartiles_of_groups(counted):
    df, _, computed = counted
    assert [r.n for r in exact_quartiles(df, "d", ["g"]).collect()] == [50] * 8
    assert computed.value == 401


def test_histogram(spark, counted):
    df, values, computed = counted
    planned = histogram(df, "d", 6, (-10, 40))
    assert computed.value == 0
    rows = planned.collect()
    clipped = [min(max(v, -10), 40) for v in values]
    edges = [-10 + 50 * i / 6 for i in range(7)]
    assert [r.n for r in rows] == [sum(a <= v < b or v == b == 40 for v in clipped) for a, b in zip(edges, edges[1:])]
    assert computed.value == 401


def test_summary_of_nothing_and_of_one(spark):
    df = spark.createDataFrame([(None,)], "d double")
    assert tuple(summary_stats(df, "d", spread=True, n_negative=F.col("v") < 0).first()) == (0, *[None] * 7, 0)
    one = summary_stats(spark.createDataFrame([(2.5,)], "d double"), "d", spread=True).first()
    assert tuple(one) == (1, 2.5, None, 2.5, 2.5, 2.5, 2.5, 2.5)


def test_prior_totals(spark, counted):
    df, values, computed = counted
    events = df.select("g", F.timestamp_seconds(F.col("d") * 3600).cast("timestamp_ntz").alias("ts"), F.lit(1).alias("n"))
    probes = spark.createDataFrame([("g0", 0), ("g0", 0), ("g0", 90_000), ("g9", 5)], "g string, s long").select(
        "g", F.timestamp_seconds("s").cast("timestamp_ntz").alias("ts"))
    found = prior_event_totals(events, probes, "g", ["n"]).sort("g", "ts").collect()
    assert computed.value == 401
    assert [r.n for r in found] == [sum(v < 0 for v in values[::8]), sum(v < 25 for v in values[::8]), 0]

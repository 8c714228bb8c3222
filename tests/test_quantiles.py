"""Exact quantiles by ranks agree with Spark's percentile, hot groups included."""

import random

import pytest
from pyspark.sql import functions as F

from hearth.operators.quantiles import exact_quantiles


def test_matches_percentile(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randrange(1000))) for _ in range(20000)]
    rows += [("small", 1.0), ("small", 2.0), ("one", 5.0), ("ties", 7.0), ("ties", 7.0), ("ties", 9.0)]
    rows += [(None, 1.0), (None, 4.0), ("empty", None)]
    rows += [("wide", v) for v in (-1e300, -3.5, -3.4, -1e-310, 0.0, -0.0, 1e-310, 2.0, 2.0001, 1e9, 1e300, float("inf"))]
    rows += [(f"g{i}", float(rnd.random())) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(13)
    probs = [0.25, 0.5, 0.75]
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    want = {r.g: tuple(r.p) for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).collect() if r.p}
    assert set(got) == set(want)
    for g, vals in want.items():
        assert got[g] == pytest.approx(vals, rel=1e-12), g


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_matches_percentile_on_many_rows(spark, reuse):
    rows = spark.range(1_000_000).select((F.col("id") % 7).alias("g"), (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1000).alias("v"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = {r.g: (r.q0, r.q1) for r in exact_quantiles(rows, ["g"], "v", [0.25, 0.5]).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    want = rows.groupBy("g").agg(F.percentile("v", [0.25, 0.5]).alias("p")).collect()
    assert got == {r.g: pytest.approx(tuple(r.p), rel=1e-12) for r in want}

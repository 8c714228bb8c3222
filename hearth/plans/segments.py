"""Segments of the market: homes alike in size and unit price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.plans.common import area_sqm, latest_page, price_wan
from hearth.session import checkpoint_root


def home_segments(pages: DataFrame, k: int = 6, starts: int = 5) -> DataFrame:
    """Each listing's segment, numbered from 1 by rising unit price.

    Homes are grouped by the logarithms of area and unit price, both scaled to
    the same spread.  The best of several starts counts.  Listings without a
    readable price or area are left out; fewer than ``k`` different homes give
    fewer segments.
    """
    homes = latest_page(pages, ["total_price", "area"]).select("listing_id", price_wan().alias("price"), area_sqm().alias("area"))
    fine = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    homes = homes.where(fine("price") & fine("area")).select(
        "listing_id", (F.col("price") / F.col("area")).alias("unit_price"), F.ln("area").alias("a"), F.ln(F.col("price") / F.col("area")).alias("b"))
    spread = homes.select(*[f(c).alias(f"{f.__name__}_{c}") for c in "ab" for f in (F.avg, F.stddev_pop)]).first()
    scaled = lambda c: F.lit(0.0) if not spread[f"stddev_pop_{c}"] else (F.col(c) - spread[f"avg_{c}"]) / spread[f"stddev_pop_{c}"]
    if spread["avg_a"] is None:
        return homes.select("listing_id", F.lit(1).alias("segment"))
    points = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(homes.select("listing_id", "unit_price", scaled("a").alias("x"), scaled("b").alias("y")))
    checkpoint_root(pages.sparkSession)
    points = points.checkpoint()  # each start reads it many times
    models = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, predictionCol="cluster").fit(points) for seed in range(1, starts + 1)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = best.transform(points)
    order = found.groupBy("cluster").agg(F.avg("unit_price").alias("level"))
    order = order.select("cluster", F.row_number().over(Window.orderBy("level", "cluster")).alias("segment"))  # at most k rows
    return found.join(order, "cluster").select("listing_id", "segment")

"""Estimated values of homes, learned from past deals."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.plans.common import area_sqm, built_year, latest_page, price_wan
from hearth.plans.valuation import is_positive, repaired_price, rooms

# What a page says about a home besides its price.
SHOWN = ["district_id", "area", "layout", "floor_info", "built_year", "decoration"]
KINDS = ["district", "zone", "floor", "finish"]
NUMBERS = ["log_area", "rooms", "age", "no_age", "month"]


def home_features(pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Per listing, what its latest page shows of the home; asking prices take no part."""
    homes = latest_page(pages, [*SHOWN, "total_price"], extra=[F.max("fetched_at").alias("seen_at")])
    age = 2024 - built_year()
    kind = lambda c: F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("unknown"))
    return homes.join(districts.select("district_id", "zone"), "district_id", "left").select(
        "listing_id", "seen_at", price_wan().alias("asking_wan"), area_sqm().alias("area"),
        kind(F.col("district_id").cast("string")).alias("district"), kind(F.col("zone")).alias("zone"),
        kind(F.substring("floor_info", 1, 1)).alias("floor"), kind(F.col("decoration")).alias("finish"),
        F.coalesce(F.least(rooms().try_cast("int"), F.lit(9)), F.lit(2)).cast("double").alias("rooms"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age"), age.isNull().cast("double").alias("no_age"))


def _dated(rows: DataFrame, at: str, until: str) -> DataFrame:
    """Adds the model's view of area and time: months before ``until``, and none after it."""
    months = F.months_between(F.least(F.col(at), F.lit(until).cast("timestamp_ntz")), F.lit(until).cast("timestamp_ntz"))
    return rows.withColumns({"log_area": F.ln("area"), "month": months.cast("double")})


def fit_values(deals: DataFrame, homes: DataFrame, until: str) -> PipelineModel | None:
    """A model of log unit prices from deals signed before ``until``; None without any.

    A deal's own floor area counts before the one on the page.
    """
    known = deals.where((F.col("signed_at") < F.lit(until).cast("timestamp_ntz")) & is_positive("deal_price"))
    known = known.select("listing_id", "signed_at", repaired_price().alias("price"), "area_sqm").join(homes, "listing_id")
    known = known.withColumn("area", F.when(is_positive("area_sqm"), F.col("area_sqm")).otherwise(F.col("area"))).where(is_positive("area"))
    known = _dated(known, "signed_at", until).withColumn("y", F.ln(F.col("price") / F.col("area")))
    if known.isEmpty():
        return None
    coded = [f"{c}_code" for c in KINDS]
    return Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=[f"{c}_is" for c in KINDS], handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[f"{c}_is" for c in KINDS] + NUMBERS, outputCol="features"),
        # A little shrinkage keeps districts with few deals near the others.
        LinearRegression(labelCol="y", regParam=1e-4, solver="normal", predictionCol="log_unit_price"),
    ]).fit(known)


def estimate_listing_values(pages: DataFrame, deals: DataFrame, districts: DataFrame, until: str = "2024-07-01") -> DataFrame:
    """Every listing's estimated deal price, and how far its asking price lies above that.

    Learned from deals before ``until``.  A home without a readable floor area has
    no estimate.
    """
    homes = home_features(pages, districts)
    model = fit_values(deals, homes, until)
    sized = _dated(homes.withColumn("area", F.when(is_positive("area"), F.col("area"))), "seen_at", until)
    if model is None:
        valued = sized.withColumn("value_wan", F.lit(None).cast("double"))
    else:
        valued = model.transform(sized.fillna(0.0, ["log_area"])).withColumn("value_wan", F.col("area") * F.exp("log_unit_price"))
    return valued.select("listing_id", "asking_wan", "value_wan", (F.try_divide("asking_wan", "value_wan") - 1).alias("ask_gap"))

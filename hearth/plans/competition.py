"""How homes compete: peaks of supply, shared buyers, and homes that come back as new listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.similar_sets import similar_sets
from hearth.plans.common import area_sqm, latest_page
from hearth.plans.outcomes import listing_ends
from hearth.session import checkpoint_root

HOME = ["district_id", "layout", "floor", "community"]


def peak_competing_listings(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The most homes on offer at one moment in each district, and when that was.

    A sweep over first pages and exits.  Homes on offer are counted day by day
    and then within each day, so a district's moments are sorted in many tasks.
    """
    sold = deals.groupBy("listing_id").agg(F.max("signed_at").alias("sold_at"))
    stays = listing_ends(pages, withdrawals).join(sold, "listing_id", "left").select(
        "district_id", F.col("first_seen").alias("begins"), F.coalesce("sold_at", "unsold_until").alias("ends")).where("begins <= ends")
    moment = lambda at, begun, ended: F.struct(F.col(at).alias("at"), F.lit(begun).alias("begun"), F.lit(ended).alias("ended"))
    moments = stays.select("district_id", F.inline(F.array(moment("begins", 1, 0), moment("ends", 0, 1))))
    moments = moments.groupBy("district_id", "at").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended")).withColumn("day", F.to_date("at"))
    days = moments.groupBy("district_id", "day").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    change = F.col("begun") - F.col("ended")
    before = F.sum(change).over(Window.partitionBy("district_id").orderBy("day")) - change
    days = days.select("district_id", "day", before.alias("before"))
    within = Window.partitionBy("district_id", "day").orderBy("at")
    # Who leaves at a moment still counts at that moment.
    on_offer = F.col("before") + F.sum(change).over(within) + F.col("ended")
    counted = moments.join(days, ["district_id", "day"]).withColumn("on_offer", on_offer)
    peaks = counted.groupBy("district_id").agg(
        F.sum("begun").alias("n_listings"), F.min(F.struct((-F.col("on_offer")).alias("less"), "at")).alias("peak")).select(
        "district_id", "n_listings", (-F.col("peak.less")).alias("peak_listings"), F.col("peak.at").alias("peak_from"))
    after = moments.where("ended > 0").join(peaks.select("district_id", "peak_from"), "district_id").where("at >= peak_from")
    return peaks.join(after.groupBy("district_id").agg(F.min("at").alias("peak_to")), "district_id")


def listings_sharing_visitors(inquiries: DataFrame) -> DataFrame:
    """Pairs of listings with at least two visitors in common, who make up a fifth or more of both's visitors."""
    pairs = similar_sets(inquiries, "listing_id", "visitor_id", least=(1, 5), shared=2)
    return pairs.select(F.col("a").alias("listing_a"), F.col("b").alias("listing_b"), "n_shared", "similarity")


def _firsts_of_chains(links: DataFrame, key: str, previous: str) -> DataFrame:
    """For each row of ``links``, the start of its chain and the number of steps to it.

    Each round doubles the steps taken, so a chain of a million links takes twenty.
    """
    checkpoint_root(links.sparkSession)
    ways = links.select(F.col(key).alias("id"), F.col(previous).alias("up"), F.lit(1).alias("steps")).checkpoint()
    while True:
        further = ways.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        if ways.join(further, "up", "left_semi").isEmpty():
            return ways.select(F.col("id").alias(key), F.col("up").alias("first"), "steps")
        ways = ways.join(further, "up", "left").select(
            "id", F.coalesce("next", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()


def same_home_relisted(pages: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """For each listing, the earlier one of the same home that it replaces, and the first of that chain.

    The same home has the same district, layout, floor and community, and a floor
    area within ``tolerance``.  Listings look only at the areas that occur near
    their own, and in each at the last listing gone before they began.
    """
    homes = latest_page(pages, ["district_id", "layout", "area", "floor_info", "title"], extra=[
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")])
    homes = homes.select(
        "listing_id", "district_id", "layout", area_sqm().alias("area"), "first_seen", "last_seen",
        F.regexp_replace("floor_info", r"[^\p{L}\p{N}]", "").alias("floor"),
        F.regexp_replace(F.lower(F.regexp_extract("title", r"^[^0-9]*", 0)), r"[\s\p{Z}]", "").alias("community"))
    sized = homes.where((F.col("area") > 0) & (F.col("area") < float("inf")))
    reach = tolerance + 0.005  # differences are rounded to 0.01
    areas = sized.select(*HOME, F.col("area").alias("other")).distinct().withColumn("cell", F.floor("other"))
    cells = F.sequence(F.floor(F.col("area") - reach), F.floor(F.col("area") + reach))
    seeking = sized.select(*HOME, "listing_id", "area", F.col("first_seen").alias("at"), F.explode(cells).alias("cell"))
    seeking = seeking.join(areas, [*HOME, "cell"]).where(F.round(F.abs(F.col("area") - F.col("other")), 2) <= tolerance)
    gone = sized.select(*HOME, F.col("area").alias("other"), F.col("last_seen").alias("at"), F.struct("last_seen", "listing_id").alias("gone"))
    line = seeking.select(*HOME, "other", "at", "listing_id", F.lit(None).cast(gone.schema["gone"].dataType).alias("gone")).unionByName(
        gone.withColumn("listing_id", F.lit(None).cast("long")))
    # At the same moment, those who seek come first: a listing must be gone before.
    by_time = Window.partitionBy(*HOME, "other").orderBy("at", F.col("gone").isNotNull(), "gone").rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("last_gone", F.last("gone", ignorenulls=True).over(by_time)).where("listing_id is not null and last_gone is not null")
    links = found.groupBy("listing_id").agg(F.max("last_gone").alias("g")).select("listing_id", F.col("g.listing_id").alias("previous_id"))
    chains = links.join(_firsts_of_chains(links, "listing_id", "previous_id"), "listing_id")
    return homes.select("listing_id").join(chains, "listing_id", "left").select(
        "listing_id", "previous_id", F.coalesce("first", "listing_id").alias("home_id"),
        (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("listing_no"))

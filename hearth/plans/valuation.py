"""What homes are worth: comparable sales, a like-for-like price index and trends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.latest import latest_per_key
from hearth.operators.nearest import join_nearest
from hearth.plans.common import area_sqm, latest_page, locate_deals, month_of, with_district_attrs
from hearth.plans.outcomes import KEYED_IN_CNY


def repaired_price() -> Column:
    """The deal price in 10,000 CNY, also where it was keyed in CNY."""
    price = F.col("deal_price")
    return F.when(price >= KEYED_IN_CNY, price / 10_000).otherwise(price)


def is_positive(c: str) -> Column:
    """Above 0 and finite; false for null."""
    return F.coalesce((F.col(c) > 0) & (F.col(c) < float("inf")), F.lit(False))


def rooms() -> Column:
    """The digits before the room sign of a layout such as 3室2厅; null without them."""
    return F.nullif(F.regexp_extract("layout", "([0-9]+)室", 1), F.lit(""))


def homes_on_offer(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame, values: list[str]) -> DataFrame:
    """``values`` of the latest page of each listing that is neither sold nor withdrawn since."""
    homes = latest_page(pages, values, extra=[F.max("fetched_at").alias("last_seen")])
    left = withdrawals.select(F.col("listing_id").alias("_gone"), "withdrawn_at")
    gone = (F.col("listing_id") == F.col("_gone")) & (F.col("withdrawn_at") >= F.col("last_seen"))
    return homes.join(deals.select("listing_id"), "listing_id", "left_anti").join(left, gone, "left_anti")


def comparable_sales(pages: DataFrame, deals: DataFrame, withdrawals: DataFrame, k: int = 5) -> DataFrame:
    """For each home on offer, the ``k`` sales nearest in floor area with as many rooms in its district.

    A listing's last deal counts as its sale.  Of equally near sales the latest
    come first.
    """
    offers = homes_on_offer(pages, deals, withdrawals, ["district_id", "layout", "area"]).select(
        "listing_id", "district_id", rooms().alias("rooms"), area_sqm().alias("area")).where(is_positive("area"))
    sales = latest_per_key(deals, ["listing_id"], ["signed_at", "deal_id"], ["deal_id", "signed_at", "area_sqm", "deal_price"])
    sales = sales.where(is_positive("area_sqm")).join(latest_page(pages, ["district_id", "layout"]), "listing_id").select(
        "district_id", rooms().alias("rooms"), "deal_id", "signed_at", "area_sqm", (repaired_price() / F.col("area_sqm")).alias("unit_price"))
    found = join_nearest(offers, sales, ["district_id", "rooms"], "area", "area_sqm", k, [F.desc("signed_at"), F.asc("deal_id")], gap="area_gap")
    return found.select("listing_id", "rank", "deal_id", "area_gap", "unit_price")


# ---------------------------------------------------------------- price index and trends

def price_cells(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Sums of log unit price and log area per district and month, enough for any least-squares fit on them.

    One row for each cell, however many deals it has: ``n``, the means ``x`` (log
    area) and ``y`` (log unit price), and the sums ``sxx``, ``sxy`` and ``syy`` of
    squares and products around those means.
    """
    log_area = F.ln("area_sqm")
    sold = locate_deals(deals.where(is_positive("deal_price") & is_positive("area_sqm")), pages).select(
        "district_id", month_of("signed_at").alias("month"), log_area.alias("x"), F.ln(repaired_price() / F.col("area_sqm")).alias("y"))
    n = F.count("*")
    return sold.groupBy("district_id", "month").agg(
        n.alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"), (F.var_pop("x") * n).alias("sxx"),
        (F.covar_pop("x", "y") * n).alias("sxy"), (F.var_pop("y") * n).alias("syy"))


def _connected(districts: np.ndarray, months: np.ndarray) -> np.ndarray:
    """A number for each cell, equal where a chain of shared districts and months leads from one to the other."""
    group = np.arange(len(months))
    while True:
        before = group.copy()
        for keys in (districts, months):
            least = np.full(keys.max() + 1, len(group))
            np.minimum.at(least, keys, group)
            group = least[keys]
        if (group == before).all():
            return group


def month_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Months of a city with ``effect``, each month's effect on ``y`` minus the first month's.

    Least squares of ``y`` on ``x``, an effect per district and an effect per
    month, from a city's :func:`price_cells`.  Both ``x`` and ``y`` are first freed
    from the districts' and months' effects, what is left gives the slope.  An
    effect is NaN if the deals don't determine it: no chain of districts links its
    month to the first, or the slope matters to it and can't be told.
    """
    cells = cells.sort_values(["month", "district_id"])
    months, month = np.unique(cells["month"].to_numpy(), return_inverse=True)
    districts, district = np.unique(cells["district_id"].to_numpy(), return_inverse=True)
    weight = cells["n"].to_numpy(float)
    design = np.zeros((len(cells), len(months) + len(districts)))
    design[np.arange(len(cells)), month] = design[np.arange(len(cells)), len(months) + district] = 1
    root = np.sqrt(weight)[:, None]
    values = cells[["x", "y"]].to_numpy(float)
    centred = values - np.average(values, axis=0, weights=weight)
    effects = np.linalg.lstsq(design * root, centred * root, rcond=None)[0]
    left = centred - design @ effects
    sxx = cells["sxx"].sum() + weight @ left[:, 0] ** 2
    sxy = cells["sxy"].sum() + weight @ (left[:, 0] * left[:, 1])
    change = effects[: len(months)] - effects[0]
    if sxx > 1e-13 * weight.sum():  # more than rounding leaves
        effect = change[:, 1] - sxy / sxx * change[:, 0]
    else:
        effect = np.where(np.abs(change[:, 0]) < 1e-9, change[:, 1], np.nan)
    group = _connected(district, month)
    effect[group[np.searchsorted(month, np.arange(len(months)))] != group[0]] = np.nan
    effect[0] = 0
    return pd.DataFrame({"month": months, "n_deals": np.bincount(month, weight).astype(int), "effect": effect})


def quality_adjusted_price_index(deals: DataFrame, pages: DataFrame, districts: DataFrame) -> DataFrame:
    """Monthly price index per city for homes alike in area and district; 100 in the city's first month.

    Null where the deals don't determine the change since the first month.
    """
    cells = with_district_attrs(price_cells(deals, pages), districts, ["city"]).where(F.col("city").isNotNull())

    def fit(city: pd.DataFrame) -> pd.DataFrame:  # at most a row for each of a city's districts and months
        return month_effects(city).assign(city=city["city"].iloc[0])

    found = cells.groupBy("city").applyInPandas(fit, "city string, month date, n_deals long, effect double")
    index = F.when(~F.isnan("effect"), 100 * F.exp("effect"))
    return found.select("city", "month", "n_deals", index.alias("price_index"))


def steady_stretches(cells: pd.DataFrame, penalty: float = 1.0) -> pd.DataFrame:
    """A district's months split into stretches, each with its own straight line of ``y`` over time.

    ``cells`` has a row for each month: ``month``, ``n``, the mean ``y`` and the sum
    ``syy`` of squares around it.  The split has the least sum of squares plus
    ``penalty`` for each stretch, then the fewest stretches.
    """
    cells = cells.sort_values("month")
    t = pd.to_datetime(cells["month"])
    t = (t.dt.year * 12 + t.dt.month).to_numpy(float)
    t -= t[0]
    n, y, syy = (cells[c].to_numpy(float) for c in ("n", "y", "syy"))
    best, cuts = [(0.0, 0)], [0]  # the least cost of the first months, with its number of stretches
    slopes = {}
    for end in range(1, len(t) + 1):
        found = None
        weight = mean_t = mean_y = stt = sty = squares = 0.0
        for start in range(end - 1, -1, -1):  # a month more at the front each time
            total = weight + n[start]
            dt, dy, share = t[start] - mean_t, y[start] - mean_y, weight * n[start] / total
            stt, sty, squares = stt + share * dt * dt, sty + share * dt * dy, squares + share * dy * dy + syy[start]
            mean_t, mean_y, weight = mean_t + dt * n[start] / total, mean_y + dy * n[start] / total, total
            slope = sty / stt if stt else np.nan
            rest = max(0.0, squares - (slope * sty if stt else 0.0))
            cost, stretches = best[start][0] + rest + penalty, best[start][1] + 1
            if found is None or cost < found[0] - 1e-9 or (cost <= found[0] + 1e-9 and stretches < found[1]):
                found = (cost, stretches, start, slope)
        best.append(found[:2])
        cuts.append(found[2])
        slopes[end] = found[3]
    rows, end = [], len(t)
    while end:
        start = cuts[end]
        rows.append((cells["month"].iloc[start], cells["month"].iloc[end - 1], int(n[start:end].sum()), float(np.exp(slopes[end]))))
        end = start
    return pd.DataFrame(rows[::-1], columns=["from_month", "to_month", "n_deals", "monthly_factor"])


def price_trend_breaks(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Each district's months in stretches of steady price trend, with the monthly change in each.

    A new stretch must lower the squared deviations of log unit prices by more
    than 1.  ``monthly_factor`` is null for a stretch of one month.
    """
    def split(district: pd.DataFrame) -> pd.DataFrame:  # one row for each month
        return steady_stretches(district).assign(district_id=district["district_id"].iloc[0])

    found = price_cells(deals, pages).groupBy("district_id").applyInPandas(
        split, "district_id int, from_month date, to_month date, n_deals long, monthly_factor double")
    return found.withColumn("monthly_factor", F.when(~F.isnan("monthly_factor"), F.col("monthly_factor")))

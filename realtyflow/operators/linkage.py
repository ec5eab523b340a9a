"""Homes that both agencies have on sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realtyflow.functions.sphere import cube_of, cubes_within, distance_km
from realtyflow.sources.tables import stored

#: Listings of one home lie at most this far apart, and their prices differ by at most one part in twenty of the higher one.
NEAR_M, PRICE_PARTS = 100.0, 20

#: Two prices that close differ by less than this in the logarithm.
_PRICE_REACH = 0.052

#: Width of a price band in the logarithm, and of a neighbourhood in km.  Both are several times what
#: a match may differ by, so that most listings lie near no border and are looked up in one place only.
_BAND, _SIDE = 0.3, 0.6

_STATE = ["longitude", "latitude", "Rooms", "Bedrooms", "price"]


def _band(away: float = 0.0) -> Column:
    """The price band of the listing, or of a price that is ``away`` from its own in the logarithm."""
    return F.floor((F.least(F.log("price"), F.lit(1000.0)) + away) / _BAND)


def same_homes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of listings, one of each table, that are the only match for each other.

    Both have ``listing_id``, a position, ``Rooms``, ``Bedrooms`` and a
    positive ``price``, none of them null or NaN.  Listings match if rooms and
    bedrooms are equal and position and price are close.  Columns: ``listing_a,
    listing_b, distance_m, price_a, price_b``.

    Only listings of one size, price band and neighbourhood are compared.
    Listings that are alike in everything are compared once, with their number.
    """
    count = F.count(F.lit(1)).alias("alike")
    a, b = (t.groupBy(*_STATE).agg(count, F.min("listing_id").alias("listing")) for t in (a, b))
    position = F.col("longitude"), F.col("latitude")
    # A little more than the distance itself, for rounding.
    a = a.withColumn("cube", F.explode(cubes_within(*position, _SIDE, 1.001 * NEAR_M / 1000)))
    a = a.withColumn("band", F.explode(F.sequence(_band(-_PRICE_REACH), _band(_PRICE_REACH))))
    b = b.select("*", cube_of(*position, _SIDE).alias("cube"), _band().alias("band"))
    keys = ["Rooms", "Bedrooms", "cube", "band"]
    pairs = a.alias("a").join(b.alias("b"), keys)
    metres = 1000 * distance_km(*(F.col(f"{t}.{c}") for t in "ab" for c in ("longitude", "latitude")))
    pairs = pairs.select(
        *(F.col(f"{t}.{c}").alias(f"{c}_{t}") for t in "ab" for c in ("listing", "alike", "price")), metres.alias("distance_m")
    )
    near = PRICE_PARTS * F.abs(F.col("price_a") - F.col("price_b")) <= F.greatest("price_a", "price_b")
    pairs = stored(pairs.filter((F.col("distance_m") <= NEAR_M) & near), "alike-listings")
    only = pairs
    for own, other in (("a", "b"), ("b", "a")):
        matches = pairs.groupBy(f"listing_{own}").agg(F.sum(f"alike_{other}").alias("matches"))
        only = only.join(matches.filter("matches = 1").drop("matches"), f"listing_{own}")
    return only.select("listing_a", "listing_b", "distance_m", "price_a", "price_b")
